"""Daily demand and its period roll-ups, summaries and recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.cleaning import CLEAN_LINES_SQL

PERIODS = ("D", "W", "M")


def _sum_quantity() -> F.Column:
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")


def daily_demand(lines: DataFrame, *extra: F.Column) -> DataFrame:
    """Units per ``(date, item_id)``; sparse, so days without lines have no row.

    Partial aggregation runs before the shuffle, so a very popular item costs one row per
    map task and day, not one per line. ``extra`` aggregates are computed in the same pass, so
    a job that needs more per-item-day facts shuffles the lines once.
    """
    return lines.groupBy(F.to_date("order_date").alias("date"), "item_id").agg(_sum_quantity(), *extra)


def daily_demand_by_place(lines: DataFrame) -> DataFrame:
    """Units per ``(date, item_id, place_id)``; lines without a valid store are left out."""
    return (
        lines.filter(F.col("place_id").isNotNull())
        .groupBy(F.to_date("order_date").alias("date"), "item_id", "place_id")
        .agg(_sum_quantity())
    )


def period_label(date_col: F.Column, period: str) -> F.Column:
    """Close of the period holding ``date_col``: the day, the Sunday ending its week, or month end."""
    period = period.upper()
    if period == "D":
        return date_col
    if period == "W":
        return F.next_day(F.date_sub(date_col, 1), "Sun")
    if period == "M":
        return F.last_day(date_col)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def resample_demand(lines: DataFrame, period: str = "W") -> DataFrame:
    """Total units per period over all items, every period from first to last present (0 if empty).

    Each period's row also gives the empty periods up to the next one, so the lines are read once. There
    is one row for each period, few enough for a single task to order.
    """
    label = period_label(F.to_date("order_date"), period)
    totals = lines.groupBy(label.alias("period_end")).agg(_sum_quantity())
    following = totals.withColumn("next", F.lead("period_end").over(Window.orderBy("period_end")))
    until = F.coalesce(F.date_sub("next", 1), F.col("period_end"))
    p = period.upper()
    if p == "M":
        months = F.sequence(F.trunc("period_end", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
        ends = F.filter(F.transform(months, F.last_day), lambda end: end <= until)
    else:
        ends = F.sequence("period_end", until, F.expr("INTERVAL 7 DAYS" if p == "W" else "INTERVAL 1 DAY"))
    filled = following.select(F.col("period_end").alias("sold"), "quantity", F.explode(ends).alias("period_end"))
    units = F.when(F.col("period_end") == F.col("sold"), F.col("quantity")).otherwise(F.lit(0))
    return filled.select("period_end", units.cast("bigint").alias("quantity"))


def resample_demand_by_group(lines: DataFrame, period: str = "W", group_cols=("item_id",)) -> DataFrame:
    """Units per group and period, observed periods only."""
    label = period_label(F.to_date("order_date"), period)
    return lines.groupBy(*group_cols, label.alias("period_end")).agg(_sum_quantity())


def demand_summary(
    demand: DataFrame,
    item_id: int | None = None,
    place_id: int | None = None,
    last_n_days: int | None = None,
) -> DataFrame:
    """One row: total units, distinct items, first and last date after optional filters.

    ``demand`` is daily demand (by store when ``place_id`` is given). The recency window keeps
    dates ``>= last date - N`` (N + 1 dates); 0 or ``None`` disables it.
    """
    d = demand
    if item_id is not None:
        d = d.filter(F.col("item_id") == F.lit(item_id))
    if place_id is not None:
        if "place_id" not in d.columns:
            raise ValueError("a store filter needs demand by place")
        d = d.filter(F.col("place_id") == F.lit(place_id))
    if last_n_days:
        last = d.agg(F.max("date")).scalar()
        d = d.filter(F.col("date") >= F.date_sub(last, int(last_n_days)))
    return d.agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.countDistinct("item_id").alias("unique_items"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def daily_totals(demand: DataFrame) -> DataFrame:
    """Units per date over all items."""
    return demand.groupBy("date").agg(_sum_quantity())


def demand_history(demand: DataFrame, last_n_days: int = 90) -> DataFrame:
    """Daily totals for dates ``>= last date - N``, ascending, with ``rank`` 1 for the earliest.

    The last N + 1 dates with sales hold all of them, so no more than those reach the final ranking.
    """
    latest = daily_totals(demand).orderBy(F.desc("date")).limit(int(last_n_days) + 1)
    last = F.max("date").over(Window.orderBy(F.desc("date")))
    kept = latest.withColumn("last", last).filter(F.col("date") >= F.date_sub("last", int(last_n_days)))
    return kept.select(
        "date", "quantity", F.row_number().over(Window.orderBy("date")).alias("rank")
    )


def recent_trading_days(demand: DataFrame, days: int = 180) -> DataFrame:
    """Daily totals of the last ``days`` dates that had sales, ranked from the earliest."""
    top = daily_totals(demand).orderBy(F.desc("date")).limit(days)
    return top.select("date", "quantity", F.row_number().over(Window.orderBy("date")).alias("rank"))


def item_totals(demand: DataFrame, keys=("item_id",)) -> DataFrame:
    """Per key: total units, number of demand rows (sale days), first and last date."""
    return demand.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).cast("bigint").alias("sale_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# Reference SQL (DuckDB, over views pos_lines and item_catalog).

DAILY_DEMAND_SQL = f"""
SELECT CAST(order_date AS DATE) AS date, item_id, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

DAILY_DEMAND_BY_PLACE_SQL = f"""
SELECT CAST(order_date AS DATE) AS date, item_id, place_id, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM ({CLEAN_LINES_SQL}) c WHERE place_id IS NOT NULL GROUP BY 1, 2, 3
"""

_WEEK_END = "CAST(CAST(order_date AS DATE) + CAST((7 - isodow(CAST(order_date AS DATE))) % 7 AS INTEGER) AS DATE)"

WEEKLY_DEMAND_BY_ITEM_SQL = f"""
SELECT item_id, {_WEEK_END} AS period_end, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

WEEKLY_DEMAND_FILLED_SQL = f"""
WITH t AS (SELECT {_WEEK_END} AS period_end, SUM(quantity) AS quantity FROM ({CLEAN_LINES_SQL}) c GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(period_end), max(period_end), INTERVAL 7 DAY)) AS DATE) AS period_end FROM t)
SELECT cal.period_end, CAST(COALESCE(t.quantity, 0) AS BIGINT) AS quantity FROM cal LEFT JOIN t USING (period_end)
"""

DEMAND_SUMMARY_SQL = f"""
SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS unique_items,
  MIN(date) AS first_date, MAX(date) AS last_date
FROM ({DAILY_DEMAND_SQL}) d
"""

DEMAND_HISTORY_SQL = f"""
WITH t AS (SELECT date, CAST(SUM(quantity) AS BIGINT) AS quantity FROM ({DAILY_DEMAND_SQL}) d GROUP BY 1)
SELECT date, quantity, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rank
FROM t WHERE date >= (SELECT max(date) FROM t) - INTERVAL 90 DAY
"""

RECENT_TRADING_DAYS_SQL = f"""
WITH t AS (SELECT date, CAST(SUM(quantity) AS BIGINT) AS quantity FROM ({DAILY_DEMAND_SQL}) d GROUP BY 1
           ORDER BY date DESC LIMIT 180)
SELECT date, quantity, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rank FROM t
"""
