"""Stock seen through sales: gaps that hint at empty shelves, and a replay of the reorder rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.demand import DAILY_DEMAND_BY_PLACE_SQL
from demandkit.operators.forecast import DEFAULT_LEAD_TIME_DAYS, DEFAULT_WINDOW, reorder_point

PAIR = ("item_id", "place_id")


def suspected_stockouts(demand: DataFrame, max_chance: float = 0.01) -> DataFrame:
    """Gaps in an item's sales in a store that are too long to be chance, with the units likely missed.

    Only days on which the store sold anything count. If an item sells on a share p of them, a gap of n days has the
    chance (1 - p)^n. Open days are numbered for each store, so that gaps are differences and no idle day needs a row.
    """
    by_day = Window.partitionBy("place_id").orderBy("date")
    open_days = demand.select("place_id", "date").distinct().select(
        "place_id",
        "date",
        F.row_number().over(by_day).cast("bigint").alias("day"),
        F.lag("date").over(by_day).alias("day_before"),
        F.lead("date").over(by_day).alias("day_after"),
    )
    rows = Window.partitionBy(*PAIR).orderBy("date")
    span = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = demand.join(open_days, ["place_id", "date"]).select(
        *PAIR,
        F.lag("day_after").over(rows).alias("first_day"),
        F.col("day_before").alias("last_day"),
        (F.col("day") - F.lag("day").over(rows) - 1).alias("gap_days"),
        (F.last("day").over(span) - F.first("day").over(span) + 1).alias("open_days"),
        F.count(F.lit(1)).over(span).alias("sale_days"),
        F.sum("quantity").over(span).alias("units"),
    )
    idle_share = (F.col("open_days") - F.col("sale_days")) / F.col("open_days")
    return (
        gaps.filter(F.col("gap_days") > 0)
        .withColumn("chance", F.pow(idle_share, "gap_days"))
        .filter(F.col("chance") < max_chance)
        .select(*PAIR, "first_day", "last_day", "gap_days", "chance", (F.col("units") / F.col("open_days") * F.col("gap_days")).alias("expected_units"))
    )


def _next_day(state: F.Column, day: F.Column) -> F.Column:
    """Stock and orders after one more day: deliveries arrive, units are sold, and stock is ordered up to the target."""
    stock = state["stock"] + state["due"][0]
    left = F.greatest(stock - day["units"], F.lit(0))
    lost = F.greatest(day["units"] - stock, F.lit(0))
    coming = F.slice(state["due"], 2, F.size(state["due"]) - 1)
    ordered = F.greatest(day["target"] - left - F.aggregate(coming, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0))
    return F.struct(
        left.cast("bigint").alias("stock"),
        F.concat(coming, F.array(ordered.cast("bigint"))).alias("due"),
        (state["lost_units"] + lost).cast("bigint").alias("lost_units"),
        (state["short_days"] + (lost > 0).cast("bigint")).alias("short_days"),
        (state["stock_days"] + left * day["times"]).cast("bigint").alias("stock_days"),
    )


def replay_reorder_policy(demand: DataFrame, lead_time_days: int = DEFAULT_LEAD_TIME_DAYS, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Would stock have run out, had each store always ordered up to its reorder point?

    The reorder point follows from the moving average of the sale days known by then. Stock starts there at the end of
    an item's first sale day. On every later calendar day up to its last sale, deliveries arrive, then units are sold
    (refunds count as 0; what is missing is lost), then stock is ordered that comes after ``lead_time_days`` (at least 1).
    Items with a single sale day in a store have no row. A store's item has at most one row for each day, which are
    gathered in order and replayed within the row.
    """
    none = F.lit(0).cast("bigint")
    rows = Window.partitionBy(*PAIR).orderBy("date")
    average = F.bround(F.avg(F.col("quantity").cast("double")).over(rows.rowsBetween(1 - window, 0)), 2)
    targets = demand.withColumn("target", reorder_point(average, F.lit(lead_time_days)))
    steps = targets.select(
        *PAIR,
        F.struct(
            "date",
            "target",
            F.greatest("quantity", F.lit(0)).cast("bigint").alias("units"),
            F.lag("target").over(rows).alias("target_before"),
            (F.datediff("date", F.lag("date").over(rows)) - 1).alias("idle_days"),
        ).alias("step"),
    )
    series = steps.groupBy(*PAIR).agg(F.array_sort(F.collect_list("step")).alias("steps")).filter(F.size("steps") > 1)

    def days(step: F.Column) -> F.Column:
        """The idle days before a sale day, and that day. Once all deliveries have come, idle days are alike and go as one."""

        def day(target: F.Column, units: F.Column, times: F.Column) -> F.Column:
            return F.struct(target.alias("target"), units.alias("units"), times.cast("bigint").alias("times"))

        idle, before = step["idle_days"], step["target_before"]
        waiting = F.array_repeat(day(before, none, F.lit(1)), F.least(idle, F.lit(lead_time_days - 1)))
        settled = F.array_repeat(day(before, none, idle - lead_time_days + 1), (idle >= lead_time_days).cast("int"))
        return F.concat(waiting, settled, F.array(day(step["target"], step["units"], F.lit(1))))

    start = F.struct(
        F.col("steps")[0]["target"].alias("stock"),
        F.array(*[none] * lead_time_days).alias("due"),
        none.alias("lost_units"),
        none.alias("short_days"),
        none.alias("stock_days"),
    )
    later = F.slice("steps", 2, F.size("steps") - 1)
    replayed = series.select(
        *PAIR,
        F.datediff(F.element_at("steps", -1)["date"], F.col("steps")[0]["date"]).cast("bigint").alias("days"),
        F.aggregate(later, none, lambda total, step: total + step["units"]).alias("demand_units"),
        F.aggregate(F.flatten(F.transform(later, days)), start, _next_day).alias("end"),
    )
    return replayed.select(*PAIR, "days", "demand_units", "end.lost_units", "end.short_days", (F.col("end.stock_days") / F.col("days")).alias("avg_stock"))


# Reference SQL (DuckDB, over a view named pos_lines).

SUSPECTED_STOCKOUTS_SQL = f"""
WITH d AS ({DAILY_DEMAND_BY_PLACE_SQL}),
opened AS (SELECT DISTINCT place_id, date FROM d),
s AS (SELECT item_id, place_id, MIN(date) AS first, MAX(date) AS last, COUNT(*) AS sale_days, SUM(quantity) AS units FROM d GROUP BY 1, 2),
span AS (SELECT s.*, COUNT(*) AS open_days FROM s JOIN opened o ON o.place_id = s.place_id AND o.date BETWEEN first AND last GROUP BY ALL),
between_rows AS (SELECT item_id, place_id, date AS until, lag(date) OVER (PARTITION BY item_id, place_id ORDER BY date) AS since FROM d),
gap AS (SELECT item_id, g.place_id, MIN(o.date) AS first_day, MAX(o.date) AS last_day, COUNT(*) AS gap_days
        FROM between_rows g JOIN opened o ON o.place_id = g.place_id AND o.date > since AND o.date < until GROUP BY item_id, g.place_id, until)
SELECT item_id, place_id, first_day, last_day, gap_days, pow((open_days - sale_days) / open_days, gap_days) AS chance,
  CAST(units / open_days * gap_days AS DOUBLE) AS expected_units
FROM gap JOIN span USING (item_id, place_id) WHERE pow((open_days - sale_days) / open_days, gap_days) < 0.01
"""
