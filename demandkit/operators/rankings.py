"""Top and bottom item lists. Each ranks with ``orderBy(..).limit(n)`` (a top-k per task, then
one small merge) and numbers the n survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.catalog import ITEM_NAMES_SQL, with_names
from demandkit.operators.cleaning import ITEM_CATALOG_SQL
from demandkit.operators.demand import DAILY_DEMAND_SQL, item_totals


def _ranked(top: DataFrame, *order) -> DataFrame:
    """Number rows of an already limited frame 1..n in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_items_by_orders(catalog: DataFrame, n: int = 50) -> DataFrame:
    """Catalog items with the most all-time orders (one row per id, best-counted row kept)."""
    rows = catalog.filter(F.col("item_id").isNotNull() & F.col("order_count").isNotNull())
    best = rows.groupBy("item_id").agg(
        F.min(
            F.struct(
                (-F.col("order_count")).alias("neg_count"),
                F.col("item_name").isNull().alias("no_name"),
                F.col("item_name").alias("name"),
            )
        ).alias("b")
    )
    per_item = best.select(
        "item_id",
        F.col("b.name").alias("item_name"),
        (-F.col("b.neg_count")).alias("order_count"),
    )
    top = per_item.orderBy(F.desc("order_count"), "item_id").limit(n)
    return _ranked(top, F.desc("order_count"), "item_id").select(
        F.col("rank").cast("int"), "item_id", "item_name", F.col("order_count").cast("bigint")
    )


def best_sellers(demand: DataFrame, names: DataFrame, n: int = 20, keys=("item_id",)) -> DataFrame:
    """Items with the most units; ties by smaller id. Names are looked up for the n kept rows only."""
    totals = demand.groupBy(*keys).agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    top = totals.orderBy(F.desc("total_quantity"), *keys).limit(n)
    named = with_names(top, names)
    return _ranked(named, F.desc("total_quantity"), *keys).select(
        F.col("rank").cast("int"),
        *keys,
        "item_name",
        "total_quantity",
        F.lit("best_seller").alias("status"),
    )


def best_seller_share(sellers: DataFrame) -> DataFrame:
    """Each top seller's percentage of the top-n total (0 everywhere when that total is not positive)."""
    total = F.sum("total_quantity").over(Window.partitionBy())
    share = F.when(total > 0, F.col("total_quantity") / total * 100.0).otherwise(F.lit(0.0))
    return sellers.select("rank", "item_id", "total_quantity", share.cast("double").alias("share_pct"))


def slow_movers(demand: DataFrame, names: DataFrame, n: int = 50, max_daily_avg: float = 1.0) -> DataFrame:
    """Items whose units per day over their own selling span are at most ``max_daily_avg``.

    velocity = total / (last date - first date + 1); the n lowest, ties by id, are kept;
    ``avg_daily_demand`` is velocity rounded half-even to 3 decimals.
    """
    t = item_totals(demand)
    span = F.datediff("last_date", "first_date") + 1
    velocity = F.col("total_quantity").cast("double") / span
    slow = t.withColumn("velocity", velocity).filter(F.col("velocity") <= F.lit(float(max_daily_avg)))
    top = slow.orderBy("velocity", "item_id").limit(n)
    named = with_names(top, names)
    return _ranked(named, "velocity", "item_id").select(
        F.col("rank").cast("int"),
        "item_id",
        "item_name",
        "total_quantity",
        "sale_days",
        F.bround("velocity", 3).alias("avg_daily_demand"),
        F.lit("slow_moving").alias("status"),
    )


def slow_mover_severity(slow: DataFrame) -> DataFrame:
    """Grade slow movers Critical (< 0.1 a day), Slow (< 0.5) or Moderate, with the critical count."""
    severity = (
        F.when(F.col("avg_daily_demand") < 0.1, F.lit("Critical"))
        .when(F.col("avg_daily_demand") < 0.5, F.lit("Slow"))
        .otherwise(F.lit("Moderate"))
    )
    graded = slow.select("rank", "item_id", "avg_daily_demand", severity.alias("severity"))
    critical = F.count_if(F.col("severity") == "Critical").over(Window.partitionBy())
    return graded.withColumn("critical_count", critical.cast("bigint"))


def lowest_volume_items(demand: DataFrame, names: DataFrame, n: int = 20) -> DataFrame:
    """The n items with the fewest units (negative totals first), with their sale days."""
    t = item_totals(demand)
    top = t.orderBy("total_quantity", "item_id").limit(n)
    named = with_names(top, names)
    return _ranked(named, "total_quantity", "item_id").select(
        F.col("rank").cast("int"), "item_id", "item_name", "total_quantity", "sale_days"
    )


# Reference SQL (DuckDB, over views pos_lines and item_catalog).

_TOTALS = f"""
SELECT item_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(COUNT(*) AS BIGINT) AS sale_days,
  MIN(date) AS first_date, MAX(date) AS last_date
FROM ({DAILY_DEMAND_SQL}) d GROUP BY item_id
"""

def best_sellers_sql(n: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, item_id) AS INTEGER) AS rank, t.item_id,
  COALESCE(n.item_name, CAST(t.item_id AS VARCHAR)) AS item_name, total_quantity, 'best_seller' AS status
FROM ({_TOTALS}) t LEFT JOIN ({ITEM_NAMES_SQL}) n USING (item_id)
QUALIFY rank <= {int(n)}
"""


def slow_movers_sql(n: int, max_daily_avg: float = 1.0) -> str:
    return f"""
WITH v AS (SELECT *, CAST(total_quantity AS DOUBLE) / (date_diff('day', first_date, last_date) + 1) AS velocity FROM ({_TOTALS}) t)
SELECT CAST(row_number() OVER (ORDER BY velocity, item_id) AS INTEGER) AS rank, v.item_id,
  COALESCE(n.item_name, CAST(v.item_id AS VARCHAR)) AS item_name, total_quantity, sale_days,
  round_even(velocity, 3) AS avg_daily_demand, 'slow_moving' AS status
FROM v LEFT JOIN ({ITEM_NAMES_SQL}) n USING (item_id)
WHERE velocity <= {float(max_daily_avg)!r}
QUALIFY rank <= {int(n)}
"""


BEST_SELLERS_SQL = best_sellers_sql(20)
SLOW_MOVERS_SQL = slow_movers_sql(50)

LOWEST_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity, item_id) AS INTEGER) AS rank, t.item_id,
  COALESCE(n.item_name, CAST(t.item_id AS VARCHAR)) AS item_name, total_quantity, sale_days
FROM ({_TOTALS}) t LEFT JOIN ({ITEM_NAMES_SQL}) n USING (item_id)
QUALIFY rank <= 20
"""

TOP_ITEMS_BY_ORDERS_SQL = f"""
WITH best AS (
  SELECT item_id, item_name, order_count FROM ({ITEM_CATALOG_SQL}) c
  WHERE item_id IS NOT NULL AND order_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY order_count DESC, item_name NULLS LAST) = 1)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, item_id) AS INTEGER) AS rank, item_id, item_name, order_count
FROM best QUALIFY rank <= 50
"""

BEST_SELLER_SHARE_SQL = f"""
WITH b AS ({BEST_SELLERS_SQL})
SELECT rank, item_id, total_quantity,
  CASE WHEN SUM(total_quantity) OVER () > 0 THEN total_quantity / SUM(total_quantity) OVER () * 100.0 ELSE 0.0 END AS share_pct
FROM b
"""

SLOW_MOVER_SEVERITY_SQL = f"""
WITH s AS (SELECT rank, item_id, avg_daily_demand,
             CASE WHEN avg_daily_demand < 0.1 THEN 'Critical' WHEN avg_daily_demand < 0.5 THEN 'Slow' ELSE 'Moderate' END AS severity
           FROM ({SLOW_MOVERS_SQL}) m)
SELECT *, CAST(COUNT(*) FILTER (WHERE severity = 'Critical') OVER () AS BIGINT) AS critical_count FROM s
"""
