"""Waste and stock-out indicators.

The rates are planning assumptions (share of slow stock wasted, share a forecast saves) and
are parameters with the customary defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.cleaning import CLEAN_LINES_SQL
from demandkit.operators.demand import DAILY_DEMAND_SQL

CRITICAL_WASTE_RATE = 0.30
MODERATE_WASTE_RATE = 0.15
SAVE_RATE = 0.60
STOCKOUT_PREVENTED_RATE = 0.5
ADDITIONAL_REVENUE_RATE = 0.3
IMPROVEMENT_POTENTIAL_PCT = 15.0


def waste_risk_tiers(demand: DataFrame) -> DataFrame:
    """Each item's total units against the item quartiles: critical (<= p25), moderate (<= p50),
    else healthy. Percentiles are exact with linear interpolation.

    The percentile aggregate keeps one count per distinct item total and merges partial maps,
    so it is bounded by the number of items, never by lines.
    """
    totals = demand.groupBy("item_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    q = totals.agg(F.percentile(F.col("total_quantity").cast("double"), F.array(F.lit(0.25), F.lit(0.5)))).scalar()
    tier = (
        F.when(F.col("total_quantity") <= F.col("p25"), F.lit("critical"))
        .when(F.col("total_quantity") <= F.col("p50"), F.lit("moderate"))
        .otherwise(F.lit("healthy"))
    )
    return totals.withColumn("p25", q[0]).withColumn("p50", q[1]).select(
        "item_id", "total_quantity", "p25", "p50", tier.alias("tier")
    )


PRICE_SUM = "decimal(38,2)"


def line_price_facts() -> list[F.Column]:
    """Aggregates of clean lines that :func:`waste_risk` and :func:`revenue_impact` need; they can
    ride along with the daily demand aggregation (``daily_demand(lines, *line_price_facts())``)."""
    price0 = F.coalesce("price", F.lit(0.0)).cast(PRICE_SUM)
    return [
        F.sum(price0).alias("price_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(price0 * F.col("quantity").cast("decimal(20,0)")).alias("revenue_base"),
    ]


def item_price_facts(lines: DataFrame) -> DataFrame:
    """Per item: exact sum of line prices (null as 0), line count and price x units."""
    return lines.groupBy("item_id").agg(*line_price_facts())


def waste_risk(
    tiers: DataFrame,
    lines: DataFrame | None = None,
    critical_rate: float = CRITICAL_WASTE_RATE,
    moderate_rate: float = MODERATE_WASTE_RATE,
    item_prices: DataFrame | None = None,
) -> DataFrame:
    """Tier counts, estimated waste units and revenue at risk (critical waste x mean line price of
    critical items, null price as 0). Line prices come from ``lines`` or from precomputed
    ``item_prices`` (item_id, price_sum, line_count)."""
    counts = tiers.agg(
        F.count_if(F.col("tier") == "critical").cast("bigint").alias("critical_items"),
        F.count_if(F.col("tier") == "moderate").cast("bigint").alias("moderate_items"),
        F.count_if(F.col("tier") == "healthy").cast("bigint").alias("healthy_items"),
        F.coalesce(F.sum(F.when(F.col("tier") == "critical", F.col("total_quantity"))), F.lit(0)).alias("crit_units"),
        F.coalesce(F.sum(F.when(F.col("tier") == "moderate", F.col("total_quantity"))), F.lit(0)).alias("mod_units"),
    )
    critical = tiers.filter(F.col("tier") == "critical").select("item_id")
    # Price sums and line counts per item first, so only one row per item meets the join.
    per_item = item_prices if item_prices is not None else item_price_facts(lines)
    mean_price = (
        per_item.join(critical, "item_id", "left_semi")
        .agg(F.try_divide(F.sum("price_sum").cast("double"), F.sum("line_count")))
        .scalar()
    )
    crit_waste = (F.lit(float(critical_rate)) * F.col("crit_units")).cast("bigint")
    mod_waste = (F.lit(float(moderate_rate)) * F.col("mod_units")).cast("bigint")
    return counts.select(
        "critical_items",
        "moderate_items",
        "healthy_items",
        (crit_waste + mod_waste).cast("bigint").alias("waste_units"),
        (crit_waste * F.coalesce(mean_price, F.lit(0.0))).cast("double").alias("revenue_at_risk"),
    )


def waste_avoided(risk: DataFrame, save_rate: float = SAVE_RATE) -> DataFrame:
    return risk.select(
        (F.lit(float(save_rate)) * F.col("waste_units")).cast("bigint").alias("units_saved"),
        (F.lit(float(save_rate)) * F.col("revenue_at_risk")).alias("revenue_protected"),
    )


def stockout_risk(demand: DataFrame, cv_limit: float = 1.0, prevented_rate: float = STOCKOUT_PREVENTED_RATE) -> DataFrame:
    """Items whose daily demand varies more than ``cv_limit`` (sample std / mean over their rows).

    The test is done on exact integer sums, so an item whose variation equals the limit is not
    counted because of rounding: for a positive mean, std / mean > c exactly when
    n (n S2 - S1^2) > c^2 (n - 1) S1^2, with S1 and S2 the sums of units and squared units.
    """
    exact = "decimal(38,0)"
    qty = F.col("quantity").cast(exact)
    per_item = demand.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(qty).alias("s1"),
        F.sum(qty * qty).alias("s2"),
        F.avg(F.col("quantity").cast("double")).alias("mean"),
        F.stddev_samp(F.col("quantity").cast("double")).alias("std"),
    )
    n, s1, s2 = F.col("n").cast(exact), F.col("s1"), F.col("s2")
    spread = n * s2 - s1 * s1
    # Both sides are whole numbers (times the squared limit), exact in double up to 2^53.
    lhs = (n * spread).cast("double")
    rhs = F.lit(float(cv_limit) ** 2) * ((n - 1) * s1 * s1).cast("double")
    high = (
        F.when(F.col("n") < 2, F.lit(False))
        .when(s1 == 0, spread > 0)
        .when(s1 > 0, lhs > rhs)
        .otherwise((F.coalesce(F.col("std"), F.lit(0.0)) / F.col("mean")) > F.lit(float(cv_limit)))
    )
    counted = per_item.agg(F.count_if(high).cast("bigint").alias("high_variance_items"))
    return counted.withColumn(
        "stockouts_prevented", (F.lit(float(prevented_rate)) * F.col("high_variance_items")).cast("bigint")
    )


def inventory_efficiency(tiers: DataFrame, improvement_pct: float = IMPROVEMENT_POTENTIAL_PCT) -> DataFrame:
    t = tiers.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        F.count_if(F.col("tier") == "healthy").cast("bigint").alias("healthy_items"),
        F.count_if(F.col("tier") == "critical").cast("bigint").alias("critical_count"),
        F.count_if(F.col("tier") == "moderate").cast("bigint").alias("moderate_count"),
    )
    total = F.col("total_items")

    def pct(c: F.Column) -> F.Column:
        return F.when(total > 0, c.cast("double") / total * 100.0).otherwise(F.lit(0.0))

    at_risk = F.col("critical_count") + F.col("moderate_count")
    return t.select(
        "total_items",
        "healthy_items",
        pct(F.col("healthy_items")).alias("efficiency_pct"),
        F.lit(float(improvement_pct)).alias("improvement_potential_pct"),
        "critical_count",
        "moderate_count",
        at_risk.cast("bigint").alias("total_at_risk"),
        pct(at_risk).alias("at_risk_pct"),
    )


def revenue_impact(
    lines: DataFrame | None,
    avoided: DataFrame,
    additional_rate: float = ADDITIONAL_REVENUE_RATE,
    item_prices: DataFrame | None = None,
) -> DataFrame:
    """Base revenue (price x units, null price as 0) from ``lines`` or from precomputed
    ``item_prices`` with a ``revenue_base`` column, and the revenue waste avoidance protects."""
    per_item = item_prices if item_prices is not None else item_price_facts(lines)
    base = per_item.agg(
        F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("double").alias("total_revenue_base")
    )
    p = avoided.select("revenue_protected").scalar()
    return base.select(
        "total_revenue_base",
        p.alias("revenue_protected"),
        (F.lit(float(additional_rate)) * p).alias("potential_additional_revenue"),
        (p / F.greatest(F.col("total_revenue_base"), F.lit(1.0)) * 100.0).alias("protected_pct"),
    )


def inventory_alerts(efficiency: DataFrame, stockout: DataFrame) -> DataFrame:
    """High when more than 10 critical items, Medium when more than 20 moderate, Low when more than
    5 erratic items; one row per raised alert."""
    alerts = F.array(
        F.struct(F.lit("High").alias("priority"), F.col("critical_count").alias("item_count"), (F.col("critical_count") > 10).alias("raised")),
        F.struct(F.lit("Medium").alias("priority"), F.col("moderate_count").alias("item_count"), (F.col("moderate_count") > 20).alias("raised")),
        F.struct(F.lit("Low").alias("priority"), F.col("high_variance_items").alias("item_count"), (F.col("high_variance_items") > 5).alias("raised")),
    )
    return (
        efficiency.withColumn("high_variance_items", stockout.select("high_variance_items").scalar())
        .select(F.explode(alerts).alias("a"))
        .filter(F.col("a.raised"))
        .select("a.priority", F.col("a.item_count").cast("bigint").alias("item_count"))
    )


# Reference SQL (DuckDB, over a view named pos_lines).

WASTE_RISK_TIERS_SQL = f"""
WITH t AS (SELECT item_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM ({DAILY_DEMAND_SQL}) d GROUP BY 1),
q AS (SELECT quantile_cont(CAST(total_quantity AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total_quantity AS DOUBLE), 0.5) AS p50 FROM t)
SELECT item_id, total_quantity, p25, p50,
  CASE WHEN total_quantity <= p25 THEN 'critical' WHEN total_quantity <= p50 THEN 'moderate' ELSE 'healthy' END AS tier
FROM t CROSS JOIN q
"""

STOCKOUT_RISK_SQL = f"""
WITH s AS (SELECT item_id, CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(quantity) AS HUGEINT) AS s1,
             CAST(SUM(CAST(quantity AS HUGEINT) * quantity) AS HUGEINT) AS s2,
             AVG(CAST(quantity AS DOUBLE)) AS m, COALESCE(stddev_samp(CAST(quantity AS DOUBLE)), 0) AS sd
           FROM ({DAILY_DEMAND_SQL}) d GROUP BY 1),
c AS (SELECT CAST(COUNT(*) FILTER (WHERE n >= 2 AND (
        (s1 = 0 AND n * s2 - s1 * s1 > 0)
        OR (s1 > 0 AND n * (n * s2 - s1 * s1) > (n - 1) * s1 * s1)
        OR (s1 < 0 AND sd / m > 1.0))) AS BIGINT) AS high_variance_items FROM s)
SELECT high_variance_items, CAST(trunc(0.5 * high_variance_items) AS BIGINT) AS stockouts_prevented FROM c
"""

INVENTORY_EFFICIENCY_SQL = f"""
WITH t AS (SELECT CAST(COUNT(*) AS BIGINT) AS total_items,
             CAST(COUNT(*) FILTER (WHERE tier = 'healthy') AS BIGINT) AS healthy_items,
             CAST(COUNT(*) FILTER (WHERE tier = 'critical') AS BIGINT) AS critical_count,
             CAST(COUNT(*) FILTER (WHERE tier = 'moderate') AS BIGINT) AS moderate_count
           FROM ({WASTE_RISK_TIERS_SQL}) w)
SELECT total_items, healthy_items,
  CASE WHEN total_items > 0 THEN healthy_items / total_items * 100.0 ELSE 0.0 END AS efficiency_pct,
  15.0::DOUBLE AS improvement_potential_pct, critical_count, moderate_count,
  critical_count + moderate_count AS total_at_risk,
  CASE WHEN total_items > 0 THEN (critical_count + moderate_count) / total_items * 100.0 ELSE 0.0 END AS at_risk_pct
FROM t
"""

_CLEAN = f"({CLEAN_LINES_SQL}) c"

WASTE_RISK_SQL = f"""
WITH t AS ({WASTE_RISK_TIERS_SQL}),
agg AS (SELECT CAST(COUNT(*) FILTER (WHERE tier = 'critical') AS BIGINT) AS critical_items,
          CAST(COUNT(*) FILTER (WHERE tier = 'moderate') AS BIGINT) AS moderate_items,
          CAST(COUNT(*) FILTER (WHERE tier = 'healthy') AS BIGINT) AS healthy_items,
          CAST(trunc(0.30 * COALESCE(SUM(total_quantity) FILTER (WHERE tier = 'critical'), 0)) AS BIGINT) AS crit_waste,
          CAST(trunc(0.15 * COALESCE(SUM(total_quantity) FILTER (WHERE tier = 'moderate'), 0)) AS BIGINT) AS mod_waste
        FROM t),
price AS (SELECT CAST(SUM(CAST(COALESCE(price, 0) AS DECIMAL(38,2))) AS DOUBLE) / COUNT(*) AS mean_price
          FROM {_CLEAN} WHERE item_id IN (SELECT item_id FROM t WHERE tier = 'critical'))
SELECT critical_items, moderate_items, healthy_items, crit_waste + mod_waste AS waste_units,
  crit_waste * COALESCE((SELECT mean_price FROM price), 0.0) AS revenue_at_risk
FROM agg
"""

WASTE_AVOIDED_SQL = f"""
SELECT CAST(trunc(0.60 * waste_units) AS BIGINT) AS units_saved, 0.60 * revenue_at_risk AS revenue_protected FROM ({WASTE_RISK_SQL}) w
"""

REVENUE_IMPACT_SQL = f"""
WITH b AS (SELECT CAST(COALESCE(SUM(CAST(COALESCE(price, 0) AS DECIMAL(20,2)) * quantity), 0) AS DOUBLE) AS total_revenue_base FROM {_CLEAN}),
a AS ({WASTE_AVOIDED_SQL})
SELECT total_revenue_base, revenue_protected, 0.3 * revenue_protected AS potential_additional_revenue,
  revenue_protected / greatest(total_revenue_base, 1.0) * 100.0 AS protected_pct
FROM b, a
"""

INVENTORY_ALERTS_SQL = f"""
WITH e AS ({INVENTORY_EFFICIENCY_SQL}), s AS ({STOCKOUT_RISK_SQL})
SELECT 'High' AS priority, critical_count AS item_count FROM e WHERE critical_count > 10
UNION ALL SELECT 'Medium', moderate_count FROM e WHERE moderate_count > 20
UNION ALL SELECT 'Low', high_variance_items FROM s WHERE high_variance_items > 5
"""
