"""Estimated profit and loss from price-tier margins.

The till exports no usable cost, so each line's margin is assumed from its unit price. Line
values are doubles; totals are summed as exact decimals so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.cleaning import CLEAN_LINES_SQL

# Margin tiers: (highest unit price of the tier, margin percent); above the last, DEFAULT_TOP_MARGIN.
DEFAULT_MARGIN_TIERS = ((30.0, 30), (100.0, 40), (200.0, 45))
DEFAULT_TOP_MARGIN = 50
# Right-closed margin bands: (label, upper bound or None for the open top band).
MARGIN_BANDS = (
    ("Negative", 0),
    ("0-10%", 10),
    ("10-20%", 20),
    ("20-30%", 30),
    ("30-50%", 50),
    ("50%+", None),
)
AMOUNT = "decimal(38,6)"


def exact_mean(c: F.Column, money: str = "decimal(38,2)") -> F.Column:
    """Mean of a two-decimal money column: exact decimal sum over the row count, as double."""
    return F.try_divide(F.sum(c.cast(money)).cast("double"), F.count(c))


def margin_for_price(price: F.Column, tiers=DEFAULT_MARGIN_TIERS, top: int = DEFAULT_TOP_MARGIN) -> F.Column:
    expr = None
    for bound, pct in tiers:
        expr = F.when(price <= bound, F.lit(pct)) if expr is None else expr.when(price <= bound, F.lit(pct))
    return expr.otherwise(F.lit(top)).cast("int")


def line_pnl(lines: DataFrame, tiers=DEFAULT_MARGIN_TIERS, top_margin: int = DEFAULT_TOP_MARGIN) -> DataFrame:
    """Per clean line: margin percent by price tier, revenue, cost and profit (null price as 0)."""
    price0 = F.coalesce(F.col("price"), F.lit(0.0))
    margin = margin_for_price(price0, tiers, top_margin)
    out = lines.select(
        "id_item", "order_id", "item_id", "title", "price", "quantity", margin.alias("margin_pct")
    )
    price0 = F.coalesce(F.col("price"), F.lit(0.0))
    revenue = price0 * F.col("quantity")
    cost = price0 * (F.lit(1.0) - F.col("margin_pct") / 100.0) * F.col("quantity")
    return out.withColumn("revenue", revenue).withColumn("cost", cost).withColumn(
        "profit", F.col("revenue") - F.col("cost")
    )


def _exact_parts(df: DataFrame) -> DataFrame:
    """Exact decimal revenue and cost of each line next to its double values."""
    price = F.coalesce(F.col("price"), F.lit(0.0)).cast("decimal(20,2)")
    qty = F.col("quantity").cast("decimal(20,0)")
    rev = (price * qty).cast(AMOUNT)
    cost = (price * (F.lit(100) - F.col("margin_pct")).cast("decimal(5,0)") * qty / F.lit(100)).cast(AMOUNT)
    return df.withColumn("_rev", rev).withColumn("_cost", cost)


def pnl_overall(lp: DataFrame) -> DataFrame:
    """One row: total revenue, cost, profit, profit margin percent and mean line margin."""
    t = _exact_parts(lp).agg(
        F.coalesce(F.sum("_rev"), F.lit(0).cast(AMOUNT)).alias("r"),
        F.coalesce(F.sum("_cost"), F.lit(0).cast(AMOUNT)).alias("c"),
        F.avg("margin_pct").cast("double").alias("avg_margin_pct"),
    )
    return t.select(
        F.col("r").cast("double").alias("total_revenue"),
        F.col("c").cast("double").alias("total_cost"),
        (F.col("r") - F.col("c")).cast("double").alias("total_profit"),
        F.when(F.col("r") > 0, (F.col("r") - F.col("c")).cast("double") / F.col("r").cast("double") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("profit_margin_pct"),
        "avg_margin_pct",
    )


def item_pnl(lp: DataFrame) -> DataFrame:
    """Per (item_id, title) with a title: units, revenue, cost, profit, mean price, mean line margin."""
    g = (
        _exact_parts(lp.filter(F.col("title").isNotNull()))
        .groupBy("item_id", "title")
        .agg(
            F.sum("quantity").cast("bigint").alias("quantity_sold"),
            F.sum("_rev").alias("r"),
            F.sum("_cost").alias("c"),
            exact_mean(F.coalesce(F.col("price"), F.lit(0.0))).alias("avg_price"),
            F.avg("margin_pct").cast("double").alias("margin_pct"),
        )
    )
    return g.select(
        "item_id",
        "title",
        "quantity_sold",
        F.col("r").cast("double").alias("revenue"),
        F.col("c").cast("double").alias("cost"),
        (F.col("r") - F.col("c")).cast("double").alias("profit"),
        "avg_price",
        "margin_pct",
    )


def unit_values(lp: DataFrame) -> DataFrame:
    """Mean revenue and cost of one unit of each item over all its lines, whatever their title.

    Both are null when an item's units add up to 0 or less.
    """
    totals = _exact_parts(lp).groupBy("item_id").agg(F.sum("quantity").alias("q"), F.sum("_rev").alias("r"), F.sum("_cost").alias("c"))
    sold = F.when(F.col("q") > 0, F.col("q"))
    return totals.select("item_id", (F.col("r").cast("double") / sold).alias("unit_price"), (F.col("c").cast("double") / sold).alias("unit_cost"))


def bundle_profit(bundles: DataFrame, units: DataFrame) -> DataFrame:
    """What each two-item bundle earns at its discount. Values that follow from an unknown one are null."""
    for side in ("clear", "seller"):
        own = units.select(
            F.col("item_id").alias(f"{side}_item_id"), F.col("unit_price").alias(f"{side}_price"), F.col("unit_cost").alias(f"{side}_cost")
        )
        bundles = bundles.join(own, f"{side}_item_id", "left")
    price = F.col("bundle_price")
    return (
        bundles.withColumn("list_price", F.col("clear_price") + F.col("seller_price"))
        .withColumn("bundle_price", F.col("list_price") * (F.lit(1.0) - F.col("discount_pct") / 100.0))
        .withColumn("cost", F.col("clear_cost") + F.col("seller_cost"))
        .withColumn("profit", price - F.col("cost"))
        .select(
            "list_id", "bundle_id", "clear_item_id", "seller_item_id", "list_price", "bundle_price", "cost", "profit",
            (F.col("profit") / F.when(price > 0, price) * 100.0).alias("margin_pct"),
        )
    )


def _top(ip: DataFrame, n: int, *order) -> DataFrame:
    top = ip.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank",
        "item_id",
        F.substring("title", 1, 50).alias("title"),
        "quantity_sold",
        "revenue",
        "cost",
        "profit",
        "margin_pct",
    )


def top_profit_items(ip: DataFrame, n: int = 20) -> DataFrame:
    return _top(ip, n, F.desc("profit"), "item_id", "title")


def low_margin_items(ip: DataFrame, n: int = 20, min_quantity: int = 5) -> DataFrame:
    return _top(ip.filter(F.col("quantity_sold") > min_quantity), n, "margin_pct", "item_id", "title")


def high_margin_items(ip: DataFrame, n: int = 20, min_quantity: int = 5) -> DataFrame:
    return _top(ip.filter(F.col("quantity_sold") > min_quantity), n, F.desc("margin_pct"), "item_id", "title")


def loss_making_items(ip: DataFrame, n: int = 20) -> DataFrame:
    return _top(ip.filter(F.col("profit") < 0), n, "profit", "item_id", "title")


def margin_band(margin: F.Column) -> tuple[F.Column, F.Column]:
    """(label, order) of the right-closed band holding ``margin``."""
    label = None
    order = None
    for i, (name, upper) in enumerate(MARGIN_BANDS, start=1):
        if upper is None:
            label = label.otherwise(F.lit(name))
            order = order.otherwise(F.lit(i))
        elif label is None:
            label = F.when(margin <= upper, F.lit(name))
            order = F.when(margin <= upper, F.lit(i))
        else:
            label = label.when(margin <= upper, F.lit(name))
            order = order.when(margin <= upper, F.lit(i))
    return label, order


def margin_distribution(ip: DataFrame) -> DataFrame:
    """Item-title rows per right-closed margin band; empty bands are omitted."""
    label, order = margin_band(F.col("margin_pct"))
    return (
        ip.filter(F.col("margin_pct").isNotNull())
        .groupBy(label.alias("band"), order.cast("int").alias("band_order"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("item_count"))
    )


def pricing_alerts(dist: DataFrame) -> DataFrame:
    """Alerts from the band counts: High for any loss, Medium for more than 10 thin (0-10%)
    margins, Opportunity for any above 50%; each row carries the summary counts."""

    def band(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("band") == name, F.col("item_count"))), F.lit(0)).cast("bigint")

    counts = dist.agg(
        band("Negative").alias("neg"),
        band("0-10%").alias("b0"),
        band("10-20%").alias("b10"),
        band("30-50%").alias("b30"),
        band("50%+").alias("b50"),
    )
    alerts = F.array(
        F.struct(F.lit("High").alias("level"), F.col("neg").alias("item_count"), (F.col("neg") > 0).alias("raised")),
        F.struct(F.lit("Medium").alias("level"), F.col("b0").alias("item_count"), (F.col("b0") > 10).alias("raised")),
        F.struct(F.lit("Opportunity").alias("level"), F.col("b50").alias("item_count"), (F.col("b50") > 0).alias("raised")),
    )
    return (
        counts.select(
            F.explode(alerts).alias("a"),
            F.col("neg").alias("loss_items"),
            (F.col("b0") + F.col("b10")).alias("low_margin_items"),
            (F.col("b30") + F.col("b50")).alias("high_margin_items"),
        )
        .filter(F.col("a.raised"))
        .select("a.level", "a.item_count", "loss_items", "low_margin_items", "high_margin_items")
    )


def performance_bands(ip: DataFrame, low: float = 35, medium: float = 42, high: float = 48) -> DataFrame:
    """Label each item-title margin poor / fair / good / excellent against ascending thresholds."""
    m = F.col("margin_pct")
    band = (
        F.when(m.isNull(), F.lit(None))
        .when(m < low, F.lit("poor"))
        .when(m < medium, F.lit("fair"))
        .when(m < high, F.lit("good"))
        .otherwise(F.lit("excellent"))
    )
    return ip.select("item_id", "title", "margin_pct", band.cast("string").alias("band"))


# Reference SQL (DuckDB, over a view named pos_lines).

LINE_PNL_SQL = f"""
WITH p AS (SELECT *, COALESCE(price, 0.0) AS price0 FROM ({CLEAN_LINES_SQL}) c),
m AS (SELECT *, CAST(CASE WHEN price0 <= 30 THEN 30 WHEN price0 <= 100 THEN 40 WHEN price0 <= 200 THEN 45 ELSE 50 END AS INTEGER)
             AS margin_pct FROM p)
SELECT id_item, order_id, item_id, title, price, quantity, margin_pct,
  price0 * quantity AS revenue,
  price0 * (CAST(1 AS DOUBLE) - margin_pct / CAST(100 AS DOUBLE)) * quantity AS cost,
  price0 * quantity - price0 * (CAST(1 AS DOUBLE) - margin_pct / CAST(100 AS DOUBLE)) * quantity AS profit
FROM m
"""

_EXACT_LINES = f"""
SELECT *, CAST(CAST(COALESCE(price, 0) AS DECIMAL(20,2)) * quantity AS DECIMAL(38,6)) AS r,
  CAST(CAST(COALESCE(price, 0) AS DECIMAL(20,2)) * (100 - margin_pct) * quantity / 100 AS DECIMAL(38,6)) AS c
FROM ({LINE_PNL_SQL}) l
"""

PNL_OVERALL_SQL = f"""
WITH t AS (SELECT COALESCE(SUM(r), 0) AS r, COALESCE(SUM(c), 0) AS c, AVG(margin_pct) AS avg_margin_pct FROM ({_EXACT_LINES}) x)
SELECT CAST(r AS DOUBLE) AS total_revenue, CAST(c AS DOUBLE) AS total_cost, CAST(r - c AS DOUBLE) AS total_profit,
  CASE WHEN r > 0 THEN CAST(r - c AS DOUBLE) / CAST(r AS DOUBLE) * 100.0 ELSE 0.0 END AS profit_margin_pct,
  CAST(avg_margin_pct AS DOUBLE) AS avg_margin_pct
FROM t
"""

ITEM_PNL_SQL = f"""
SELECT item_id, title, CAST(SUM(quantity) AS BIGINT) AS quantity_sold, CAST(SUM(r) AS DOUBLE) AS revenue,
  CAST(SUM(c) AS DOUBLE) AS cost, CAST(SUM(r) - SUM(c) AS DOUBLE) AS profit,
  CAST(SUM(CAST(COALESCE(price, 0) AS DECIMAL(38,2))) AS DOUBLE) / COUNT(*) AS avg_price,
  CAST(AVG(margin_pct) AS DOUBLE) AS margin_pct
FROM ({_EXACT_LINES}) x WHERE title IS NOT NULL GROUP BY item_id, title
"""


def _top_sql(where: str, order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}, item_id, title) AS INTEGER) AS rank, item_id, left(title, 50) AS title,
  quantity_sold, revenue, cost, profit, margin_pct
FROM ({ITEM_PNL_SQL}) i WHERE {where}
QUALIFY rank <= 20
"""


TOP_PROFIT_SQL = _top_sql("true", "profit DESC")
LOW_MARGIN_SQL = _top_sql("quantity_sold > 5", "margin_pct")
HIGH_MARGIN_SQL = _top_sql("quantity_sold > 5", "margin_pct DESC")
LOSS_MAKING_SQL = _top_sql("profit < 0", "profit")

MARGIN_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN margin_pct <= 0 THEN 'Negative' WHEN margin_pct <= 10 THEN '0-10%' WHEN margin_pct <= 20 THEN '10-20%'
            WHEN margin_pct <= 30 THEN '20-30%' WHEN margin_pct <= 50 THEN '30-50%' ELSE '50%+' END AS band,
  CAST(CASE WHEN margin_pct <= 0 THEN 1 WHEN margin_pct <= 10 THEN 2 WHEN margin_pct <= 20 THEN 3
            WHEN margin_pct <= 30 THEN 4 WHEN margin_pct <= 50 THEN 5 ELSE 6 END AS INTEGER) AS band_order,
  CAST(COUNT(*) AS BIGINT) AS item_count
FROM ({ITEM_PNL_SQL}) i WHERE margin_pct IS NOT NULL GROUP BY 1, 2
"""

PERFORMANCE_BANDS_SQL = f"""
SELECT item_id, title, margin_pct,
  CASE WHEN margin_pct IS NULL THEN NULL WHEN margin_pct < 35 THEN 'poor' WHEN margin_pct < 42 THEN 'fair'
       WHEN margin_pct < 48 THEN 'good' ELSE 'excellent' END AS band
FROM ({ITEM_PNL_SQL}) i
"""

PRICING_ALERTS_SQL = f"""
WITH d AS ({MARGIN_DISTRIBUTION_SQL}),
c AS (SELECT COALESCE(SUM(item_count) FILTER (WHERE band = 'Negative'), 0) AS neg,
        COALESCE(SUM(item_count) FILTER (WHERE band = '0-10%'), 0) AS b0,
        COALESCE(SUM(item_count) FILTER (WHERE band = '10-20%'), 0) AS b10,
        COALESCE(SUM(item_count) FILTER (WHERE band = '30-50%'), 0) AS b30,
        COALESCE(SUM(item_count) FILTER (WHERE band = '50%+'), 0) AS b50 FROM d),
a AS (SELECT 'High' AS level, neg AS item_count, neg > 0 AS raised, * FROM c
      UNION ALL SELECT 'Medium', b0, b0 > 10, * FROM c
      UNION ALL SELECT 'Opportunity', b50, b50 > 0, * FROM c)
SELECT level, CAST(item_count AS BIGINT) AS item_count, CAST(neg AS BIGINT) AS loss_items,
  CAST(b0 + b10 AS BIGINT) AS low_margin_items, CAST(b30 + b50 AS BIGINT) AS high_margin_items
FROM a WHERE raised
"""
