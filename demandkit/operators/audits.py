"""Checks of the exported lines themselves: recorded order totals, and items whose id got lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.parsing import is_closed_status, numeric_text, parse_order_time, strip_ws, truncated_quantity, whole_number
from demandkit.operators.cleaning import CLEAN_LINES_SQL, TYPED_LINES_SQL, sql_number, sql_strip


def sold_lines(raw: DataFrame) -> DataFrame:
    """Raw lines of closed orders with a readable time, whatever their item id says."""
    return raw.filter(is_closed_status("status_order") & parse_order_time("created_order").isNotNull())


def reconcile_orders(raw: DataFrame) -> DataFrame:
    """Each order's recorded total against the sum of its lines.

    A line that was exported several times (same ``id_item``) counts once. ``lines_amount`` is null if any line
    has no numeric price or quantity. Quantities count as exported, so 1.5 units at 10 are 15 and refunds are
    negative. Lines are shuffled once, by order.
    """
    amount = numeric_text("price") * numeric_text("quantity")
    lines = sold_lines(raw).select("order_id", "id_item", amount.alias("amount"), numeric_text("total_amount").alias("total"))
    once = lines.repartition("order_id").groupBy("order_id", "id_item").agg(F.max("amount").alias("amount"), F.max("total").alias("total"))
    orders = once.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.when(F.count("amount") == F.count(F.lit(1)), F.sum("amount")).alias("lines_amount"),
        F.max("total").alias("order_total"),
    )
    difference = F.col("difference")
    return orders.withColumn("difference", F.round(F.col("order_total") - F.col("lines_amount"), 4)).withColumn(
        "status",
        F.when(F.col("order_total").isNull(), "no_total")
        .when(F.col("lines_amount").isNull(), "unpriced")
        .when(difference == 0, "matched")
        .when(difference > 0, "over")
        .otherwise("under"),
    )


def title_key(title: str) -> F.Column:
    """What titles that differ only in letter case and white space have in common; null for a blank title."""
    words = F.lower(F.regexp_replace(strip_ws(title), r"\s+", " "))
    return F.when(words != "", F.unhex(F.md5(words)))


def titled_lines(raw: DataFrame) -> DataFrame:
    """The columns of sold lines that :func:`recover_item_ids` needs; ``known_id`` is null where the id is unusable."""
    known = whole_number("item_id")
    return sold_lines(raw).select(
        "id_item",
        F.when(known.isNull(), F.col("title")).alias("title"),
        truncated_quantity("quantity").alias("quantity"),
        known.alias("known_id"),
        title_key("title").alias("title_key"),
    )


def recover_item_ids(lines: DataFrame) -> DataFrame:
    """The likeliest item of every sold line without a usable id: the one sold most often under the same title.

    ``title_share`` is that item's share of the lines with this title. Both are null if the title is blank or
    was never sold with an id. ``lines`` come from :func:`titled_lines`; titles are grouped by a 16-byte digest,
    because free-text ones can be very long.
    """
    sold = lines.filter(F.col("known_id").isNotNull() & F.col("title_key").isNotNull())
    counts = sold.groupBy("title_key", "known_id").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("title_key").agg(F.min(F.struct((-F.col("n")).alias("less"), "known_id")).alias("best"), F.sum("n").alias("n"))
    items = best.select("title_key", F.col("best.known_id").alias("item_id"), (-F.col("best.less") / F.col("n")).alias("title_share"))
    lost = lines.filter(F.col("known_id").isNull()).drop("known_id")
    return lost.join(items, "title_key", "left").select("id_item", "title", "quantity", "item_id", "title_share")


# Reference SQL (DuckDB, over a view named pos_lines).

_SOLD_SQL = f"SELECT * FROM ({TYPED_LINES_SQL}) t WHERE order_date IS NOT NULL AND is_closed"

RECONCILE_ORDERS_SQL = f"""
WITH sold AS (SELECT DISTINCT id_item FROM ({_SOLD_SQL}) s),
l AS (SELECT DISTINCT id_item, order_id, {sql_number(sql_strip('price'))} * {sql_number(sql_strip('quantity'))} AS amount,
        {sql_number(sql_strip('total_amount'))} AS total FROM pos_lines SEMI JOIN sold USING (id_item)),
o AS (SELECT order_id, COUNT(*) AS line_count, CASE WHEN COUNT(amount) = COUNT(*) THEN SUM(amount) END AS lines_amount,
        MAX(total) AS order_total FROM l GROUP BY 1),
d AS (SELECT *, round(order_total - lines_amount, 4) AS difference FROM o)
SELECT *, CASE WHEN order_total IS NULL THEN 'no_total' WHEN lines_amount IS NULL THEN 'unpriced' WHEN difference = 0 THEN 'matched'
  WHEN difference > 0 THEN 'over' ELSE 'under' END AS status FROM d
"""


def _sql_title(x: str) -> str:
    return f"nullif(lower(regexp_replace({sql_strip(x)}, '\\s+', ' ', 'g')), '')"


RECOVER_ITEM_IDS_SQL = f"""
WITH c AS (SELECT {_sql_title('title')} AS k, item_id, COUNT(*) AS n FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2),
b AS (SELECT k, item_id, n / SUM(n) OVER (PARTITION BY k) AS title_share FROM c WHERE k IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, item_id) = 1)
SELECT s.id_item, s.title, s.quantity, b.item_id, b.title_share
FROM ({_SOLD_SQL}) s LEFT JOIN b ON {_sql_title('s.title')} = b.k WHERE s.item_id IS NULL
"""
