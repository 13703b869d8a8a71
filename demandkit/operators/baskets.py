"""Co-purchase counts, frequent pairs, clearance candidates, bundles and surprise bags.

Pairs come from a self-join of the distinct (order, item) edges on ``order_id``: each order's
pairs are produced by the join and counted with map-side partial aggregation. The pairs of a very large
order are dealt out to many tasks; no order is ever collected into a single row. Where only some items matter (frequent pairs,
bundles), the edges are pruned to those items before pairing, which loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.catalog import ITEM_NAMES_SQL
from demandkit.operators.cleaning import ORDER_BASKETS_SQL
from demandkit.operators.rankings import best_sellers_sql, slow_movers_sql
from demandkit.sources.tables import fresh_path

# Surprise-bag sizes: (name, initial, fewest items, most items, price, variety).
BAG_SIZES = (
    ("small", "S", 3, 4, 29.0, "low"),
    ("medium", "M", 5, 7, 49.0, "medium"),
    ("large", "L", 8, 12, 79.0, "high"),
)
BAG_DISCOUNT = 0.50
BUNDLE_DISCOUNT = 0.15
MIN_POOL_FOR_BAGS = 5


#: Items of an order from which on its pairs are found by several tasks.
LARGE_ORDER = 2_000


def sized_baskets(baskets: DataFrame) -> DataFrame:
    """Add ``order_items``, how many items each order has, unless ``baskets`` has it."""
    if "order_items" in baskets.columns:
        return baskets
    return baskets.withColumn("order_items", F.count(F.lit(1)).over(Window.partitionBy("order_id")))


def store_baskets(baskets: DataFrame, buckets: int | None = None) -> DataFrame:
    """Store the edges in buckets by order, sorted, with each order's size.

    Joins on ``order_id`` then read matching buckets side by side and need no shuffle. ``buckets`` is the
    session's number of shuffle partitions by default.
    """
    spark = baskets.sparkSession
    path = fresh_path(spark, "baskets")
    name = "baskets_" + path.rsplit("-", 1)[1]
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = sized_baskets(baskets).repartition(count, "order_id")
    rows.write.bucketBy(count, "order_id").sortBy("order_id").option("path", path).saveAsTable(name)
    return spark.table(name)


def _pairs(edges: DataFrame, large: int = LARGE_ORDER) -> DataFrame:
    """Every pair of items of each order, as item_id_a < item_id_b.

    Usual orders are joined whole. The items of a larger order are dealt into blocks, and every pair of blocks
    is a key of its own, so its pairs, whose number grows with the square of its size, spread over many tasks.
    """
    sized = sized_baskets(edges)
    usual = sized.filter(F.col("order_items") <= large)
    a = usual.select("order_id", F.col("item_id").alias("item_id_a"))
    b = usual.select("order_id", F.col("item_id").alias("item_id_b"))
    pairs = a.join(b, "order_id").filter(F.col("item_id_a") < F.col("item_id_b"))

    blocks = F.ceil(F.col("order_items") / large).cast("int")
    dealt = (
        sized.filter(F.col("order_items") > large)
        .select("order_id", "item_id", F.pmod(F.xxhash64("item_id"), blocks).cast("int").alias("block"), blocks.alias("blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("order_id", "item_id", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    tile = ["order_id", "one", "two"]
    # The rows lie together by order, which would do for the join but leave it to one task.
    dealt = dealt.repartition(*tile)
    left = dealt.select(*tile, F.col("item_id").alias("item_id_a"), F.col("block").alias("block_a"))
    right = dealt.select(*tile, F.col("item_id").alias("item_id_b"), F.col("block").alias("block_b"))
    across = (F.col("one") == F.col("two")) | (F.col("block_a") != F.col("block_b"))
    tiled = left.join(right, tile).filter((F.col("item_id_a") < F.col("item_id_b")) & across)
    return pairs.unionByName(tiled.select("order_id", "item_id_a", "item_id_b"))


def copurchase_counts(baskets: DataFrame, large: int = LARGE_ORDER) -> DataFrame:
    """Orders containing both items, per unordered pair ``item_id_a < item_id_b``."""
    return _pairs(baskets, large).groupBy("item_id_a", "item_id_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders_together"))


def frequent_pairs(baskets: DataFrame, names: DataFrame, min_pairs: int = 50, n: int = 10) -> DataFrame:
    """The n pairs bought together most often with at least ``min_pairs`` common orders.

    A pair cannot occur in more orders than either item, so items in fewer than ``min_pairs``
    orders are removed before pairing.
    """
    frequent_items = (
        baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_pairs)
    )
    pruned = baskets.join(frequent_items.select("item_id"), "item_id", "left_semi")
    counts = copurchase_counts(pruned).filter(F.col("orders_together") >= min_pairs)
    order = (F.desc("orders_together"), "item_id_a", "item_id_b")
    top = counts.orderBy(*order).limit(n)
    la = names.select(F.col("item_id").alias("item_id_a"), F.col("item_name").alias("item_name_a"))
    lb = names.select(F.col("item_id").alias("item_id_b"), F.col("item_name").alias("item_name_b"))
    named = top.join(la, "item_id_a", "left").join(lb, "item_id_b", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "item_id_a",
        F.coalesce("item_name_a", F.col("item_id_a").cast("string")).alias("item_name_a"),
        "item_id_b",
        F.coalesce("item_name_b", F.col("item_id_b").cast("string")).alias("item_name_b"),
        "orders_together",
    )


def clearance_candidates(
    watchlist: DataFrame, slow: DataFrame, sellers: DataFrame, item_names: DataFrame
) -> DataFrame:
    """Items to clear per request.

    Each watch list (``list_id``) gives its entries in position order with reason
    ``near_expiry``; one extra request with a null ``list_id`` holds the slow movers in rank
    order (reason ``slow_moving``). ``in_bundle_pool`` is false for best sellers.
    """
    lists = watchlist.dropDuplicates(["list_id", "position"]).select(
        F.col("list_id").cast("bigint").alias("list_id"),
        F.col("position").cast("int").alias("position"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.lit("near_expiry").alias("reason"),
    )
    slow_req = slow.select(
        F.lit(None).cast("bigint").alias("list_id"),
        F.col("rank").cast("int").alias("position"),
        "item_id",
        F.lit("slow_moving").alias("reason"),
    )
    cands = lists.unionByName(slow_req)
    seller_ids = sellers.select(F.col("item_id").alias("_sid"), F.lit(True).alias("_is_seller"))
    # The seller list is a top-n (n rows at most), so broadcasting it is bounded.
    flagged = cands.join(F.broadcast(seller_ids), F.col("item_id") == F.col("_sid"), "left")
    lookup = item_names.select(F.col("item_id").alias("_nid"), F.col("item_name").alias("_nname"))
    named = flagged.join(lookup, F.col("item_id") == F.col("_nid"), "left")
    return named.select(
        "list_id",
        "position",
        "item_id",
        F.coalesce("_nname", F.col("item_id").cast("string")).alias("item_name"),
        "reason",
        F.col("_is_seller").isNull().alias("in_bundle_pool"),
    )


def smart_bundles(
    candidates: DataFrame,
    sellers: DataFrame,
    baskets: DataFrame,
    per_item: int = 3,
    discount: float = BUNDLE_DISCOUNT,
) -> DataFrame:
    """Pair each bundle-pool candidate with its best-scoring best sellers.

    score = 10 x orders with both + seller units / 100; the ``per_item`` best per candidate are
    kept (ties by seller rank) and numbered ``B001``.. per request by candidate position, then
    score. Co-purchases are counted only between candidate and seller items.
    """
    pool = candidates.filter(F.col("in_bundle_pool"))
    seller_rows = sellers.select(
        F.col("item_id").alias("seller_item_id"),
        F.col("total_quantity").alias("seller_total"),
        F.col("rank").alias("seller_rank"),
    )
    # Co-purchases between candidate items and sellers, from baskets pruned to those items.
    cand_items = pool.select(F.col("item_id").alias("clear_item_id")).distinct()
    cand_edges = baskets.join(cand_items, F.col("item_id") == F.col("clear_item_id"), "left_semi").select(
        "order_id", F.col("item_id").alias("clear_item_id")
    )
    seller_edges = baskets.join(
        seller_rows.select("seller_item_id"), F.col("item_id") == F.col("seller_item_id"), "left_semi"
    ).select("order_id", F.col("item_id").alias("seller_item_id"))
    co = (
        cand_edges.join(seller_edges, "order_id")
        .filter(F.col("clear_item_id") != F.col("seller_item_id"))
        .groupBy("clear_item_id", "seller_item_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copurchase"))
    )
    # Every candidate meets every seller: the seller list is a bounded top-n, attached as one
    # scalar array and exploded, so each candidate fans out to at most n rows.
    seller_list = seller_rows.agg(F.collect_list(F.struct("seller_item_id", "seller_total", "seller_rank"))).scalar()
    scored = (
        pool.select("list_id", "position", F.col("item_id").alias("clear_item_id"), "reason")
        .select("list_id", "position", "clear_item_id", "reason", F.explode(seller_list).alias("s"))
        .select("list_id", "position", "clear_item_id", "reason", "s.*")
        .join(co, ["clear_item_id", "seller_item_id"], "left")
        .withColumn("copurchase", F.coalesce("copurchase", F.lit(0)).cast("bigint"))
        .withColumn("score", F.col("copurchase") * 10.0 + F.col("seller_total") / 100.0)
    )
    best = scored.withColumn(
        "pick",
        F.row_number().over(
            Window.partitionBy("list_id", "position").orderBy(F.desc("score"), "seller_rank")
        ),
    ).filter(F.col("pick") <= per_item)
    numbered = best.withColumn(
        "n", F.row_number().over(Window.partitionBy("list_id").orderBy("position", "pick"))
    )
    return numbered.select(
        "list_id",
        F.format_string("B%03d", F.col("n")).alias("bundle_id"),
        "position",
        "clear_item_id",
        "seller_item_id",
        F.col("seller_total").cast("bigint").alias("seller_total"),
        "copurchase",
        F.bround("score", 2).alias("pairing_score"),
        F.lit(int(round(discount * 100))).cast("int").alias("discount_pct"),
        "reason",
    )


def bundle_strength(bundles: DataFrame) -> DataFrame:
    """Strong above 10 co-purchases, Good above 0, else Strategic; the action follows the reason."""
    strength = (
        F.when(F.col("copurchase") > 10, F.lit("Strong"))
        .when(F.col("copurchase") > 0, F.lit("Good"))
        .otherwise(F.lit("Strategic"))
    )
    action = F.when(F.col("reason") == "near_expiry", F.lit("clear_with_discount")).otherwise(F.lit("boost_slow_seller"))
    order = F.row_number().over(Window.partitionBy("list_id").orderBy(F.desc("pairing_score"), "bundle_id"))
    return bundles.select(
        "list_id", "bundle_id", strength.alias("strength"), action.alias("action"), order.cast("int").alias("display_order")
    )


def _pool_sizes(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("list_id").agg(F.count(F.lit(1)).cast("bigint").alias("pool_size"))


def surprise_bag_plan(candidates: DataFrame, discount: float = BAG_DISCOUNT, sizes=BAG_SIZES) -> DataFrame:
    """Bag sizes each request's pool supports, with bags available = pool // ((min + max) // 2)."""
    size_rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("size_order"),
                F.lit(name).alias("size"),
                F.lit(initial).alias("initial"),
                F.lit(lo).alias("min_items"),
                F.lit(hi).alias("max_items"),
                F.lit(price).alias("fixed_price"),
                F.lit(variety).alias("variety"),
            )
            for i, (name, initial, lo, hi, price, variety) in enumerate(sizes, start=1)
        ]
    )
    kept = (
        _pool_sizes(candidates)
        .select("list_id", "pool_size", F.explode(size_rows).alias("z"))
        .select("list_id", "pool_size", "z.*")
        .filter(F.col("pool_size") >= F.col("min_items"))
    )
    pos = F.row_number().over(Window.partitionBy("list_id").orderBy("size_order"))
    return kept.select(
        "list_id",
        F.format_string("SB-%s%02d", F.col("initial"), pos).alias("bag_id"),
        "size",
        F.col("min_items").cast("int"),
        F.col("max_items").cast("int"),
        F.col("fixed_price").cast("double"),
        F.floor(F.col("pool_size") / F.floor((F.col("min_items") + F.col("max_items")) / 2)).cast("bigint").alias("bags_available"),
        "variety",
        F.lit(int(round(discount * 100))).cast("int").alias("discount_pct"),
    )


def surprise_bag_contents(plan: DataFrame, candidates: DataFrame) -> DataFrame:
    """The first ``max_items`` candidates of each request (position order) for every bag."""
    slots = candidates.withColumn("slot", F.row_number().over(Window.partitionBy("list_id").orderBy("position")))
    p = plan.select(F.col("list_id").alias("_lid"), "bag_id", "max_items")
    joined = slots.join(p, slots["list_id"].eqNullSafe(F.col("_lid")) & (F.col("slot") <= F.col("max_items")))
    return joined.select("list_id", "bag_id", F.col("slot").cast("int"), "item_id", "item_name")


def clearance_summary(candidates: DataFrame, min_pool: int = MIN_POOL_FOR_BAGS) -> DataFrame:
    """Per request: pool size, items saved (the pool), reason and whether bags are recommended."""
    return _pool_sizes(candidates).select(
        "list_id",
        "pool_size",
        F.col("pool_size").alias("items_saved"),
        F.when(F.col("list_id").isNull(), F.lit("slow_moving")).otherwise(F.lit("near_expiry")).alias("reason"),
        (F.col("pool_size") >= min_pool).alias("recommend_bags"),
    )


# Reference SQL (DuckDB, over a view named pos_lines).

COPURCHASE_COUNTS_SQL = f"""
WITH b AS ({ORDER_BASKETS_SQL})
SELECT a.item_id AS item_id_a, c.item_id AS item_id_b, CAST(COUNT(*) AS BIGINT) AS orders_together
FROM b a JOIN b c ON a.order_id = c.order_id AND a.item_id < c.item_id
GROUP BY 1, 2
"""

FREQUENT_PAIRS_SQL = f"""
WITH p AS ({COPURCHASE_COUNTS_SQL}), n AS ({ITEM_NAMES_SQL})
SELECT CAST(row_number() OVER (ORDER BY orders_together DESC, item_id_a, item_id_b) AS INTEGER) AS rank,
  item_id_a, COALESCE(na.item_name, CAST(item_id_a AS VARCHAR)) AS item_name_a,
  item_id_b, COALESCE(nb.item_name, CAST(item_id_b AS VARCHAR)) AS item_name_b, orders_together
FROM p LEFT JOIN n na ON na.item_id = p.item_id_a LEFT JOIN n nb ON nb.item_id = p.item_id_b
WHERE orders_together >= 50
QUALIFY rank <= 10
"""

CLEARANCE_CANDIDATES_SQL = f"""
WITH names AS ({ITEM_NAMES_SQL}),
sellers AS ({best_sellers_sql(10)}),
slow AS ({slow_movers_sql(20)}),
cands AS (
  SELECT DISTINCT ON (list_id, position) CAST(list_id AS BIGINT) AS list_id, CAST(position AS INTEGER) AS position,
    CAST(item_id AS BIGINT) AS item_id, 'near_expiry' AS reason FROM expiry_watchlist
  UNION ALL SELECT CAST(NULL AS BIGINT), rank, item_id, 'slow_moving' FROM slow)
SELECT c.list_id, c.position, c.item_id, COALESCE(n.item_name, CAST(c.item_id AS VARCHAR)) AS item_name, c.reason,
  c.item_id NOT IN (SELECT item_id FROM sellers) AS in_bundle_pool
FROM cands c LEFT JOIN names n USING (item_id)
"""

SMART_BUNDLES_SQL = f"""
WITH pool AS (SELECT * FROM ({CLEARANCE_CANDIDATES_SQL}) c WHERE in_bundle_pool),
sellers AS ({best_sellers_sql(10)}),
b AS ({ORDER_BASKETS_SQL}),
co AS (SELECT c.item_id AS clear_item_id, s.item_id AS seller_item_id, COUNT(*) AS copurchase
       FROM b c JOIN b s ON c.order_id = s.order_id AND c.item_id <> s.item_id
       WHERE c.item_id IN (SELECT item_id FROM pool) AND s.item_id IN (SELECT item_id FROM sellers) GROUP BY 1, 2),
scored AS (
  SELECT p.list_id, p.position, p.item_id AS clear_item_id, p.reason, s.item_id AS seller_item_id,
    s.total_quantity AS seller_total, s.rank AS seller_rank, CAST(COALESCE(co.copurchase, 0) AS BIGINT) AS copurchase,
    CAST(COALESCE(co.copurchase, 0) AS DOUBLE) * 10.0 + CAST(s.total_quantity AS DOUBLE) / 100.0 AS score
  FROM pool p CROSS JOIN sellers s
  LEFT JOIN co ON co.clear_item_id = p.item_id AND co.seller_item_id = s.item_id),
best AS (SELECT *, row_number() OVER (PARTITION BY list_id, position ORDER BY score DESC, seller_rank) AS pick FROM scored
         QUALIFY pick <= 3)
SELECT list_id, printf('B%03d', row_number() OVER (PARTITION BY list_id ORDER BY position, pick)) AS bundle_id, position,
  clear_item_id, seller_item_id, seller_total, copurchase, round_even(score, 2) AS pairing_score,
  {int(round(BUNDLE_DISCOUNT * 100))} AS discount_pct, reason
FROM best
"""

BUNDLE_STRENGTH_SQL = f"""
SELECT list_id, bundle_id,
  CASE WHEN copurchase > 10 THEN 'Strong' WHEN copurchase > 0 THEN 'Good' ELSE 'Strategic' END AS strength,
  CASE WHEN reason = 'near_expiry' THEN 'clear_with_discount' ELSE 'boost_slow_seller' END AS action,
  CAST(row_number() OVER (PARTITION BY list_id ORDER BY pairing_score DESC, bundle_id) AS INTEGER) AS display_order
FROM ({SMART_BUNDLES_SQL}) s
"""

_SIZES_VALUES = ", ".join(
    f"({i}, '{name}', '{initial}', {lo}, {hi}, {price!r}, '{variety}')"
    for i, (name, initial, lo, hi, price, variety) in enumerate(BAG_SIZES, start=1)
)

SURPRISE_BAG_PLAN_SQL = f"""
WITH pool AS (SELECT list_id, COUNT(*) AS pool_size FROM ({CLEARANCE_CANDIDATES_SQL}) c GROUP BY list_id),
sizes AS (SELECT * FROM (VALUES {_SIZES_VALUES}) t(size_order, size, initial, min_items, max_items, fixed_price, variety)),
k AS (SELECT p.list_id, p.pool_size, s.* FROM pool p JOIN sizes s ON p.pool_size >= s.min_items)
SELECT list_id, printf('SB-%s%02d', initial, row_number() OVER (PARTITION BY list_id ORDER BY size_order)) AS bag_id, size,
  CAST(min_items AS INTEGER) AS min_items, CAST(max_items AS INTEGER) AS max_items, CAST(fixed_price AS DOUBLE) AS fixed_price,
  CAST(pool_size // ((min_items + max_items) // 2) AS BIGINT) AS bags_available, variety,
  {int(round(BAG_DISCOUNT * 100))} AS discount_pct
FROM k
"""

SURPRISE_BAG_CONTENTS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY position) AS slot FROM ({CLEARANCE_CANDIDATES_SQL}) x),
p AS ({SURPRISE_BAG_PLAN_SQL})
SELECT c.list_id, p.bag_id, CAST(c.slot AS INTEGER) AS slot, c.item_id, c.item_name
FROM c JOIN p ON c.list_id IS NOT DISTINCT FROM p.list_id AND c.slot <= p.max_items
"""

CLEARANCE_SUMMARY_SQL = f"""
SELECT list_id, CAST(COUNT(*) AS BIGINT) AS pool_size, CAST(COUNT(*) AS BIGINT) AS items_saved,
  CASE WHEN list_id IS NULL THEN 'slow_moving' ELSE 'near_expiry' END AS reason, COUNT(*) >= {MIN_POOL_FOR_BAGS} AS recommend_bags
FROM ({CLEARANCE_CANDIDATES_SQL}) c GROUP BY list_id
"""
