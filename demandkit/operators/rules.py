"""Association rules: which items sell together more often than chance."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.sources.tables import stored

MIN_SUPPORT = 0.003
MIN_CONFIDENCE = 0.1


def least_count(share: float, total: int) -> int:
    """The smallest count that is at least ``share`` of ``total``, and at least 1."""
    count = max(1, math.ceil(share * total))
    while count > 1 and (count - 1) / total >= share:
        count -= 1
    while count / total < share:
        count += 1
    return count


def frequent_sets(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Every set of items that ``min_orders`` baskets or more hold: items (ascending), orders.

    ``baskets`` has each (order_id, item_id) once. Rare items can't be in a frequent set, so they leave
    first; what an order holds of the others is bounded by their number. The sets are mined by FP-growth,
    which deals the search out by item.
    """
    often = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    kept = baskets.join(often.select("item_id"), "item_id", "left_semi")
    orders = stored(kept.groupBy("order_id").agg(F.collect_list("item_id").alias("items")).select("items"), "frequent-items")
    held = orders.count()
    if not held:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, orders bigint")
    # Half an order below the limit, so that rounding the share never moves it.
    found = FPGrowth(itemsCol="items", minSupport=min((min_orders - 0.5) / held, 1.0)).fit(orders).freqItemsets
    return stored(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("orders")), "frequent-sets")


def association_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules "baskets with all items of ``antecedent`` also hold ``consequent``", antecedents of any size.

    support is the share of all baskets that hold both, confidence the share of the antecedent's baskets
    that hold the consequent, and lift how much more that is than the consequent's share of all baskets. Rules
    below either minimum are left out. ``baskets`` has each (order_id, item_id) once.
    """
    baskets = stored(baskets.select("order_id", "item_id"), "baskets")
    total = baskets.select("order_id").distinct().count()
    sets = frequent_sets(baskets, least_count(min_support, max(total, 1)))
    whole = sets.filter(F.size("items") > 1).select(
        F.col("orders").alias("orders_together"), F.explode("items").alias("consequent"), "items"
    )
    whole = whole.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("antecedent_orders"))
    after = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("consequent_orders"))
    confidence = F.col("orders_together") / F.col("antecedent_orders")
    return (
        whole.join(before, "antecedent")
        .join(after, "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "orders_together",
            (F.col("orders_together") / F.lit(total)).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("consequent_orders") / F.lit(total))).alias("lift"),
        )
    )
