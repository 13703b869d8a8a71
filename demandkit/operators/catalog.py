"""Item names: one display name per item id from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.cleaning import CLEAN_LINES_SQL, ITEM_CATALOG_SQL


def catalog_names(catalog: DataFrame) -> DataFrame:
    """One name per ``item_id``: the named row with the highest ``order_count`` (null lowest),
    then the smallest name. Rows with null ids or null names take no part.

    An aggregate (with map-side partial aggregation), so repeated ids cost nothing extra.
    """
    named = catalog.filter(F.col("item_id").isNotNull() & F.col("item_name").isNotNull())
    best = F.min(
        F.struct(
            F.col("order_count").isNull().alias("no_count"),
            (-F.col("order_count")).alias("neg_count"),
            F.col("item_name").alias("name"),
        )
    )
    return named.groupBy("item_id").agg(best.getField("name").alias("item_name"))


def catalog_order_counts(catalog: DataFrame) -> DataFrame:
    """Largest non-null ``order_count`` per item id."""
    return (
        catalog.filter(F.col("item_id").isNotNull() & F.col("order_count").isNotNull())
        .groupBy("item_id")
        .agg(F.max("order_count").alias("order_count"))
    )


def with_names(df: DataFrame, names: DataFrame, id_col: str = "item_id", name_col: str = "item_name") -> DataFrame:
    """Left-join display names; items without one are named by their id in decimal text."""
    lookup = names.select(F.col("item_id").alias("_nid"), F.col("item_name").alias("_nname"))
    joined = df.join(lookup, F.col(id_col) == F.col("_nid"), "left")
    return joined.withColumn(
        name_col, F.coalesce(F.col("_nname"), F.col(id_col).cast("string"))
    ).drop("_nid", "_nname")


def attach_item_names(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every item with clean lines (or, given daily demand, every item with demand rows — the
    same set) and its display name."""
    items = lines.select("item_id").distinct()
    return with_names(items, catalog_names(catalog)).select("item_id", "item_name")


# Reference SQL (DuckDB, over views pos_lines and item_catalog).

ITEM_NAMES_SQL = f"""
SELECT item_id, item_name FROM ({ITEM_CATALOG_SQL}) c
WHERE item_id IS NOT NULL AND item_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY order_count DESC NULLS LAST, item_name) = 1
"""

ATTACH_ITEM_NAMES_SQL = f"""
SELECT i.item_id, COALESCE(n.item_name, CAST(i.item_id AS VARCHAR)) AS item_name
FROM (SELECT DISTINCT item_id FROM ({CLEAN_LINES_SQL}) c) i LEFT JOIN ({ITEM_NAMES_SQL}) n USING (item_id)
"""
