"""Basket, bundle and clearance jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import baskets as bk
from demandkit.operators import pnl, rankings, rules
from demandkit.operators.cleaning import order_baskets
from demandkit.operators.demand import daily_demand
from demandkit.plans import common
from demandkit.sources.tables import stored

BUNDLE_SELLERS = 10
SLOW_MOVER_CANDIDATES = 20


def copurchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bk.copurchase_counts(bk.store_baskets(order_baskets(common.clean_lines(spark, folder))))


def frequent_pairs(spark: SparkSession, folder: str, min_pairs: int = 50, n: int = 10) -> DataFrame:
    baskets = bk.store_baskets(order_baskets(common.clean_lines(spark, folder)))
    return bk.frequent_pairs(baskets, common.names(spark, folder), min_pairs, n)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.association_rules(order_baskets(common.clean_lines(spark, folder)))


def _sellers_and_candidates(spark: SparkSession, folder: str, demand: DataFrame) -> tuple[DataFrame, DataFrame]:
    demand = stored(demand, "daily-demand")
    names = common.names(spark, folder)
    sellers = rankings.best_sellers(demand, names, BUNDLE_SELLERS)
    slow = rankings.slow_movers(demand, names, SLOW_MOVER_CANDIDATES, 1.0)
    return sellers, bk.clearance_candidates(common.watchlist(spark, folder), slow, sellers, names)


def clearance_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _sellers_and_candidates(spark, folder, common.demand(spark, folder))[1]


def _bundles(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    sellers, cands = _sellers_and_candidates(spark, folder, daily_demand(lines))
    return bk.smart_bundles(cands, sellers, order_baskets(lines))


def smart_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return _bundles(spark, folder, common.stored_lines(spark, folder, "order_id", "item_id", "order_date", "quantity"))


def bundle_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each clearance bundle earns after its discount."""
    lines = common.stored_lines(spark, folder, "id_item", "order_id", "item_id", "title", "order_date", "quantity", "price")
    return pnl.bundle_profit(_bundles(spark, folder, lines), pnl.unit_values(pnl.line_pnl(lines)))


def bundle_strength(spark: SparkSession, folder: str) -> DataFrame:
    return bk.bundle_strength(smart_bundles(spark, folder))


def surprise_bag_plan(spark: SparkSession, folder: str) -> DataFrame:
    return bk.surprise_bag_plan(clearance_candidates(spark, folder))


def surprise_bag_contents(spark: SparkSession, folder: str) -> DataFrame:
    cands = clearance_candidates(spark, folder)
    return bk.surprise_bag_contents(bk.surprise_bag_plan(cands), cands)


def clearance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bk.clearance_summary(clearance_candidates(spark, folder))
