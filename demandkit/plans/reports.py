"""Reporting jobs over a folder of tables: cleaning, demand, rankings.

Each function takes ``(spark, folder)`` where ``folder`` holds ``pos_lines.parquet`` and the
other tables, and returns the report lazily as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import catalog as cat
from demandkit.operators import cleaning, demand as dm, rankings
from demandkit.plans import common
from demandkit.sources.tables import read_pos_lines


def normalize_order_times(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_order_times(read_pos_lines(spark, folder))


def convert_epoch_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.convert_epoch_columns(read_pos_lines(spark, folder))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_date_range(common.clean_lines(spark, folder))


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.order_baskets(common.clean_lines(spark, folder))


def attach_item_names(spark: SparkSession, folder: str) -> DataFrame:
    return cat.attach_item_names(common.clean_lines(spark, folder), common.catalog(spark, folder))


def read_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return common.catalog(spark, folder)


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return common.demand(spark, folder)


def daily_demand_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return common.demand_by_place(spark, folder)


def resample_demand(spark: SparkSession, folder: str) -> DataFrame:
    return dm.resample_demand(common.clean_lines(spark, folder), "W")


def resample_demand_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return dm.resample_demand_by_group(common.clean_lines(spark, folder), "W")


def demand_summary(
    spark: SparkSession,
    folder: str,
    item_id: int | None = None,
    place_id: int | None = None,
    last_n_days: int | None = None,
) -> DataFrame:
    """Headline demand summary, optionally for one item, one store (store-level demand) and the
    most recent N days of the remaining data."""
    demand = common.demand(spark, folder) if place_id is None else common.demand_by_place(spark, folder)
    return dm.demand_summary(demand, item_id, place_id, last_n_days)


def demand_history(spark: SparkSession, folder: str, last_n_days: int = 90) -> DataFrame:
    return dm.demand_history(common.demand(spark, folder), last_n_days)


def recent_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return dm.recent_trading_days(common.demand(spark, folder), 180)


def top_items_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_items_by_orders(common.catalog(spark, folder), 50)


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.best_sellers(common.demand(spark, folder), common.names(spark, folder), 20)


def best_seller_share(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.best_seller_share(best_sellers(spark, folder))


def slow_movers(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.slow_movers(common.demand(spark, folder), common.names(spark, folder), 50, 1.0)


def slow_mover_severity(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.slow_mover_severity(slow_movers(spark, folder))


def lowest_volume_items(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.lowest_volume_items(common.demand(spark, folder), common.names(spark, folder), 20)
