"""Inputs shared by the jobs, always derived from the given folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import catalog as cat
from demandkit.operators.cleaning import clean_order_lines
from demandkit.operators.demand import daily_demand, daily_demand_by_place
from demandkit.sources.tables import read_item_catalog, read_pos_lines, read_table, stored


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return clean_order_lines(read_pos_lines(spark, folder))


def stored_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """These columns of the clean lines, written once for reports that go over them several times."""
    return stored(clean_lines(spark, folder).select(*columns), "report-lines")


def demand(spark: SparkSession, folder: str) -> DataFrame:
    return daily_demand(clean_lines(spark, folder))


def demand_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return daily_demand_by_place(clean_lines(spark, folder))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_item_catalog(spark, folder)


def names(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_names(catalog(spark, folder))


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "expiry_watchlist")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_requests")
