"""Jobs that write tables: stored clean lines, rejected lines, ingested exports, shards and marts.

Each job keeps its output in the folder ``out``, by default one under the session's shared work folder
that is the same on every run (:func:`demandkit.sources.tables.output_path`). A run replaces the output
of the run before it as a whole; see :mod:`demandkit.sources.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators.cleaning import clean_order_lines as _clean
from demandkit.operators.cleaning import quarantine_order_lines as _quarantine
from demandkit.sources import exports, marts
from demandkit.sources.tables import output_path, read_pos_lines, read_table, table_path
from demandkit.sources.versions import make_current, new_version, replace_table


def clean_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw lines and store them as the clean-lines table."""
    return replace_table(_clean(read_pos_lines(spark, folder)), out or output_path(spark, "clean-lines"))


def quarantine_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store every rejected raw line with the first rule it fails."""
    return replace_table(_quarantine(read_pos_lines(spark, folder)), out or output_path(spark, "quarantine"))


def ingest_order_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the exported order-line files into one table of the used columns."""
    lines = exports.read_order_lines(spark, [table_path(folder, "pos_lines")])
    return replace_table(lines, out or output_path(spark, "ingested"))


def shard_order_lines(spark: SparkSession, folder: str, parts: int = 10, out: str | None = None) -> DataFrame:
    """Split the raw lines into ``parts`` files, each order whole in one file."""
    target = out or output_path(spark, "shards")
    path = new_version(target)
    counts = exports.shard_order_lines(read_pos_lines(spark, folder), path, parts)
    make_current(spark, target, path)
    return counts


def publish_marts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Nightly rebuild of the eight derived datasets that the service reads."""
    target = out or output_path(spark, "marts")
    path = new_version(target)
    counts = marts.publish_marts(read_pos_lines(spark, folder), read_table(spark, folder, "item_catalog"), path)
    make_current(spark, target, path)
    return counts


def read_marts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the marts, then load daily demand the way the service does (published copy first)."""
    target = out or output_path(spark, "marts")
    publish_marts(spark, folder, target)
    demand, _, _ = marts.read_marts(
        spark, target, read_pos_lines(spark, folder), read_table(spark, folder, "item_catalog")
    )
    return demand
