"""Locate and read the input tables, and pick folders for written outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from demandkit.functions.parsing import whole_number

RAW_TEXT_COLUMNS = (
    "item_id",
    "title",
    "quantity",
    "price",
    "cost",
    "total_amount",
    "created_order",
    "place_id",
    "status_order",
    "type",
    "channel",
    "payment_method",
    "source",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_pos_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pos_lines")


def read_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with typed ids; see :func:`type_item_catalog`."""
    return type_item_catalog(read_table(spark, folder, "item_catalog"))


def type_item_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``item_id`` as bigint; junk ids (``NaN``, ``n/a``, ``10O234``) become null.

    Every input row is kept, repeated ids included.
    """
    return catalog.select(
        whole_number("item_id").alias("item_id"),
        catalog["item_name"].cast("string").alias("item_name"),
        catalog["order_count"].cast("bigint").alias("order_count"),
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for outputs and lineage cuts.

    Uses the session's ``spark.checkpoint.dir`` (or a folder already given to
    ``setCheckpointDir``). When neither is set, a local session uses a folder beside the SQL
    warehouse and registers it as the checkpoint folder; on a cluster that could be a disk of
    one machine, so it is an error there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_demandkit_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job's output ``name`` is kept when the caller names no folder: the same on every run."""
    return f"{work_root(spark)}/published/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the written table: it is computed once however many of them use it, and a lost
    executor only reads files again. Zstandard keeps texts about a third smaller than the default.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
