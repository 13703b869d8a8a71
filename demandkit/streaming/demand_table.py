"""A daily demand table stored by month and updated batch by batch.

``current.json`` in the table's folder names the folder of each month and the batches that are in
them. Adding a batch writes new folders for the months it touches (a month of daily demand is
items x 31 rows at most, whatever the line volume) and then replaces that file in one step.
Readers see the table before or after a batch, never between. A batch that fails leaves no trace in
the table; when it is applied again, it is added to what the table holds by then.

One job at a time may write to a table. Folders that are no longer named stay for readers that
still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.sources.versions import CURRENT, read_note, replace_note

_SCHEMA = "date date, item_id bigint, quantity bigint"
_EMPTY = {"months": {}, "batches": {}}


def _month() -> F.Column:
    return F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))


def _note_path(table: str) -> str:
    return f"{table.rstrip('/')}/{CURRENT}"


def _contents(spark: SparkSession, table: str) -> dict:
    return read_note(spark, _note_path(table)) or _EMPTY


def _read_months(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(*[f"{table.rstrip('/')}/{f}" for f in folders])


def _write_months(demand: DataFrame, table: str) -> dict[str, str]:
    """Write (date, item_id, quantity) by month; returns the folder of each month."""
    spark, name = demand.sparkSession, f"data-{uuid.uuid4().hex[:12]}"
    path = f"{table.rstrip('/')}/{name}"
    rows = demand.select("date", "item_id", F.col("quantity").cast("bigint").alias("quantity"), _month().alias("month"))
    rows.write.partitionBy("month").parquet(path)
    months = spark.read.schema(f"{_SCHEMA}, month string").parquet(path).select("month").distinct().collect()
    return {m: f"{name}/month={m}" for (m,) in months}


def read_demand_table(spark: SparkSession, table: str) -> DataFrame:
    """Current contents as (date, item_id, quantity); empty when nothing was written yet."""
    return _read_months(spark, table, list(_contents(spark, table)["months"].values()))


def initialize_demand_table(demand: DataFrame, table: str) -> None:
    """Write a full daily demand table, replacing any earlier one and its record of batches."""
    replace_note(demand.sparkSession, _note_path(table), {"months": _write_months(demand, table), "batches": {}})


def upsert_daily_demand(table: str, batch_demand: DataFrame, source: str, number: int = 0) -> bool:
    """Add a batch's daily demand (date, item_id, quantity) to the table.

    Existing keys get old plus new units, new keys are inserted, untouched months are not
    rewritten. ``source`` names where the batch comes from, and ``number`` its place among the
    batches of that source, which arrive in order. Returns False for a batch that the table holds.
    """
    spark = batch_demand.sparkSession
    now = _contents(spark, table)
    if now["batches"].get(source, -1) >= number:
        return False
    added = _write_months(batch_demand, f"{table.rstrip('/')}/batches")
    touched = [now["months"][m] for m in added if m in now["months"]]
    batch = _read_months(spark, table, [f"batches/{folder}" for folder in added.values()])
    merged = (
        _read_months(spark, table, touched)
        .unionByName(batch)
        .groupBy("date", "item_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    months = now["months"] | (_write_months(merged, table) if added else {})
    replace_note(spark, _note_path(table), {"months": months, "batches": now["batches"] | {source: number}})
    return True
