"""Structured Streaming jobs over exported order-line files landing in a folder.

Both jobs read the landing folder as a file stream, so progress (which files were taken in
which micro-batch) is kept in the checkpoint folder, and a restart resumes after the last
committed batch. Nothing is dropped for lateness: a late line simply carries an old order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demandkit.operators.cleaning import clean_order_lines
from demandkit.operators.demand import daily_demand
from demandkit.streaming.demand_table import upsert_daily_demand


def line_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def stream_clean_lines(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each micro-batch and append it to a Parquet table.

    The file sink commits each batch in its metadata log exactly once, so after any stop and
    restart the table holds every clean line exactly as often as it was exported.
    """
    clean = clean_order_lines(line_stream(spark, landing_dir, schema, max_files_per_trigger))
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", table_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_demand(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Fold each micro-batch's clean lines into the stored daily demand table.

    Each batch is aggregated to (date, item_id) and merged with :func:`upsert_daily_demand`
    under the streaming query's own id, which its checkpoint keeps over restarts: a batch that is
    replayed is not counted again, and several streams can feed one table in turn.
    """
    lines = line_stream(spark, landing_dir, schema, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not stream:
            raise RuntimeError("the streaming query has no id to record its batches under")
        upsert_daily_demand(table_path, daily_demand(clean_order_lines(batch)), stream, batch_id)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed clean table, as committed by the file sink."""
    return spark.read.parquet(table_path)
