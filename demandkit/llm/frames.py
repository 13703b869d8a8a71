"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.sources.tables import read_table, stored

__all__ = ["beside", "documents", "let", "mapped", "numbered", "stored", "unpacked"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def unpacked(name: str, columns: Iterable[str], without: Iterable[str]) -> list[Column]:
    """The fields of struct ``name`` but for those that new columns replace."""
    gone = {c.lower() for c in without}
    return [F.col(name).getField(c).alias(c) for c in columns if c.lower() not in gone]


def numbered(rows: DataFrame, group: str, piece: str, order: list[str], name: str) -> DataFrame:
    """Add ``slot``, each row's place in its group, gapless from 0.

    ``piece`` cuts a group into parts that single tasks can sort; places go on from piece to piece.
    """
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, piece).agg(F.count(F.lit(1)).alias("n"))
    starts = stored(sizes.select(group, piece, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), name)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, piece).orderBy(*order)))
    return (
        ranked.join(starts, [group, piece])
        .withColumn("slot", (F.col("start") + F.col("rank") - 1).cast("long"))
        .drop("start", "rank")
    )


def beside(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``table``, marked to be sent to all executors if it has at most ``most_rows`` (narrow) rows."""
    return F.broadcast(table) if table.count() <= most_rows else table


def _release() -> None:
    """Give memory that Python no longer uses back to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mapped(table: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` whose Python workers find this library where the driver has it, installed or not.

    Workers wait for further tasks, of other operators too, so each task releases the memory that it has freed.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release()

    table.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return table.mapInArrow(task, schema)
