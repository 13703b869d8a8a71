"""Raw order-line exports: ingest by column name, and shard into self-contained part files."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from demandkit.functions.parsing import parse_order_time
from demandkit.sources.tables import RAW_TEXT_COLUMNS, fresh_path
from demandkit.sources.versions import first_line, input_files

USED_COLUMNS = ("order_id",) + RAW_TEXT_COLUMNS
#: Text is written as it is, outer white space included; null is an empty field, empty text is "".
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: A mark that no text holds stands for null while reading, so that "" stays empty text.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00null\x00", "emptyValue": ""}
_PART = "_shard_part"


def read_csv_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All columns of headed CSV files as text, matched by header name.

    Files with the same header are read in one scan; columns that a file lacks are null.
    """
    files: dict[tuple[str, ...], list[str]] = {}
    for (path,) in input_files(spark, *paths).select("path").collect():
        header = next(csv.reader([first_line(spark, path)]), [])
        if header:
            files.setdefault(tuple(header), []).append(path)
    if not files:
        raise ValueError("no CSV file with a header under " + ", ".join(paths))
    scans = [
        spark.read.options(**CSV_READ_OPTIONS).schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(same)
        for header, same in files.items()
    ]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), scans)


def project_used_columns(raw: DataFrame) -> DataFrame:
    """The fourteen used columns, matched by name; absent ones become null. Values are untouched
    text, except ``order_id`` which keeps its stored integer type."""
    present = [c for c in USED_COLUMNS if c in raw.columns]
    if not present:
        raise ValueError("input has none of the used order-line columns: " + ", ".join(USED_COLUMNS))
    cols = [F.col("order_id").cast("bigint").alias("order_id") if "order_id" in raw.columns else F.lit(None).cast("bigint").alias("order_id")]
    for c in RAW_TEXT_COLUMNS:
        cols.append(F.col(c).cast("string").alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c))
    return raw.select(*cols)


def read_order_lines(spark: SparkSession, paths: list[str] | str, fmt: str = "parquet") -> DataFrame:
    """Read the export files (Parquet, CSV or JSON) whole and align them by column name."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no export files given")
    if fmt == "csv":
        return project_used_columns(read_csv_text(spark, paths))
    if fmt == "json":
        return project_used_columns(spark.read.json(paths))
    return project_used_columns(spark.read.option("mergeSchema", "true").parquet(*paths))


def ingest_order_lines(spark: SparkSession, paths, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Project the exports to the used columns and store them as one Parquet table at ``out_path``."""
    read_order_lines(spark, paths, fmt).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def in_parts(lines: DataFrame, parts: int) -> DataFrame:
    """The lines in ``parts`` partitions, each order whole in one of them.

    One task has to write a whole part. The lines are therefore dealt to folders first, by all tasks that read
    them: compressed columns are several times smaller than the same rows in a shuffle.
    """
    spark, dealt = lines.sparkSession, fresh_path(lines.sparkSession, "dealt-lines")
    lines.withColumn(_PART, F.pmod(F.hash("order_id"), F.lit(parts))).write.partitionBy(_PART).parquet(dealt, compression="zstd")
    rows = spark.read.schema(T.StructType([*lines.schema, T.StructField(_PART, T.IntegerType())])).parquet(dealt)
    each = [rows.filter(F.col(_PART) == i).coalesce(1) for i in range(parts)]
    # Spark joins single partitions to one where a union has nothing else, so it starts with a scan of no files.
    return reduce(lambda left, right: left.union(right), each, rows.filter(F.col(_PART) < 0)).drop(_PART)


def shard_order_lines(lines: DataFrame, out_path: str, parts: int = 10, fmt: str = "parquet") -> DataFrame:
    """Write the lines as ``parts`` files, hashing on ``order_id`` so each order stays in one file.

    Parquet parts carry their schema, CSV parts a header; text is kept as it is in both. Returns one row per part with its line and distinct-order counts, read
    back from the written files.
    """
    writer = in_parts(lines, parts).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(out_path)
        back = lines.sparkSession.read.options(**CSV_READ_OPTIONS).schema(lines.schema).csv(out_path)
    else:
        writer.parquet(out_path)
        back = lines.sparkSession.read.parquet(out_path)
    part = F.regexp_extract(F.input_file_name(), r"part-([0-9]+)", 1).cast("int")
    counts = back.select(part.alias("part"), "order_id").groupBy("part").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.countDistinct("order_id").cast("bigint").alias("order_count"),
    )
    every = lines.sparkSession.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(counts, "part", "left").select(
        "part",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
    )


def read_csv_table(spark: SparkSession, paths: list[str] | str, parse_dates: Sequence[str] = ()) -> DataFrame:
    """Read any headed CSV files; column types follow from all values.

    Columns of whole numbers become bigint, of other numbers double, and the rest stays text. The
    columns named in ``parse_dates`` become ``timestamp_ntz`` (order times, ISO text, or dates, which
    are read as midnight).
    """
    text = read_csv_text(spark, [paths] if isinstance(paths, str) else list(paths))
    column = {c: F.col("`" + c.replace("`", "``") + "`") for c in text.columns}
    others = [c for c in text.columns if c not in parse_dates]
    checks = []
    for i, c in enumerate(others):
        whole = column[c].rlike(r"\A[+-]?[0-9]+\z") & column[c].try_cast("bigint").isNotNull()
        number = column[c].rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
        whole = F.when(column[c].isNotNull(), whole)
        checks += [F.bool_and(whole).alias(f"whole_{i}"), F.bool_and(number).alias(f"number_{i}")]
    found = text.agg(*checks).first() if checks else None
    types = {c: "bigint" if found[f"whole_{i}"] else "double" if found[f"number_{i}"] else "string" for i, c in enumerate(others)}
    return text.select(
        *[
            column[c].cast(types[c]).alias(c)
            if c in types
            else F.coalesce(parse_order_time(column[c]), column[c].try_cast("timestamp_ntz")).alias(c)
            for c in text.columns
        ]
    )


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


# Reference SQL (DuckDB, over a view named pos_lines): the ingested table is the projection.
INGESTED_LINES_SQL = f"SELECT CAST(order_id AS BIGINT) AS order_id, {', '.join(RAW_TEXT_COLUMNS)} FROM pos_lines"
