"""Published marts that take in new export files without going over the old ones again.

``current.json`` in the target folder names everything that belongs to the current state: the export files
already read, and for each month the folders with its clean lines, its daily demand and its baskets. A refresh
reads only files that it has not read before, adds their clean lines to the months that they fall in, and works
out demand and baskets of those months anew. The reports cover all months, so they are made from the stored
lines, never from raw text. The file is replaced in one step at the end: readers see the state before or after
a refresh, and a refresh that fails can simply run again.

Files are told apart by their path, so exports must arrive under new names. One job at a time may refresh a target.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators.cleaning import CLEAN_LINES_SCHEMA, clean_order_lines, filter_date_range, order_baskets
from demandkit.operators.demand import daily_demand
from demandkit.sources.marts import BASKETS_SCHEMA, DEMAND_SCHEMA, publish_reports
from demandkit.sources.versions import CURRENT, input_files, new_version, read_note, replace_note

_NOTHING = {"files": [], "columns": [], "months": {}}


def _month(date: str) -> F.Column:
    return F.date_format(date, "yyyy-MM").alias("month")


def _store_by_month(rows: DataFrame, root: str, name: str) -> dict[str, str]:
    """Write ``rows`` by their column month; returns the folder of each month, relative to ``root``.

    Rows of a month are brought together first, so a month has a few files, however many tasks wrote it.
    """
    folder = f"months/{name}-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(f"{root}/{folder}")
    months = rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{folder}").select("month").distinct()
    return {m: f"{folder}/month={m}" for (m,) in months.collect()}


def _read_folders(spark: SparkSession, root: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{folder}" for folder in folders])


def _state(spark: SparkSession, target: str) -> dict:
    return (read_note(spark, f"{target.rstrip('/')}/{CURRENT}") or {}).get("refreshed", _NOTHING)


def read_lines(spark: SparkSession, target: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The stored clean lines, or those from ``start`` to ``end`` (dates such as 2024-01-31, both included).

    Only the months between the two dates are opened.
    """
    first, last = (start or "0001-01-01"), (end or "9999-12-30")
    months = _state(spark, target)["months"]
    folders = [f for m, kept in sorted(months.items()) if first[:7] <= m <= last[:7] for f in kept["lines"]]
    lines = _read_folders(spark, target.rstrip("/"), folders, CLEAN_LINES_SCHEMA)
    return lines if start is None and end is None else filter_date_range(lines, first, last)


def refresh_marts(spark: SparkSession, exports: Sequence[str], raw_catalog: DataFrame, target: str) -> DataFrame:
    """Bring the marts under ``target`` up to date with all Parquet files in ``exports``.

    Afterwards :func:`demandkit.sources.marts.read_marts` and the reports give what a full rebuild from all
    files gives. Returns one row a month: month (its first day), line_count, units, order_count, and whether
    this refresh rebuilt it. Without new files nothing changes.
    """
    root, state = target.rstrip("/"), _state(spark, target)
    known = _read_folders(spark, root, state["files"], "path string")
    new = input_files(spark, *exports).select("path").join(known, "path", "left_anti")
    paths = [path for (path,) in new.collect()]
    touched = _take_in(spark, root, state, paths, raw_catalog) if paths else {}
    rows = [(m, kept["line_count"], kept["units"], kept["order_count"], m in touched) for m, kept in (state["months"] | touched).items()]
    result = spark.createDataFrame(rows, "month string, line_count long, units long, order_count long, rebuilt boolean")
    return result.withColumn("month", F.to_date(F.concat("month", F.lit("-01"))))


def _take_in(spark: SparkSession, root: str, state: dict, paths: list[str], raw_catalog: DataFrame) -> dict[str, dict]:
    """Add new files to the state; returns the months that they touch."""
    raw = spark.read.option("mergeSchema", "true").parquet(*paths)
    added = _store_by_month(clean_order_lines(raw).withColumn("month", _month("order_date")), root, "lines")
    lines_of = {m: [*state["months"].get(m, {"lines": []})["lines"], folder] for m, folder in added.items()}
    lines = _read_folders(spark, root, [f for folders in lines_of.values() for f in folders], CLEAN_LINES_SCHEMA)

    demand = _store_by_month(daily_demand(lines).withColumn("month", _month("date")), root, "demand") if added else {}
    edges = order_baskets(lines.withColumn("month", _month("order_date")), "month")
    baskets = _store_by_month(edges, root, "baskets") if added else {}
    units = lines.groupBy(_month("order_date")).agg(F.count(F.lit(1)), F.coalesce(F.sum("quantity"), F.lit(0)))
    counts = {m: (n, q) for m, n, q in units.collect()}
    stored_edges = spark.read.schema(edges.schema).parquet(f"{root}/{next(iter(baskets.values())).rsplit('/', 1)[0]}") if baskets else edges
    orders = dict(map(tuple, stored_edges.groupBy("month").agg(F.countDistinct("order_id")).collect()))
    touched = {
        m: {"lines": folders, "demand": demand[m], "baskets": baskets[m], "line_count": counts[m][0], "units": counts[m][1], "order_count": orders[m]}
        for m, folders in lines_of.items()
    }

    months = state["months"] | touched
    columns = sorted({*state["columns"], *raw.columns})
    run = new_version(root)
    every_line = _read_folders(spark, root, [f for kept in months.values() for f in kept["lines"]], CLEAN_LINES_SCHEMA)
    every_day = _read_folders(spark, root, [kept["demand"] for kept in months.values()], DEMAND_SCHEMA)
    publish_reports(every_line, every_day, set(columns), raw_catalog, run)
    if not months:
        every_day.write.parquet(f"{run}/daily_demand")
        spark.createDataFrame([], BASKETS_SCHEMA).write.parquet(f"{run}/baskets")
    read = f"months/files-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(p,) for p in paths], "path string").write.parquet(f"{root}/{read}")
    replace_note(
        spark,
        f"{root}/{CURRENT}",
        {
            "folder": run.rsplit("/", 1)[1],
            "tables": {"daily_demand": [k["demand"] for k in months.values()], "baskets": [k["baskets"] for k in months.values()]},
            "refreshed": {"files": [*state["files"], read], "columns": columns, "months": months},
        },
    )
    return touched
