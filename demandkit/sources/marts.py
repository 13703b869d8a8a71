"""Published marts: the derived datasets the forecasting and reporting service reads.

``publish_marts`` cleans the raw lines once, writes them to the mart folder and derives every
dataset from that written copy, so each report reads Parquet instead of re-parsing the raw
text, and a lost executor recomputes from files. Reports are one JSON document each; their
sections are small (one row per channel, hour, band, ...), and a section whose optional input
column is absent from the export is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from demandkit.operators import demand as dm
from demandkit.operators import kpis, pnl, sales
from demandkit.operators.cleaning import clean_order_lines, order_baskets
from demandkit.sources.exports import CSV_OPTIONS, CSV_READ_OPTIONS, dataset_exists
from demandkit.sources.tables import type_item_catalog
from demandkit.sources.versions import CURRENT, current_version, read_note

DATASETS = ("daily_demand", "item_catalog", "baskets", "summary", "history", "sales_analytics", "pnl", "kpis")
DOCUMENTS = ("summary", "sales_analytics", "pnl", "kpis")
BASKETS_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("item_id", T.LongType())])


def _document(spark: SparkSession, sections: dict[str, DataFrame]) -> DataFrame:
    """One row whose columns are the report sections, each an array of that section's rows
    (every section is a small report: one row per channel, hour, band and so on)."""
    cols = [df.agg(F.collect_list(F.struct(*df.columns))).scalar().alias(name) for name, df in sections.items()]
    return spark.range(1).select(*cols)


def _sales_sections(lines: DataFrame, raw_columns: set[str]) -> dict[str, DataFrame]:
    sections: dict[str, DataFrame] = {}
    for name, column, fn in (
        ("channels", "channel", sales.channel_mix),
        ("order_types", "type", sales.order_type_mix),
        ("payment_methods", "payment_method", sales.payment_mix),
        ("sources", "source", sales.source_mix),
    ):
        if column in raw_columns:
            sections[name] = fn(lines)
    sections["hourly"] = sales.hourly_demand(lines)
    sections["weekday"] = sales.weekday_demand(lines)
    sections["monthly"] = sales.monthly_demand(lines)
    if "total_amount" in raw_columns:
        sections["revenue"] = sales.revenue_stats(lines)
    sections["orders"] = sales.order_stats(lines)
    return sections


def _pnl_sections(lines: DataFrame, item_path: str) -> dict[str, DataFrame]:
    """Five sections report on items, so their profits are worked out once and kept at ``item_path``."""
    lp = pnl.line_pnl(lines)
    pnl.item_pnl(lp).write.mode("overwrite").parquet(item_path)
    ip = lines.sparkSession.read.parquet(item_path)
    return {
        "overall": pnl.pnl_overall(lp),
        "top_profit_items": pnl.top_profit_items(ip),
        "low_margin_items": pnl.low_margin_items(ip),
        "high_margin_items": pnl.high_margin_items(ip),
        "loss_making_items": pnl.loss_making_items(ip),
        "margin_distribution": pnl.margin_distribution(ip),
    }


def _kpi_sections(lines: DataFrame, demand: DataFrame) -> dict[str, DataFrame]:
    tiers = kpis.waste_risk_tiers(demand)
    risk = kpis.waste_risk(tiers, lines)
    avoided = kpis.waste_avoided(risk)
    return {
        "waste_risk": risk,
        "waste_avoided": avoided,
        "stockout_risk": kpis.stockout_risk(demand),
        "inventory_efficiency": kpis.inventory_efficiency(tiers),
        "revenue_impact": kpis.revenue_impact(lines, avoided),
    }


TABLE_FORMATS = ("parquet", "csv", "json")


def _write(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def _read(spark: SparkSession, path: str | list[str], fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).parquet(*([path] if isinstance(path, str) else path))


def published_paths(spark: SparkSession, marts_dir: str, name: str) -> list[str]:
    """The folders that hold a published dataset together, several where it is kept by month; none if it isn't there."""
    root = marts_dir.rstrip("/")
    kept = (read_note(spark, f"{root}/{CURRENT}") or {}).get("tables", {}).get(name)
    if kept:
        return [f"{root}/{folder}" for folder in kept]
    path = f"{current_version(spark, root).rstrip('/')}/{name}"
    return [path] if dataset_exists(spark, path) else []


DEMAND_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("item_id", T.LongType()), T.StructField("quantity", T.LongType())]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("order_count", T.LongType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("quantity", T.LongType()), T.StructField("rank", T.IntegerType())]
)


def publish_reports(
    lines: DataFrame, demand: DataFrame, raw_columns: set[str], raw_catalog: DataFrame, out: str, table_format: str = "parquet"
) -> None:
    """Write the catalog, the history, the summary and the three reports, from stored clean lines and their demand."""
    _write(type_item_catalog(raw_catalog), f"{out}/item_catalog", table_format)
    _write(dm.recent_trading_days(demand), f"{out}/history", table_format)
    spark = lines.sparkSession
    dm.demand_summary(demand).coalesce(1).write.mode("overwrite").json(f"{out}/summary")
    _document(spark, _sales_sections(lines, raw_columns)).coalesce(1).write.mode("overwrite").json(f"{out}/sales_analytics")
    _document(spark, _pnl_sections(lines, f"{out}/_item_pnl")).coalesce(1).write.mode("overwrite").json(f"{out}/pnl")
    _document(spark, _kpi_sections(lines, demand)).coalesce(1).write.mode("overwrite").json(f"{out}/kpis")


def publish_marts(raw_lines: DataFrame, raw_catalog: DataFrame, out_dir: str, table_format: str = "parquet") -> DataFrame:
    """Replace the eight datasets under ``out_dir``; returns (dataset, row_count) per dataset.

    Daily demand, catalog, baskets and history are written as ``table_format`` (Parquet, CSV or
    JSON); the summary and the three reports are JSON documents.
    """
    if table_format not in TABLE_FORMATS:
        raise ValueError(f"table_format must be one of {TABLE_FORMATS}")
    spark = raw_lines.sparkSession
    out = out_dir.rstrip("/")
    raw_columns = set(raw_lines.columns)
    clean_path = f"{out}/_clean_lines"
    clean_order_lines(raw_lines).write.mode("overwrite").parquet(clean_path)
    lines = spark.read.parquet(clean_path)

    fmt = table_format
    _write(dm.daily_demand(lines), f"{out}/daily_demand", fmt)
    demand = _read(spark, f"{out}/daily_demand", fmt, DEMAND_SCHEMA)
    _write(order_baskets(lines), f"{out}/baskets", fmt)
    publish_reports(lines, demand, raw_columns, raw_catalog, out, fmt)

    schemas = {"daily_demand": DEMAND_SCHEMA, "item_catalog": CATALOG_SCHEMA, "baskets": BASKETS_SCHEMA, "history": HISTORY_SCHEMA}
    counts = None
    for name in DATASETS:
        if name in DOCUMENTS:
            stored = spark.read.json(f"{out}/{name}")
        else:
            stored = _read(spark, f"{out}/{name}", fmt, schemas[name])
        c = stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        c = c.select(F.lit(name).alias("dataset"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def read_baskets(spark: SparkSession, marts_dir: str, table_format: str = "parquet") -> DataFrame:
    """Published baskets, or an empty (order_id, item_id) table when none were published."""
    if paths := published_paths(spark, marts_dir, "baskets"):
        return _read(spark, paths, table_format, BASKETS_SCHEMA)
    return spark.createDataFrame([], BASKETS_SCHEMA)


def read_marts(
    spark: SparkSession, marts_dir: str, raw_lines: DataFrame, raw_catalog: DataFrame, table_format: str = "parquet"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(daily demand, typed catalog, baskets): published copies when demand and catalog both
    exist, otherwise both derived from the raw tables."""
    demand_paths, catalog_paths = (published_paths(spark, marts_dir, name) for name in ("daily_demand", "item_catalog"))
    if demand_paths and catalog_paths:
        try:
            return (
                _read(spark, demand_paths, table_format, DEMAND_SCHEMA),
                _read(spark, catalog_paths, table_format, CATALOG_SCHEMA),
                read_baskets(spark, marts_dir, table_format),
            )
        except AnalysisException:
            pass
    lines = clean_order_lines(raw_lines)
    return dm.daily_demand(lines), type_item_catalog(raw_catalog), read_baskets(spark, marts_dir, table_format)
