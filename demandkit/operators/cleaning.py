"""Raw order lines to typed clean lines, plus the rejected-row table and basic projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.functions.parsing import (
    epoch_seconds_to_timestamp,
    is_closed_status,
    numeric_text,
    parse_order_time,
    truncated_quantity,
    whole_number,
)

CLEAN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("id_item", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status_order", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

REQUIRED_RAW_COLUMNS = ("order_id", "item_id", "quantity", "created_order")
OPTIONAL_RAW_COLUMNS = (
    "id_item",
    "place_id",
    "title",
    "price",
    "cost",
    "total_amount",
    "status_order",
    "type",
    "channel",
    "payment_method",
    "source",
)


def _require(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")


def _raw(df: DataFrame, name: str, dtype: str = "string"):
    """A raw column, or a typed null when the export does not carry it."""
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def _typed_lines(raw: DataFrame) -> DataFrame:
    """Every raw row with typed values; no row is dropped here."""
    _require(raw, REQUIRED_RAW_COLUMNS)
    status = _raw(raw, "status_order")
    return raw.select(
        _raw(raw, "id_item", "bigint").alias("id_item"),
        F.col("order_id").cast("bigint").alias("order_id"),
        whole_number(F.col("item_id").cast("string")).alias("item_id"),
        whole_number(_raw(raw, "place_id")).alias("place_id"),
        _raw(raw, "title").alias("title"),
        truncated_quantity(F.col("quantity").cast("string")).alias("quantity"),
        numeric_text(_raw(raw, "price")).alias("price"),
        numeric_text(_raw(raw, "cost")).alias("cost"),
        numeric_text(_raw(raw, "total_amount")).alias("total_amount"),
        parse_order_time(F.col("created_order").cast("string")).alias("order_date"),
        status.alias("status_order"),
        _raw(raw, "type").alias("type"),
        _raw(raw, "channel").alias("channel"),
        _raw(raw, "payment_method").alias("payment_method"),
        _raw(raw, "source").alias("source"),
        # Kept for the rejected-row table only.
        F.col("created_order").cast("string").alias("_created_order"),
        F.col("item_id").cast("string").alias("_item_id_text"),
        is_closed_status(status).alias("_closed"),
    )


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Typed clean lines of closed orders.

    Drops rows whose order time does not parse, whose status is not ``closed`` (after trimming
    and lower-casing) and whose item id is not a whole number. Repeated rows are kept. The
    result follows :data:`CLEAN_LINES_SCHEMA`; only map-side work, no shuffle.
    """
    typed = _typed_lines(raw)
    # Cheap tests first: rows that are not closed or have no item id skip the time parsing.
    kept = typed.filter(
        F.col("_closed") & F.col("item_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return kept.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_LINES_SCHEMA.fields])


def quarantine_order_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that :func:`clean_order_lines` drops, with the first rule it fails.

    ``reason`` is ``unparseable_date``, then ``not_closed``, then ``bad_item_id``; together
    with the clean lines the rows partition the input.
    """
    typed = _typed_lines(raw)
    reason = (
        F.when(F.col("order_date").isNull(), F.lit("unparseable_date"))
        .when(~F.col("_closed"), F.lit("not_closed"))
        .when(F.col("item_id").isNull(), F.lit("bad_item_id"))
    )
    return (
        typed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "id_item",
            "order_id",
            "reason",
            F.col("_created_order").alias("created_order"),
            "status_order",
            F.col("_item_id_text").alias("item_id"),
        )
    )


def normalize_order_times(raw: DataFrame) -> DataFrame:
    """``id_item``, the original ``created_order`` text and the parsed ``order_date``."""
    return raw.select(
        "id_item", "created_order", parse_order_time("created_order").alias("order_date")
    )


def convert_epoch_columns(raw: DataFrame, column: str = "created_order") -> DataFrame:
    """Epoch-seconds text to ``epoch_time``; any other value becomes null."""
    return raw.select(
        "id_item", column, epoch_seconds_to_timestamp(column).alias("epoch_time")
    )


def filter_date_range(lines: DataFrame, start: str = "2022-01-01", end: str = "2022-03-31") -> DataFrame:
    """Clean lines whose calendar order date lies in ``[start, end]``, both ends inclusive.

    Written as a half-open timestamp range so the predicate can reach a Parquet scan of
    stored clean lines.
    """
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return lines.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi))


def order_baskets(lines: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``(order_id, item_id)`` edges among clean lines, apart for each value of ``keys``."""
    return lines.select("order_id", "item_id", *keys).distinct()


# Reference SQL (DuckDB, over a view named pos_lines) stating what the cleaning computes.


def sql_strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def sql_number(x: str) -> str:
    return rf"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END)"


def _sql_whole(x: str) -> str:
    n = sql_number(x)
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) "
        f"WHEN abs({n}) < 9e18 AND {n} = trunc({n}) THEN CAST({n} AS BIGINT) END)"
    )


def _sql_quantity(x: str) -> str:
    n = sql_number(x)
    return (
        f"COALESCE(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END, "
        f"CASE WHEN abs({n}) < 9e18 THEN CAST(trunc({n}) AS BIGINT) END, 0)"
    )


def _sql_time(x: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) <= 253402300799 "
        f"THEN make_timestamp(TRY_CAST({x} AS BIGINT) * 1000000) END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%d/%m/%Y %H:%M') END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?') "
        f"THEN try_strptime(replace({x}, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END)"
    )


TYPED_LINES_SQL = f"""
SELECT id_item, order_id,
  {_sql_whole(sql_strip('item_id'))} AS item_id,
  {_sql_whole(sql_strip('place_id'))} AS place_id,
  title,
  {_sql_quantity(sql_strip('quantity'))} AS quantity,
  {sql_number(sql_strip('price'))} AS price,
  {sql_number(sql_strip('cost'))} AS cost,
  {sql_number(sql_strip('total_amount'))} AS total_amount,
  {_sql_time(sql_strip('created_order'))} AS order_date,
  status_order, type, channel, payment_method, source,
  COALESCE(lower({sql_strip('status_order')}) = 'closed', false) AS is_closed,
  created_order AS raw_created_order, item_id AS raw_item_id
FROM pos_lines
"""

CLEAN_LINES_SQL = f"""
SELECT id_item, order_id, item_id, place_id, title, quantity, price, cost, total_amount, order_date,
  status_order, type, channel, payment_method, source
FROM ({TYPED_LINES_SQL}) typed
WHERE order_date IS NOT NULL AND is_closed AND item_id IS NOT NULL
"""

QUARANTINE_LINES_SQL = f"""
SELECT id_item, order_id,
  CASE WHEN order_date IS NULL THEN 'unparseable_date' WHEN NOT is_closed THEN 'not_closed' ELSE 'bad_item_id' END AS reason,
  raw_created_order AS created_order, status_order, raw_item_id AS item_id
FROM ({TYPED_LINES_SQL}) typed
WHERE order_date IS NULL OR NOT is_closed OR item_id IS NULL
"""

ORDER_TIMES_SQL = f"SELECT id_item, created_order, {_sql_time(sql_strip('created_order'))} AS order_date FROM pos_lines"

EPOCH_TIMES_SQL = (
    f"SELECT id_item, created_order, CASE WHEN regexp_full_match({sql_strip('created_order')}, '[0-9]+') "
    f"AND TRY_CAST({sql_strip('created_order')} AS BIGINT) <= 253402300799 "
    f"THEN make_timestamp(TRY_CAST({sql_strip('created_order')} AS BIGINT) * 1000000) END AS epoch_time FROM pos_lines"
)

DATE_RANGE_SQL = f"""
SELECT * FROM ({CLEAN_LINES_SQL}) c
WHERE CAST(order_date AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
"""

ORDER_BASKETS_SQL = f"SELECT DISTINCT order_id, item_id FROM ({CLEAN_LINES_SQL}) c"

ITEM_CATALOG_SQL = f"""
SELECT {_sql_whole(sql_strip('item_id'))} AS item_id, item_name, CAST(order_count AS BIGINT) AS order_count
FROM item_catalog
"""
