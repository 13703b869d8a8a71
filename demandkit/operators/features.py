"""Forecast features from the sparse daily demand table.

Lags and rolling statistics count rows (sale days), not calendar days. All window features
share one ``partitionBy(keys).orderBy(date)`` specification, so Spark plans one exchange and one
sort for them. A window partition is one item's (or item-store's) history, bounded by the
number of days in the sales span however large the line table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.catalog import catalog_order_counts
from demandkit.operators.cleaning import ITEM_CATALOG_SQL
from demandkit.operators.demand import DAILY_DEMAND_SQL

LAGS = (1, 2, 3, 7, 14)
ROLLING_ROWS = 7
FEATURE_COLUMNS = (
    "day_of_week",
    "month",
    "is_weekend",
    "day_of_month",
    "order_count",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_std_7",
)


def _calendar(date_col: F.Column) -> list[F.Column]:
    dow = F.weekday(date_col)
    return [
        dow.cast("int").alias("day_of_week"),
        F.month(date_col).cast("int").alias("month"),
        F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_weekend"),
        F.dayofmonth(date_col).cast("int").alias("day_of_month"),
    ]


def _with_order_count(df: DataFrame, catalog: DataFrame) -> DataFrame:
    counts = catalog_order_counts(catalog).select(
        F.col("item_id").alias("_cid"), F.col("order_count").alias("_oc")
    )
    return df.join(counts, F.col("item_id") == F.col("_cid"), "left").withColumn(
        "order_count", F.coalesce(F.col("_oc"), F.lit(0)).cast("double")
    ).drop("_cid", "_oc")


def calendar_features(demand: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily demand with weekday (0 = Monday), month, weekend flag, day of month and the item's
    all-time order count (0 when the catalog has none)."""
    base = demand.select("date", "item_id", "quantity", *_calendar(F.col("date")))
    return _with_order_count(base, catalog)


def _window(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def lag_features(demand: DataFrame, keys=("item_id",)) -> DataFrame:
    w = _window(keys)
    return demand.select(
        "date", *keys, "quantity", *[F.lag("quantity", k).over(w).cast("double").alias(f"lag_{k}") for k in LAGS]
    )


def _rolling(keys):
    frame = _window(keys).rowsBetween(-ROLLING_ROWS, -1)
    qty = F.col("quantity").cast("double")
    return [
        F.avg(qty).over(frame).alias("rolling_mean_7"),
        F.coalesce(F.stddev_samp(qty).over(frame), F.lit(0.0)).alias("rolling_std_7"),
    ]


def rolling_features(demand: DataFrame, keys=("item_id",)) -> DataFrame:
    return demand.select("date", *keys, "quantity", *_rolling(keys))


def model_matrix(demand: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keys, target and the twelve features as doubles; rows with any null feature are dropped
    (each item's first 14 rows)."""
    w = _window(("item_id",))
    feats = demand.select(
        "date",
        "item_id",
        "quantity",
        *_calendar(F.col("date")),
        *[F.lag("quantity", k).over(w).cast("double").alias(f"lag_{k}") for k in LAGS],
        *_rolling(("item_id",)),
    )
    full = _with_order_count(feats, catalog)
    out = full.select(
        "date", "item_id", F.col("quantity").cast("bigint"), *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]
    )
    return out.dropna(subset=list(FEATURE_COLUMNS))


def next_day_features(demand: DataFrame, catalog: DataFrame, keys=("item_id",)) -> DataFrame:
    """One scoring row per key for the day after its last sale.

    Only each key's 14 most recent rows are kept (a per-partition top-k); missing lags are 0;
    mean and sample deviation use the last 7 rows (deviation 0 with one row).
    """
    depth = max(LAGS)
    recent = demand.withColumn(
        "rn", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("date")))
    ).filter(F.col("rn") <= depth)
    qty = F.col("quantity").cast("double")
    g = recent.groupBy(*keys).agg(
        F.date_add(F.max("date"), 1).alias("target_date"),
        *[F.coalesce(F.max(F.when(F.col("rn") == k, qty)), F.lit(0.0)).alias(f"lag_{k}") for k in LAGS],
        F.avg(F.when(F.col("rn") <= ROLLING_ROWS, qty)).alias("rolling_mean_7"),
        F.coalesce(F.stddev_samp(F.when(F.col("rn") <= ROLLING_ROWS, qty)), F.lit(0.0)).alias("rolling_std_7"),
    )
    cal = g.select("*", *_calendar(F.col("target_date")))
    full = _with_order_count(cal, catalog)
    return full.select(
        *keys, "target_date", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]
    )


# Reference SQL (DuckDB, over views pos_lines and item_catalog).

_W = "OVER (PARTITION BY item_id ORDER BY date)"

LAG_FEATURES_SQL = f"""
SELECT date, item_id, quantity,
  {', '.join(f'CAST(lag(quantity, {k}) {_W} AS DOUBLE) AS lag_{k}' for k in LAGS)}
FROM ({DAILY_DEMAND_SQL}) d
"""

ROLLING_FEATURES_SQL = f"""
SELECT date, item_id, quantity,
  AVG(CAST(quantity AS DOUBLE)) OVER (PARTITION BY item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
  COALESCE(stddev_samp(CAST(quantity AS DOUBLE)) OVER (PARTITION BY item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0)
    AS rolling_std_7
FROM ({DAILY_DEMAND_SQL}) d
"""

CALENDAR_FEATURES_SQL = f"""
WITH oc AS (SELECT item_id, MAX(order_count) AS order_count FROM ({ITEM_CATALOG_SQL}) c
            WHERE item_id IS NOT NULL AND order_count IS NOT NULL GROUP BY 1)
SELECT d.date, d.item_id, d.quantity, CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week, CAST(month(d.date) AS INTEGER) AS month,
  CAST(CASE WHEN isodow(d.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, CAST(day(d.date) AS INTEGER) AS day_of_month,
  CAST(COALESCE(oc.order_count, 0) AS DOUBLE) AS order_count
FROM ({DAILY_DEMAND_SQL}) d LEFT JOIN oc USING (item_id)
"""

_ORDER_COUNTS_SQL = f"""
SELECT item_id, MAX(order_count) AS order_count FROM ({ITEM_CATALOG_SQL}) c
WHERE item_id IS NOT NULL AND order_count IS NOT NULL GROUP BY 1
"""

MODEL_MATRIX_SQL = f"""
WITH f AS (
  SELECT date, item_id, quantity,
    CAST(isodow(date) - 1 AS DOUBLE) AS day_of_week, CAST(month(date) AS DOUBLE) AS month,
    CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS DOUBLE) AS is_weekend, CAST(day(date) AS DOUBLE) AS day_of_month,
    {', '.join(f'CAST(lag(quantity, {k}) {_W} AS DOUBLE) AS lag_{k}' for k in LAGS)},
    AVG(CAST(quantity AS DOUBLE)) OVER (PARTITION BY item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    COALESCE(stddev_samp(CAST(quantity AS DOUBLE)) OVER (PARTITION BY item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0)
      AS rolling_std_7
  FROM ({DAILY_DEMAND_SQL}) d)
SELECT f.date, f.item_id, f.quantity, day_of_week, month, is_weekend, day_of_month,
  CAST(COALESCE(oc.order_count, 0) AS DOUBLE) AS order_count,
  {', '.join(f'lag_{k}' for k in LAGS)}, rolling_mean_7, rolling_std_7
FROM f LEFT JOIN ({_ORDER_COUNTS_SQL}) oc USING (item_id)
WHERE {' AND '.join(f'lag_{k} IS NOT NULL' for k in LAGS)} AND rolling_mean_7 IS NOT NULL
"""

NEXT_DAY_FEATURES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY date DESC) AS rn FROM ({DAILY_DEMAND_SQL}) d),
g AS (
  SELECT item_id, CAST(MAX(date) + 1 AS DATE) AS target_date,
    {', '.join(f'COALESCE(MAX(CASE WHEN rn = {k} THEN CAST(quantity AS DOUBLE) END), 0.0) AS lag_{k}' for k in LAGS)},
    AVG(CASE WHEN rn <= 7 THEN CAST(quantity AS DOUBLE) END) AS rolling_mean_7,
    COALESCE(stddev_samp(CASE WHEN rn <= 7 THEN CAST(quantity AS DOUBLE) END), 0.0) AS rolling_std_7
  FROM r WHERE rn <= 14 GROUP BY item_id)
SELECT g.item_id, target_date, CAST(isodow(target_date) - 1 AS DOUBLE) AS day_of_week, CAST(month(target_date) AS DOUBLE) AS month,
  CAST(CASE WHEN isodow(target_date) >= 6 THEN 1 ELSE 0 END AS DOUBLE) AS is_weekend, CAST(day(target_date) AS DOUBLE) AS day_of_month,
  CAST(COALESCE(oc.order_count, 0) AS DOUBLE) AS order_count,
  {', '.join(f'lag_{k}' for k in LAGS)}, rolling_mean_7, rolling_std_7
FROM g LEFT JOIN ({_ORDER_COUNTS_SQL}) oc USING (item_id)
"""
