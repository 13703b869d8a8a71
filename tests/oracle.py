"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("pos_lines", "item_catalog", "forecast_requests", "expiry_watchlist")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, float(v), ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6), ""))
        elif isinstance(v, datetime.datetime):
            out.append((2, 0.0, v.isoformat()))
        elif isinstance(v, datetime.date):
            out.append((2, 0.0, datetime.datetime(v.year, v.month, v.day).isoformat()))
        else:
            out.append((3, 0.0, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        da = a if isinstance(a, datetime.datetime) else datetime.datetime(a.year, a.month, a.day)
        db = b if isinstance(b, datetime.datetime) else datetime.datetime(b.year, b.month, b.day)
        return da == db
    return a == b


DUCKDB_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def duckdb_types(folder: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [DUCKDB_TO_SPARK.get(str(t), str(t)) for t in con.sql(sql).types]


def assert_matches(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Assert equal column names and types, row counts and values (order-insensitive); returns
    the row count."""
    spark_types = [t for _, t in spark_df.dtypes]
    assert spark_types == duckdb_types(folder, sql), (spark_df.dtypes, duckdb_types(folder, sql))
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        for c, a, b in zip(cols, x, y):
            assert _same(a, b, rel), f"row {i} column {c}: spark {a!r} vs sql {b!r}\nspark {x}\nsql   {y}"
    return len(g)
