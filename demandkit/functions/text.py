"""Report text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(c: Column | str, currency: str = "DKK") -> Column:
    """``DKK 1,250.50``: currency code, a space, then the amount with thousands separators and
    two decimals (a leading minus when negative). Null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(f"{currency} "), F.format_number(col, 2))


def money_text_sql(column: str, currency: str = "DKK") -> str:
    """The same rendering as DuckDB SQL, for reference queries."""
    return f"'{currency} ' || format('{{:,.2f}}', {column})"
