"""Turn exported till text into typed values without leaving the JVM.

Every function returns a ``Column`` built from built-in expressions, so parsing stays inside
whole-stage code generation and is pushed next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first order time, leading zeros optional: D/M/YYYY H:MM.
DAY_FIRST_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
# ISO order time with a space or T, optional seconds and fraction.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"
# Last second of year 9999; larger epoch values have no timestamp.
MAX_EPOCH_SECONDS = 253402300799
# Characters removed from both ends of exported text: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
# A plain or scientific decimal number; NaN, Infinity, 1d, 0x10 and letters are none.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Numbers in scientific notation: all of bigint's range, with 18 decimals.
NUMBER_TYPE = "decimal(38,18)"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def numeric_text(c: Column | str) -> Column:
    """Number text as double; ``NaN``, infinities and any other text become null."""
    t = strip_ws(c)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER) & (F.abs(value) < float("inf")), value)


def whole_number(c: Column | str) -> Column:
    """Text that holds a whole number (``1234``, ``1234.0`` or ``1.234e3``) as bigint, else null.

    Plain numbers are judged by their digits, however many there are; scientific ones by 18 decimals, and
    one too small for those is not taken for 0.
    """
    t = strip_ws(c)
    scientific = t.try_cast(NUMBER_TYPE)
    lost = (scientific == 0) & (t.try_cast("double") != 0)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.substring_index(t, ".", 1).try_cast("bigint")).when(
        t.rlike("[eE]") & (scientific == F.floor(scientific)) & ~lost, scientific.try_cast("bigint")
    )


def truncated_quantity(c: Column | str) -> Column:
    """Units as bigint, truncated toward zero; missing or unreadable text counts as 0."""
    t = strip_ws(c)
    units = F.when(t.rlike("[eE]"), t.try_cast(NUMBER_TYPE).try_cast("bigint")).otherwise(F.substring_index(t, ".", 1).try_cast("bigint"))
    return F.coalesce(F.when(t.rlike(NUMBER), units), F.lit(0).cast("bigint"))


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """All-digit text as seconds since 1970-01-01, as zone-less wall time; else null."""
    t = strip_ws(c)
    secs = t.try_cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(
        t.rlike(r"^[0-9]+$") & (secs <= F.lit(MAX_EPOCH_SECONDS)),
        F.timestamp_add("SECOND", secs, epoch),
    )


def _int(c: Column) -> Column:
    return c.try_cast("int")


def parse_order_time(c: Column | str) -> Column:
    """Mixed order-time text as ``timestamp_ntz``.

    Tried in order after trimming: epoch seconds, day-first ``D/M/YYYY H:MM`` and ISO
    ``YYYY-MM-DD HH:MM[:SS[.f]]`` with a space or ``T``. Impossible calendar values (31/02,
    month 13, hour 24) and anything else give null. Each shape is recognised by one pattern
    match; its fields are then cut out with plain substring functions and validated by
    ``try_make_timestamp_ntz``, so no time zone is involved.
    """
    t = strip_ws(c)
    date_part = F.substring_index(t, " ", 1)
    time_part = F.substring_index(t, " ", -1)
    day_first = F.when(
        t.rlike(DAY_FIRST_TIME),
        F.try_make_timestamp_ntz(
            _int(F.substring_index(date_part, "/", -1)),
            _int(F.substring_index(F.substring_index(date_part, "/", 2), "/", -1)),
            _int(F.substring_index(date_part, "/", 1)),
            _int(F.substring_index(time_part, ":", 1)),
            _int(F.substring_index(time_part, ":", -1)),
            F.lit(0),
        ),
    )
    seconds = F.substring(t, 18, 9)
    iso = F.when(
        t.rlike(ISO_TIME),
        F.try_make_timestamp_ntz(
            _int(F.substring(t, 1, 4)),
            _int(F.substring(t, 6, 2)),
            _int(F.substring(t, 9, 2)),
            _int(F.substring(t, 12, 2)),
            _int(F.substring(t, 15, 2)),
            F.coalesce(seconds.try_cast("decimal(8,6)"), F.lit(0).cast("decimal(8,6)")),
        ),
    )
    return F.coalesce(epoch_seconds_to_timestamp(t), day_first, iso)


def is_closed_status(c: Column | str) -> Column:
    """True when the status, trimmed and lower-cased, is ``closed``; null status is false."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("closed"), F.lit(False))
