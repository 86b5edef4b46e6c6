"""Conversions between ``timestamp``, ``timestamp_ntz`` and string values.

A ``timestamp_ntz`` is interpreted as UTC when converted to or compared with a ``timestamp``. Spark's casts between the
two, and ``date_format``, depend on the session time zone, so these helpers avoid them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
FIRST_MILLI = -62_135_596_800_000
LAST_MILLI = 253_402_300_799_999

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_to_millis(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    seconds = (timestamp - F.expr(EPOCH_NTZ)).cast("decimal(20, 6)")
    return F.floor(seconds * 1000).cast("bigint")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis(timestamp) / MILLIS_PER_DAY).cast("int")
    )


def format_timestamp_ntz(
    timestamp: Column, *, optional_seconds: bool = False
) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, dropping fractional seconds. ``optional_seconds`` also omits zero seconds."""
    suffix_pattern = r"(:00)?(\.[0-9]+)?$" if optional_seconds else r"\.[0-9]+$"
    return F.translate(
        F.regexp_replace(timestamp.cast("string"), suffix_pattern, ""), " ", "T"
    )
