"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def hour_number(ts: Column | str) -> Column:
    """Whole UTC hours since 1970, a number to file rows by."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(_HOUR_US)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
