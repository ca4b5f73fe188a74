"""Zone-free calendar functions over epoch milliseconds.

Event time is a ``bigint`` of epoch milliseconds. Every function here works on a
``TIMESTAMP_NTZ`` or on integer arithmetic, so no result depends on the session time
zone, and milliseconds are dropped (never rounded) when a second is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ts) -> Column:
    """Epoch milliseconds to a zone-less timestamp in whole seconds (floor division)."""
    ts = _col(ts)
    seconds = F.floor(ts / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (Sunday 0), as smallint."""
    t = from_epoch_ms(ts)
    return {
        "hour": F.hour(t).cast("short"),
        "day": F.dayofmonth(t).cast("short"),
        "week": F.weekofyear(t).cast("short"),
        "month": F.month(t).cast("short"),
        "year": F.year(t).cast("short"),
        "weekday": (F.dayofweek(t) - 1).cast("short"),
    }


def utc_day_number(ts) -> Column:
    """Whole days since 1970-01-01 (floor), as int."""
    ts = _col(ts)
    return ((ts - F.pmod(ts, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(utc_day_number(ts))


def hour_of_day(ts) -> Column:
    """Hour 0-23 of an epoch-millisecond value, zone-free."""
    ts = _col(ts)
    return (F.pmod(ts, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def weekday_sunday0(ts) -> Column:
    """Weekday of an epoch-millisecond value, Sunday 0 to Saturday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_day_number(ts) + F.lit(4), F.lit(7)).cast("int")


def week_start(date_col) -> Column:
    """Monday of the ISO week holding a date."""
    d = _col(date_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def hour_floor_ms(ts) -> Column:
    """Epoch milliseconds rounded down to the whole hour."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(MS_PER_HOUR))
