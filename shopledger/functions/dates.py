"""Calendar helpers for zone-less timestamps.

All of them work on ``timestamp_ntz`` values field by field, so the session time
zone (and its daylight-saving jumps) never shifts a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_of(ts) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def micros_of_day(ts) -> Column:
    c = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)
    return (F.hour(c).cast("long") * F.lit(3600 * MICROS_PER_SECOND)
            + F.minute(c).cast("long") * F.lit(60 * MICROS_PER_SECOND)
            + seconds.cast("long"))


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (end - start)."""
    days = F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")
    return days * F.lit(MICROS_PER_DAY) + micros_of_day(end) - micros_of_day(start)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact on longs."""
    exact = value.cast("decimal(20,0)") / F.lit(divisor).cast("decimal(20,0)")
    return F.floor(exact).cast("long")


def floor_days_between(start, end) -> Column:
    """Whole days from start to end, rounded down: one hour early is -1."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def months_between_dates(start_month, month) -> Column:
    """Calendar months from one first-of-month date to another."""
    s, m = _col(start_month), _col(month)
    return ((F.year(m) - F.year(s)) * 12 + F.month(m) - F.month(s)).cast("int")


def utc_instant(ts) -> Column:
    """The zone-aware instant whose UTC wall clock equals a zone-less timestamp, for
    APIs that need one (stream watermarks). Computed field by field, so the session
    zone plays no part; hour windows on it align with the zone-less hours."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, ts))
