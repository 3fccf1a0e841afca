"""Zone-independent calendar and window columns.

Windows are epoch-aligned and half-open; days and minutes are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
# Seconds since the epoch from the year 1 to the end of 9999, the range of a TIMESTAMP.
CLOCK_RANGE = (-62_135_596_800, 253_402_300_799)
NO_CLOCK, CLOCK_OUT_OF_RANGE = "no_clock", "clock_out_of_range"


def col_of(c):
    return F.col(c) if isinstance(c, str) else c


def clock_fault(clock: Column | str) -> Column:
    """Why seconds since the epoch can't be used as a time; NULL if they can.

    A till that writes milliseconds, say, is out of range.
    """
    c = col_of(clock)
    return F.when(c.isNull(), F.lit(NO_CLOCK)).when(~c.between(*CLOCK_RANGE), F.lit(CLOCK_OUT_OF_RANGE))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / (86400 * MICROS)).cast("int"))


def utc_minute(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC minute."""
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(us / (60 * MICROS)) * (60 * MICROS))


def utc_text(ts: Column | str) -> Column:
    """UTC date and time to the microsecond, as in ``2026-01-31 09:05:00.000250``."""
    us = F.pmod(F.unix_micros(col_of(ts)), F.lit(86400 * MICROS))
    hours, minutes, seconds = [F.floor(us / (n * MICROS)) for n in (3600, 60, 1)]
    text = F.format_string("%s %02d:%02d:%02d.%06d", utc_day(ts).cast("string"), hours,
                           minutes % 60, seconds % 60, us % MICROS)
    return F.when(col_of(ts).isNotNull(), text)


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch, truncated toward minus infinity."""
    return F.floor(F.unix_micros(col_of(ts)) / MICROS).cast("long")


def window_start(ts: Column | str, size_s: int) -> Column:
    """Start of the epoch-aligned window of ``size_s`` seconds holding ``ts``."""
    size = size_s * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / size) * size)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / float(MICROS)
