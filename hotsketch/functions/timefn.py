"""Time helpers that do not depend on the session time zone.

Days and hours are cut in UTC from the instant's epoch microseconds, so the
result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_US_PER_HOUR)) * F.lit(_US_PER_HOUR))


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (microseconds divided by 1000, rounded down)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def day_start(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_US_PER_DAY))
