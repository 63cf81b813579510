"""Timestamp arithmetic. Dates and hours are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``. A day is always 24 hours."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp as a two-digit string."""
    hour = (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )
    return F.lpad(hour.cast("string"), 2, "0")


def utc_midnight(timestamp: Column | str, day_offset: int) -> Column:
    """Truncate ``timestamp`` to midnight UTC and add ``day_offset`` days."""
    return F.timestamp_seconds(
        (F.unix_date(utc_date(timestamp)).cast("long") + day_offset) * SECONDS_PER_DAY
    )
