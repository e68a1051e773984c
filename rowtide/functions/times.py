"""Epoch-based date and time expressions, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of full intervals between the epoch and ``timestamp``. ``interval`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def is_within(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Check whether ``end`` is at most ``max_gap`` after ``start``; null if either timestamp is null."""
    return F.unix_micros(end) - F.unix_micros(start) <= max_gap // timedelta(
        microseconds=1
    )
