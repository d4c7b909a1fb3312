"""Epoch-based timestamp arithmetic, so results are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldframe.domain import TrailingWindow

MICROS_PER_SECOND = 1_000_000
HOUR = 3600
DAY = 24 * HOUR


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch (negative before 1970)."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its period."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + hours.cast("long") * (HOUR * MICROS_PER_SECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def in_window(timestamp_col: str, window: TrailingWindow) -> Column:
    """Check whether a timestamp is within the window. The literal bounds allow predicate pushdown."""
    return F.col(timestamp_col).between(window.start, window.as_of)
