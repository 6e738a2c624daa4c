"""Timestamp arithmetic with microsecond precision."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / _MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / _MICROS_PER_MINUTE


def add_minutes(timestamp: Column | str, minutes: Column) -> Column:
    """Add a whole number of minutes to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + minutes.cast("bigint") * _MICROS_PER_MINUTE
    )


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of length ``duration`` that contains ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def next_midnight_date(timestamp: Column | str) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    return F.date_add(F.to_date(F.timestamp_micros(F.unix_micros(timestamp) - 1)), 1)
