"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from payscope.functions.numbers import floor_divide

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the Unix epoch."""
    return floor_divide(unix_micros(timestamp), period_micros)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY_MICROS).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column, micros: int) -> Column:
    """Add a number of microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)
