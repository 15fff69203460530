"""Timestamp arithmetic that is independent of the session and system time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel bounds for open-ended validity intervals.
START_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_seconds(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, for clients whose timestamp type cannot represent the year 9999."""
    return F.substring(timestamp.cast("string"), 1, 19)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(19,6)")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))
