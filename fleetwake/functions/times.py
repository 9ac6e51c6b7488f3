"""Timestamp arithmetic with microsecond precision."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def now_literal() -> Column:
    """Return the current time as a literal; `current_timestamp` changes with each query."""
    return lit(datetime.now(UTC))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def ceil_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))


def timestamp_range(start: Column, end: Column, step_seconds: int) -> Column:
    """Return timestamps every `step_seconds` from `start` through `end`; null if `end < start`."""
    step = expr(f"INTERVAL {step_seconds} SECONDS")
    return when(start <= end, sequence(start, end, step))


def ingest_lag() -> Column:
    """Return seconds from event time to ingestion; negative if the tracker's clock is ahead."""
    return seconds_between("event_ts", "_ingested_at")


def is_late_arrival() -> Column:
    """Return whether the ping's ingest lag exceeds 30 minutes."""
    return ingest_lag() > 30 * MINUTE
