"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def now() -> datetime:
    """Return the current naive UTC time. Called once per run so all rows and retries share it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole milliseconds, rounded down."""
    return floor(seconds_between(start, end) * 1000).cast("bigint")


def floor_to_interval(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    micros_since_boundary = pmod(
        _micros_since_epoch(timestamp), lit(interval // MICROSECOND)
    )
    return timestamp - lit(MICROSECOND) * micros_since_boundary


def ceil_to_interval(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval`` since the epoch."""
    micros_to_boundary = pmod(
        -_micros_since_epoch(timestamp), lit(interval // MICROSECOND)
    )
    return timestamp + lit(MICROSECOND) * micros_to_boundary


def within_lookback(timestamp: Column, run_time: Column, days: int) -> Column:
    """Return whether ``timestamp`` is at most ``days`` before ``run_time``. True for future times."""
    return timestamp >= run_time - lit(timedelta(days=days))


def _micros_since_epoch(timestamp: Column) -> Column:
    return (seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )
