"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
LATE_AFTER_HOURS = 48


def timestamp_literal(value: datetime) -> Column:
    """Build a timestamp literal. A naive datetime is treated as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current time as a literal, so that it is identical across the rows of a write and task retries."""
    return timestamp_literal(datetime.now(UTC))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal Unix epoch seconds to a timestamp."""
    return timestamp_literal(datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("long")


def is_late(arrival_time: Column) -> Column:
    """Return whether a review arrived more than two days after it was posted."""
    return arrival_time > F.col("timestamp_created") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )


def review_day() -> Column:
    """Return the date on which a review was posted."""
    return F.col("timestamp_created").cast("date")


def review_month() -> Column:
    """Return the first day of the month in which a review was posted."""
    return F.trunc(review_day(), "month")
