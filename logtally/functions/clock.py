"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, unix_micros, window

# Durations in seconds.
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL 1 MICROSECOND")


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return expr("INTERVAL 1 SECOND") * seconds


def batch_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window containing `timestamp`, aliased as `batch_start`.

    Selecting this column drops rows with a null timestamp.
    """
    return window(timestamp, f"{seconds} seconds")["start"].alias("batch_start")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return call_function("div", end - start, _microsecond())


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def interval_no(timestamp: Column, seconds: Column | int) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counted from the epoch."""
    return floor_divide(
        epoch_micros(timestamp), lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def interval_start(window_index: Column, seconds: Column | int) -> Column:
    """Return the start timestamp for a window index produced by `interval_no`."""
    return _epoch() + seconds_to_interval(window_index.cast("bigint") * seconds)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return _epoch() + _microsecond() * unix_micros(timestamp)
