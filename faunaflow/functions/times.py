"""Helpers for UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = (timestamp - _epoch()).cast("decimal(20, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def time_bucket(micros: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of `bucket_seconds` that contains `micros`."""
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_now() -> Column:
    """Return the query start time as a TIMESTAMP_NTZ in UTC."""
    seconds = (
        F.unix_micros(F.current_timestamp()).cast("decimal(20, 0)") / MICROS_PER_SECOND
    )
    return _epoch() + seconds.cast("interval second")


def _epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'")
