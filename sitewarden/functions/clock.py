"""Timestamp arithmetic in integer microseconds and UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Timestamp formats used in frame documents and shared datasets.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
DATASET_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATASET_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?\z"

# Sender timestamps above this many epoch seconds (the year 2096) are treated as invalid.
LATEST_EPOCH_SECONDS = 4e9
# Exceeds the range of valid timestamps, but can be added to one without overflow.
_MAX_DURATION_SECONDS = 1e12


def min_timestamp() -> Column:
    """Return a sentinel earlier than any valid timestamp, with headroom to avoid arithmetic overflow."""
    return F.timestamp_micros(F.lit(-(2**62)))


def max_timestamp() -> Column:
    """Return a sentinel later than any valid timestamp, with headroom to avoid arithmetic overflow."""
    return F.timestamp_micros(F.lit(2**62))


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return duration // timedelta(microseconds=1)


def seconds_to_micros(seconds: Column) -> Column:
    """Convert seconds to a positive number of microseconds, rounding up. Uses decimal arithmetic, so 1.1 is exact."""
    decimal_seconds = F.least(seconds, F.lit(_MAX_DURATION_SECONDS)).cast(
        "decimal(28,15)"
    )
    return F.greatest(
        F.ceil(decimal_seconds * MICROS_PER_SECOND).cast("bigint"), F.lit(1)
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp`` as elapsed time, ignoring daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + timedelta_to_micros(duration))


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``bucket_size`` that contains ``timestamp``."""
    return F.floor(F.unix_micros(timestamp) / timedelta_to_micros(bucket_size))


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond, or null if out of range."""
    whole_seconds = F.floor(seconds)
    micros = F.round((seconds - whole_seconds) * MICROS_PER_SECOND).cast("bigint")
    return F.when(
        seconds.between(0, LATEST_EPOCH_SECONDS),
        F.timestamp_micros(whole_seconds * MICROS_PER_SECOND + micros),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` has no time zone option."""
    return F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}
    )


def parse_dataset_time(text: Column) -> Column:
    """Parse a dataset timestamp as UTC, truncated to microseconds. Invalid input gives null."""
    return F.when(
        text.rlike(DATASET_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
