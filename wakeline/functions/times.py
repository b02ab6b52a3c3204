"""UTC timestamp arithmetic, based on epoch seconds so that it is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp strictly as ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid times become null."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        timestamp_seconds(unix_timestamp(text.try_cast("timestamp_ntz"))),
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def processing_time(now: Column | None = None) -> Column:
    """Return the current timestamp, or the ``now`` override for deterministic replays."""
    return current_timestamp() if now is None else now


def time_bucket(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_seconds``."""
    return timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def shift_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Truncate a timestamp to the second and add ``seconds``."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference from ``start`` to ``end`` in whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_bucket_starts(
    start_epoch: Column, end_epoch: Column, bucket_seconds: int
) -> Column:
    """Return the multiples of ``bucket_seconds`` in an inclusive range of epoch seconds, or null if there are none."""
    first_bucket_start = ceil(start_epoch / bucket_seconds) * bucket_seconds
    return when(
        first_bucket_start <= end_epoch,
        sequence(first_bucket_start, end_epoch, lit(bucket_seconds)),
    )
