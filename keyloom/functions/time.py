"""UTC days, hours and durations that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for comparison with ``unix_micros`` differences.

    Unlike adding an interval to a timestamp, this is unaffected by daylight saving in the session time zone.
    """
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )
