"""UTC date and time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_day(timestamp), "week")


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * 3_600_000_000)
