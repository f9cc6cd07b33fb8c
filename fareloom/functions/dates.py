"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)

from fareloom.functions import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-length time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def day_start(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1
