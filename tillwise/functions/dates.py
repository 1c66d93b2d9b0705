"""Calendar arithmetic on dates and timezone-naive timestamps.

This module avoids ``date_trunc``, ``date_format`` and ``timestamp_diff`` because they convert through
the session time zone and give incorrect results around daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    substring,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

from tillwise.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(as_date(timestamp), "month")


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring(as_date(timestamp).cast("string"), 1, 7)


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + dayofmonth(timestamp)
    ).cast("long")


def date_key_to_month(key: ColumnOrName) -> Column:
    """Convert a :func:`date_key` to yyyy-MM, or null if it does not encode a valid month."""
    digits = as_column(key).cast("string")
    year = substring(digits, 1, 4)
    month = substring(digits, 5, 2)
    has_valid_month = as_column(key).between(10_000_000, 99_999_999) & month.between(
        "01", "12"
    )
    return when(has_valid_month, concat_ws("-", year, month))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast(DecimalType(18, 6))
    return (seconds * 1_000_000).cast("long")


def minute_interval(minutes: int) -> Column:
    """Return an interval of ``minutes`` for timestamp arithmetic."""
    return make_dt_interval(mins=lit(minutes))


def time_bucket(timestamp: ColumnOrName, bucket_minutes: int) -> Column:
    """Return a timestamp's bucket index, counting ``bucket_minutes``-wide buckets from the Unix epoch."""
    epoch_minutes = (
        unix_date(as_date(timestamp)).cast("long") * MINUTES_PER_DAY
        + hour(timestamp) * 60
        + minute(timestamp)
    )
    return floor(epoch_minutes / bucket_minutes)


def time_bucket_date(bucket: ColumnOrName, bucket_minutes: int) -> Column:
    """Return the start date of a :func:`time_bucket`."""
    return date_from_unix_date(
        floor(as_column(bucket) * bucket_minutes / MINUTES_PER_DAY).cast("int")
    )
