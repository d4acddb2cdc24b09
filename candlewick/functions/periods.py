"""Calendar periods as grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def year() -> Column:
    return F.year("date").alias("year")


def quarter() -> Column:
    """Return the quarter of the year (1 to 4), for seasonal grouping across years."""
    return F.quarter("date").alias("quarter")


def month() -> Column:
    """Return the month of the year (1 to 12), for seasonal grouping across years."""
    return F.month("date").alias("month")


def month_start() -> Column:
    """Return the first day of the month, for grouping by year and month."""
    return F.trunc("date", "month").alias("month_start")


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC on a date, regardless of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * _SECONDS_PER_DAY)
