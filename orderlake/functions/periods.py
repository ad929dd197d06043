"""Timestamp, day and month helpers that are independent of the session time zone.

Jobs represent days and months as integers, so calendars are integer sequences and offsets such as
"twelve months earlier" are subtractions.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all timestamps in the tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return a ``timestamp_literal`` for midnight at the start of the given day."""
    return timestamp_literal(datetime(day.year, day.month, day.day))


def day_number(column: str = "order_date") -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(F.col(column).cast("date"))


def day_number_of(value: date) -> int:
    """Return the ``day_number`` of a Python date."""
    return value.toordinal() - date(1970, 1, 1).toordinal()


def month_number(column: str = "order_date") -> Column:
    """Return the number of months since January of year 0."""
    return F.year(column) * 12 + F.month(column) - 1


def month_number_of(value: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return value.year * 12 + value.month - 1


def month_label(column: str = "month") -> Column:
    """Format a month number as ``yyyy-MM``, keeping the column name."""
    month = F.col(column)
    return F.format_string(
        "%04d-%02d", F.floor(month / 12), F.pmod(month, 12) + 1
    ).alias(column)
