"""Date arithmetic independent of the session time zone. Months are represented by their first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, to_column

SECONDS_PER_DAY = 86_400


def truncate_to_month(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the months from `start` to `end`, inclusive."""
    return month_index(end) - month_index(start) + 1


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the months from `start` to `end` inclusive, or null if the range is empty."""
    return F.when(
        to_column(start) <= to_column(end),
        F.sequence(start, end, F.expr("interval 1 month")),
    )


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_month(instant: ColumnOrName, time_zone: str) -> Column:
    return truncate_to_month(utc_date(F.from_utc_timestamp(instant, time_zone)))


def shift_month(month: date, offset: int) -> date:
    """Shift a Python date by `offset` months and return the first day of the resulting month."""
    year, index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, index + 1, 1)
