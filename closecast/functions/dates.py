"""Calendar expressions on date and period columns, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_period(date_col: Column | str, months: int = 0) -> Column:
    """Format a date as a ``yyyyMM`` period, optionally offset by ``months``."""
    shifted = F.add_months(date_col, months) if months else date_col
    return F.lpad((F.year(shifted) * 100 + F.month(shifted)).cast("string"), 6, "0")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def period_index(period: Column | str) -> Column:
    """Return the ``month_index`` of a ``yyyyMM`` period."""
    year = F.substring(period, 1, 4)
    month = F.substring(period, 5, 2)
    return year.try_cast("int") * 12 + month.try_cast("int")


def shift_period(period: Column | str, months: Column | int) -> Column:
    """Add ``months`` to a ``yyyyMM`` period, which must be well-formed."""
    index = period_index(period) + months - 1
    return F.lpad((F.floor(index / 12) * 100 + index % 12 + 1).cast("string"), 6, "0")


def days_of_month(date_col: Column | str) -> Column:
    """Return an array of all dates in the month of ``date_col``."""
    return F.sequence(F.trunc(date_col, "month"), F.last_day(date_col))


def date_range(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` through ``end``; empty if the range is reversed."""
    if start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end))
