"""Arithmetic on run dates and periods. A period is a month in ``yyyyMM`` format."""

import calendar
from datetime import date

FINANCIAL_YEAR_FIRST_MONTH = 7

# A month counts as closed once it is this many months old: few rows arrive later than that.
MONTHS_TO_CLOSE = 5

# Lookback window, in months, reloaded on every run to pick up late-arriving rows.
RESTATED_MONTHS = 6


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def period_of(day: date, months: int = 0) -> str:
    """Return the period containing ``day``, optionally offset by ``months``."""
    shifted = add_months(day, months)
    return f"{shifted.year:04d}{shifted.month:02d}"


def period_start_date(period: str) -> date:
    if len(period) != 6 or not period.isdecimal():
        raise ValueError(f"A period is written yyyyMM, not {period!r}.")
    return date(int(period[:4]), int(period[4:]), 1)


def last_day(period: str) -> date:
    start = period_start_date(period)
    return start.replace(day=calendar.monthrange(start.year, start.month)[1])


def period_range(first_period: str, last_period: str) -> list[str]:
    """Return all periods in the inclusive range, or an empty list if it is reversed."""
    start = period_start_date(first_period)
    end = period_start_date(last_period)
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [period_of(start, offset) for offset in range(num_months)]


def periods_starting_between(start: date, end: date) -> list[str]:
    """Return the periods whose first day is in the range; a mid-month start skips its month."""
    return period_range(period_of(start, 0 if start.day == 1 else 1), period_of(end))


def last_closed_period(as_of: date) -> str:
    return period_of(as_of, -MONTHS_TO_CLOSE)


def restatement_cutoff(as_of: date, months: int = RESTATED_MONTHS) -> date:
    """Return the first date of the lookback window that a run reloads."""
    return add_months(as_of, -months)


def financial_year_start(as_of: date) -> str:
    """Return the first period of the financial year containing ``as_of``."""
    return period_of(as_of, -((as_of.month - FINANCIAL_YEAR_FIRST_MONTH) % 12))
