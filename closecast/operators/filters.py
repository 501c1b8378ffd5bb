"""Date and period filters that support predicate pushdown to the Parquet scan."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.cells import parse_iso_date
from closecast.functions.periods import period_of
from closecast.operators.columns import is_string_column, with_parsed_columns

# Number of days of history before the run date that forecasts use.
LOOKBACK_DAYS = 30

# Through this day of the month there is too little data to show a projection by area.
PROJECTION_CUTOFF_DAY = 10


def lookback_start(as_of: date, days: int = LOOKBACK_DAYS) -> date:
    """Return the first day of the lookback window for a forecast made on ``as_of``."""
    return as_of - timedelta(days=days)


def may_be_in_date_range(
    df: DataFrame, since: date | None, before: date | None = None
) -> Column:
    """Build a cheap prefilter that keeps every row in ``[since, before)`` without parsing dates.

    ISO dates sort lexicographically, so the scan can skip whole row groups. Strings that do not
    start with a digit may be padded dates and are also kept.
    """
    event_date = F.col("event_date")
    if not is_string_column(df, "event_date"):
        return event_date.between(since or date.min, before or date.max)
    in_range = (event_date >= str(since or "0")) & (event_date < str(before or ":"))
    return in_range | (event_date < "0") | (event_date >= ":")


def filter_date_range(
    df: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Parse ``event_date`` if needed and keep rows with a valid date in ``[since, before)``."""
    event_date = F.col("event_date")
    if is_string_column(df, "event_date"):
        candidates = (
            df.filter(may_be_in_date_range(df, since, before))
            if since or before
            else df
        )
        df = with_parsed_columns(candidates, event_date=parse_iso_date(event_date))
    if since:
        df = df.filter(event_date >= since)
    if before:
        df = df.filter(event_date < before)
    return df if since or before else df.filter(event_date.isNotNull())


def may_be_current_period(as_of: date) -> Column:
    """Build a prefilter like ``may_be_in_date_range`` for an untrimmed ``period`` column."""
    period = F.col("period")
    in_range = (period >= period_of(as_of)) & (period < period_of(as_of, 1))
    return in_range | (period < "0") | (period >= ":")


def is_valid_period() -> Column:
    """Check that ``period`` exactly matches the ``yyyyMM`` format."""
    return F.col("period").rlike(r"\A\d{4}(0[1-9]|1[0-2])\z")


def in_current_period(as_of: date) -> Column:
    return F.col("period") == period_of(as_of)


def in_past_period(as_of: date) -> Column:
    return F.col("period") < period_of(as_of)


def up_to_current_period(as_of: date) -> Column:
    return F.col("period") <= period_of(as_of)


def is_past_cutoff_day(as_of: date, cutoff_day: int = PROJECTION_CUTOFF_DAY) -> bool:
    return as_of.day > cutoff_day


def select_actual_or_estimate(
    actual: Column,
    estimate: Column,
    as_of: date,
    cutoff_day: int = PROJECTION_CUTOFF_DAY,
) -> Column:
    """Return ``estimate`` for the current period (0 through the cutoff day), else ``actual``."""
    current_value = estimate if is_past_cutoff_day(as_of, cutoff_day) else F.lit(0)
    return F.when(in_current_period(as_of), current_value).otherwise(actual)


def has_projection(as_of: date, cutoff_day: int = PROJECTION_CUTOFF_DAY) -> Column:
    """Match past periods, and the current period once the cutoff day has passed."""
    return (
        up_to_current_period(as_of)
        if is_past_cutoff_day(as_of, cutoff_day)
        else in_past_period(as_of)
    )
