"""Monthly spend projections based on the month-to-date run rate per business day.

The operators take ``daily``: one row per ``event_date`` and key with ``amount`` and ``qty``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions.dates import days_of_month
from closecast.functions.numbers import as_double, null_to_zero, safe_divide
from closecast.functions.windows import running, whole
from closecast.operators.calendar import number_business_days
from closecast.operators.columns import fill_zero
from closecast.operators.forecast import split_at_run_date


def first_month_calendar(
    daily: DataFrame, special_days: DataFrame, as_of: date
) -> DataFrame:
    """Build the business-day calendar of the earliest month with data, else of the run month."""
    first_date = daily.agg(F.coalesce(F.min("event_date"), F.lit(as_of)).alias("day"))
    days = first_date.select(F.explode(days_of_month("day")).alias("event_date"))
    return number_business_days(days, special_days)


def compute_run_rate(daily: DataFrame, calendar: DataFrame, key: str) -> DataFrame:
    """Compute ``run_rate`` per key as total ``amount`` divided by ``elapsed`` business days.

    Elapsed days are counted through the last business day on which any key has data.
    """
    # One month has at most 31 days, so the calendar is always small enough to broadcast.
    joined = daily.join(F.broadcast(calendar), "event_date")
    elapsed_days = joined.agg(null_to_zero(F.max("business_day"))).scalar()
    return (
        daily.groupBy(key)
        .agg(F.sum("amount").alias("amount"))
        .withColumn("elapsed", elapsed_days)
        .withColumn("run_rate", null_to_zero(safe_divide("amount", "elapsed")))
    )


def fill_missing_days(
    daily: DataFrame, calendar: DataFrame, key: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Return the month's rows, adding a zero row per expected key on dates with no rows at all."""
    key_values = F.when(F.col(key).isNull(), F.lit(list(expected_keys))).otherwise(
        F.array(key)
    )
    days = calendar.join(daily, "event_date", "left").withColumn(
        key, F.explode(key_values)
    )
    return fill_zero(days, "amount", "qty")


def project_at_run_rate(
    daily: DataFrame,
    special_days: DataFrame,
    key: str,
    expected_keys: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Compute the daily ``forecast``, running totals and monthly ``projected_amount`` per key.

    Only ``expected_keys`` get a forecast. It is set on every day from the run date on, but is
    added to the totals only on business days, on top of any spend already booked for them.
    """
    calendar = first_month_calendar(daily, special_days, as_of)
    rates = compute_run_rate(daily, calendar, key).select(key, "run_rate")
    needs_forecast = F.col(key).isin(list(expected_keys)) & (
        F.col("event_date") >= as_of
    )
    days = (
        fill_missing_days(daily, calendar, key, expected_keys)
        .join(rates, key, "left")
        .withColumn("forecast", null_to_zero(F.when(needs_forecast, F.col("run_rate"))))
    )

    window = running([key], "event_date")
    actual_sum = F.sum("amount")
    forecast_sum = F.expr("sum(if(business, forecast, 0))")
    running_actual = as_double(actual_sum.over(window))
    month_total = as_double(actual_sum.over(whole(window))) + forecast_sum.over(
        whole(window)
    )
    return split_at_run_date(
        days.withColumn("projected_amount", month_total),
        running_actual,
        running_actual + forecast_sum.over(window),
        as_of,
        blank=None,
    )
