"""Test both weekday forecasts against hand-computed values, as of Wednesday 17 June 2026."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from closecast.operators import forecast
from tests.support import date_range, create_df, values

AS_OF = date(2026, 6, 17)
FLAG_SCHEMA = "holiday boolean, non_working boolean, tourist boolean"

FLAT_HISTORY = dict.fromkeys(date_range("2026-05-18", "2026-06-16"), 10)
HISTORIES = {
    "flat": FLAT_HISTORY,
    "partial today": FLAT_HISTORY | {AS_OF: 3},
    "two days behind": dict.fromkeys(date_range("2026-05-18", "2026-06-14"), 10),
    "silent in June": dict.fromkeys(date_range("2026-05-18", "2026-05-31"), 10),
    "booked ahead": FLAT_HISTORY | {date(2026, 6, 20): 5},
    "two Mondays": {date(2026, 6, 1): 2, date(2026, 6, 15): 3},
}


def run_forecast(spark, histories, as_of=AS_OF, special_days=(), **options):
    rows = [
        (name, *entry)
        for name, history in histories.items()
        for entry in history.items()
    ]
    daily_df = create_df(spark, "series string, event_date date, qty bigint", rows)
    special_days_df = create_df(spark, f"event_date date, {FLAG_SCHEMA}", special_days)
    return forecast.forecast_by_weekday(
        daily_df, special_days_df, ["series"], as_of, **options
    )


def index_by_series_and_day(df):
    return {(row.series, row.event_date.day): row for row in df.collect()}


@pytest.fixture(scope="module")
def after_last_actual(spark):
    forecast_df = run_forecast(spark, HISTORIES)
    return index_by_series_and_day(
        forecast.splice_after_last_actual(
            forecast_df, ["series"], ["event_date"], AS_OF
        )
    )


@pytest.fixture(scope="module")
def at_run_date(spark):
    forecast_df = run_forecast(spark, HISTORIES)
    return index_by_series_and_day(
        forecast.splice_at_run_date(forecast_df, ["series"], AS_OF)
    )


@pytest.mark.parametrize(
    ("series", "filling_gaps", "from_today"),
    [
        ("flat", 300, 300),
        ("partial today", 293, 300),
        ("two days behind", 300, 280),
        ("silent in June", 300, 140),
        ("booked ahead", 265, 300),
    ],
)
def test_month_end_projection(
    after_last_actual, at_run_date, series, filling_gaps, from_today
):
    assert after_last_actual[series, 30].cum_projected == filling_gaps
    assert at_run_date[series, 30].cum_projected == from_today


def test_running_totals_switch_from_actual_to_projected_on_run_date(
    after_last_actual, at_run_date
):
    for rows in (after_last_actual, at_run_date):
        assert (rows["flat", 16].cum_actual, rows["flat", 16].cum_projected) == (160, 0)
        assert (rows["flat", 17].cum_actual, rows["flat", 17].cum_projected) == (0, 170)


def test_days_before_future_dated_actual_use_its_running_total(after_last_actual):
    assert after_last_actual["booked ahead", 18].cum_projected == 165


def test_weekday_mean_excludes_missing_dates_and_rounds_half_to_even(at_run_date):
    assert [at_run_date["two Mondays", day].forecast for day in (22, 23)] == [2, 0]


def test_special_days_are_excluded_from_baseline_and_scaled_in_forecast(spark):
    holidays = [(date(2026, 6, day), True, False, False) for day in (15, 22)]
    rows = index_by_series_and_day(
        run_forecast(spark, {"a": FLAT_HISTORY | {holidays[0][0]: 1}}, AS_OF, holidays)
    )
    assert [rows["a", day].forecast for day in (15, 22, 29)] == [1, 1, 10]


def test_lookback_and_day_factors_are_configurable(spark):
    history = FLAT_HISTORY | {date(2026, 6, 15): 50}
    holiday = (date(2026, 6, 22), True, False, False)
    options = {"lookback_days": 7, "factors": {"holiday": 0.3}}
    rows = index_by_series_and_day(
        run_forecast(spark, {"a": history}, AS_OF, [holiday], **options)
    )
    assert [rows["a", day].forecast for day in (22, 29)] == [15, 50]


def test_scaling_rounds_after_each_day_factor(spark):
    flags = [
        (False, False, True),
        (False, True, False),
        (False, True, True),
        (True, False, False),
    ]
    scaled_df = create_df(spark, FLAG_SCHEMA, flags).select(
        "*", forecast.scale_for_special_days(F.lit(25))
    )
    assert [row[-1] for row in values(scaled_df)] == [6, 12, 3, 2]


def test_first_of_month_returns_previous_month_without_projection(spark):
    june_history = dict.fromkeys(date_range("2026-06-01", "2026-06-30"), 10)
    run_date = date(2026, 7, 1)
    spliced_df = forecast.splice_at_run_date(
        run_forecast(spark, {"a": june_history}, run_date), ["series"], run_date
    )
    rows = values(spliced_df, "event_date", "cum_actual", "cum_projected")
    assert rows == [(day, 10 * day.day, 0) for day in june_history]


def test_empty_lookback_returns_no_rows(spark):
    assert run_forecast(spark, {"a": {date(2026, 5, 2): 10}}).isEmpty()


def test_running_total_spans_categories_that_share_a_name(spark):
    schema = (
        "category string, name string, event_date date, actual bigint, forecast bigint"
    )
    rows = [
        (category, "Sundry", day, actual, 1)
        for category in "AB"
        for day, actual in [(date(2026, 6, 16), 5), (AS_OF, 0)]
    ]
    order_cols = ["category", "event_date"]
    spliced_df = forecast.splice_after_last_actual(
        create_df(spark, schema, rows), ["name"], order_cols, AS_OF
    )
    assert values(forecast.month_end(spliced_df, ["name"], order_cols)) == [
        ("Sundry", 11)
    ]
