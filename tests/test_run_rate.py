"""Check run-rate projections against hand-calculated values.

June 2026 has 22 business days, 12 of them before the 17th.
"""

from datetime import date

import pytest

from closecast.operators.run_rate import project_at_run_rate
from tests.support import date_range, create_df

AS_OF = date(2026, 6, 17)
STEADY_ROWS = [
    (day, origin, 100, 1)
    for day in date_range("2026-06-01", "2026-06-16")
    for origin in "AB"
    if day.weekday() < 5
]


def run_projection(spark, rows):
    daily_df = create_df(
        spark, "event_date date, origin string, amount bigint, qty bigint", rows
    )
    flags_schema = (
        "event_date date, holiday boolean, non_working boolean, tourist boolean"
    )
    projected_df = project_at_run_rate(
        daily_df, create_df(spark, flags_schema, []), "origin", ["A", "B"], AS_OF
    )
    return {(row.origin, row.event_date.day): row for row in projected_df.collect()}


def test_run_rate_is_reported_on_weekends_but_accrues_only_on_business_days(spark):
    projection = run_projection(spark, STEADY_ROWS)
    assert len(projection) == 60
    assert {row.projected_amount for row in projection.values()} == {2200}
    assert (projection["A", 20].forecast, projection["A", 20].cum_projected) == (
        100,
        1500,
    )
    assert (projection["A", 16].cum_projected, projection["A", 17].cum_actual) == (
        None,
        None,
    )


def test_run_date_rows_for_one_origin_advance_elapsed_days_for_all(spark):
    projection = run_projection(
        spark, [*STEADY_ROWS, (AS_OF, "A", 100, 1), (AS_OF, "C", 50, 1)]
    )
    assert projection["A", 30].projected_amount == pytest.approx(2300)
    assert projection["B", 30].projected_amount == pytest.approx(1200 + 9 * 1200 / 13)
    assert ("B", 17) not in projection
    assert (projection["C", 17].forecast, projection["C", 17].projected_amount) == (
        0,
        50,
    )


def test_projection_uses_month_of_earliest_order(spark):
    projection = run_projection(spark, [*STEADY_ROWS, (date(2026, 5, 29), "A", 70, 1)])
    assert {row.event_date.month for row in projection.values()} == {5}
    assert projection["A", 31].projected_amount == 70


def test_empty_input_projects_zeros_for_current_month(spark):
    projection = run_projection(spark, [])
    assert len(projection) == 60
    assert all(
        row.amount == row.forecast == row.projected_amount == 0
        for row in projection.values()
    )
