from datetime import date

import pytest

from closecast.functions import periods
from closecast.functions.dates import shift_period
from closecast.operators.calendar import (
    build_date_spine,
    number_business_days,
    build_special_day_flags,
)
from closecast.operators.filters import filter_date_range
from tests.support import create_df, values


def test_add_months_clamps_to_month_end():
    assert periods.add_months(date(2026, 8, 31), -6) == date(2026, 2, 28)
    assert periods.period_of(date(2027, 1, 15), -1) == "202612"


def test_period_range_is_inclusive():
    assert periods.period_range("202611", "202701") == ["202611", "202612", "202701"]
    assert periods.period_range("202611", "202610") == []


@pytest.mark.parametrize("label", ["2026-10", "202613", "20261"])
def test_malformed_period_raises(label):
    with pytest.raises(ValueError):
        periods.period_start_date(label)


def test_financial_year_starts_in_july():
    assert periods.financial_year_start(date(2026, 7, 1)) == "202607"
    assert periods.financial_year_start(date(2026, 6, 30)) == "202507"


def test_shift_period_crosses_year_boundary(spark):
    periods_df = create_df(spark, "period string", [("202611",), ("202612",)])
    assert values(periods_df.select(shift_period("period", 1))) == [
        ("202612",),
        ("202701",),
    ]


def test_date_filter_matches_whitespace_padded_strings(spark):
    included = ["2026-10-01", " 2026-10-02", "\xa02026-10-03", "2026-10-04\t"]
    excluded = [
        "2026-09-30",
        " 2026-10-05",
        "2026-10-05",
        "2026-10-0x",
        "pending",
        "",
        None,
    ]
    df = create_df(
        spark, "event_date string", [(text,) for text in included + excluded]
    )
    filtered_df = filter_date_range(
        df, since=date(2026, 10, 1), before=date(2026, 10, 5)
    )
    assert [day.day for (day,) in values(filtered_df)] == [1, 2, 3, 4]


def test_business_days_exclude_only_weekends_and_non_business_kinds(spark):
    special_days = [
        ("1/6/2026", " Holiday\t"),
        ("01/06/2026", "tourist"),
        ("2/6/2026", "optional"),
    ]
    flags_df = build_special_day_flags(
        create_df(spark, "event_date string, kind string", special_days)
    )
    june_df = number_business_days(
        build_date_spine(spark, date(2026, 6, 1), date(2026, 6, 30)), flags_df
    )
    days = {row.event_date.day: row for row in june_df.collect()}
    assert (days[1].holiday, days[1].non_working, days[1].tourist) == (
        True,
        False,
        True,
    )
    assert [days[day].business_day for day in (1, 2, 5, 6, 8)] == [None, 1, 4, None, 5]
    assert (days[6].business_days, days[6].business_days_left) == (21, 17)
