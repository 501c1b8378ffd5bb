"""Tests for the mapping, join, reshape and aggregation operators on small DataFrames."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from closecast.operators import joins, reshape
from closecast.operators.aggregates import first_by, last_by, sum_by
from closecast.operators.checks import digest, orphans
from closecast.operators.columns import conform_columns
from closecast.operators.mapping import with_budget_series, with_service_category
from closecast.operators.trailing import with_trailing_averages
from tests.support import create_df, values

CODE_MAP_SCHEMA = "row_no bigint, code string, mapped_to string, fallback string"


@pytest.mark.parametrize("broadcast", [True, False])
def test_mapping_uses_last_row_per_code_and_falls_back_by_category(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", -1)
    categories = [
        (1, "LAB", "Old", "unused"),
        (2, "LAB", "Lab", "superseded"),
        (3, "GONE", "Lab", "Sundry"),
        (4, "GONE", None, "unused"),
        (5, None, "Nulls", "unused"),
    ]
    subcategories = [
        (6, "LABX", "Blood", None),
        (7, "LABY", "Old", None),
        (8, "LABY", None, None),
    ]
    expected = [
        ("GONE", "X", None, None),
        ("LA", "BX", None, "Blood"),
        ("LAB", "X", "Lab", "Blood"),
        ("LAB", "X", "Lab", "Blood"),
        ("LAB", "Y", "Lab", "Sundry"),
        ("LAB", None, "Lab", "Sundry"),
        ("lab", "X", None, None),
        (None, "X", None, None),
    ]
    facts_df = create_df(
        spark, "src_category string, src_subcategory string", [r[:2] for r in expected]
    )
    mapped_df = with_budget_series(
        facts_df,
        create_df(spark, CODE_MAP_SCHEMA, categories),
        create_df(spark, CODE_MAP_SCHEMA, subcategories),
    )
    assert values(mapped_df.drop("defaulted")) == expected


def test_service_is_counted_once_per_mapping_row(spark):
    services = [
        (1, "07 ", "Care", None),
        (2, "07", "Care", None),
        (3, "08", None, None),
    ]
    facts_df = create_df(
        spark, "service_id string", [("07",), ("7",), ("08",), (None,)]
    )
    mapped_df = with_service_category(
        facts_df, create_df(spark, CODE_MAP_SCHEMA, services)
    )
    assert values(mapped_df) == [("07", "Care", 2)]


def test_sum_by_drops_null_keys_and_treats_null_measures_as_zero(spark):
    df = create_df(
        spark, "zone string, qty bigint", [("a", 1), ("a", 1), ("b", None), (None, 5)]
    )
    assert values(sum_by(df, ["zone"], "qty")) == [("a", 2), ("b", 0)]


def test_first_by_and_last_by_order_by_row_number_and_keep_nulls(spark):
    df = create_df(
        spark, "row_no int, name string, figure int", [(2, None, None), (1, None, 4)]
    )
    assert values(first_by(df, ["name"], ["figure"])) == [(None, 4)]
    assert values(last_by(df, ["name"], ["figure"])) == [(None, None)]


def test_actuals_are_left_joined_to_targets_and_null_keys_do_not_match(spark):
    targets_df = create_df(spark, "zone string", [("a",), ("a",), ("b",), (None,)])
    facts_df = create_df(
        spark, "zone string, qty bigint", [("a", 1), ("a", 2), ("c", 9), (None, 9)]
    )
    joined_df = joins.with_actuals(targets_df, facts_df, ["zone"], "qty")
    assert values(joined_df) == [("a", 3), ("a", 3), ("b", 0), (None, 0)]


def test_conform_columns_preserves_unmapped_columns(spark):
    df = create_df(spark, "`Qty. ok` int, src string, extra string", [(1, " a", None)])
    conformed_df = conform_columns(df, {"src": "category"}, first=["category"])
    assert conformed_df.columns == ["category", "Qty. ok", "extra"]
    assert values(conformed_df) == [(" a", 1, None)]


def test_pivot_then_unpivot_returns_period_means(spark):
    rows = [("a", "202601", 1), ("a", "202601", 2), ("b", "202512", 5)]
    long_df = create_df(spark, "zone string, period string, figure bigint", rows)
    wide_df = reshape.pivot_periods(long_df, ["zone"], "figure", ["202601", "202602"])
    assert values(reshape.unpivot_periods(wide_df, ["zone"])) == [
        ("a", "202601", 1.5),
        ("a", "202602", None),
        ("b", "202601", None),
        ("b", "202602", None),
    ]


@pytest.mark.parametrize(
    ("start", "end", "periods"),
    [
        (date(2026, 12, 1), date(2027, 1, 1), ["202612", "202701"]),
        (date(2026, 12, 2), date(2027, 1, 31), ["202701"]),
        (date(2026, 12, 2), date(2026, 12, 31), []),
        (date(2027, 1, 1), date(2026, 12, 1), []),
    ],
)
def test_rows_repeat_for_each_month_start_in_the_range(spark, start, end, periods):
    df = reshape.repeat_for_months(spark.range(1), start, end)
    assert values(df) == [(0, period) for period in periods]


def test_align_periods_keeps_periods_from_both_inputs(spark):
    actuals_df = create_df(
        spark, "period string, days bigint", [("1", 2), ("1", 3), ("2", None)]
    )
    targets_df = create_df(
        spark, "period string, target bigint", [("1", 4), ("3", 6), (None, 1)]
    )
    aligned_df = reshape.align_periods([actuals_df, targets_df])
    assert values(aligned_df) == [("1", 5, 4), ("2", None, None), ("3", None, 6)]


def test_subtotals_are_labeled_with_grouping_level(spark):
    df = create_df(spark, "zone string, qty bigint", [("a", 1), (None, 2)])
    totals_df = reshape.compute_subtotals(
        df, [], {"total": [], "zone": ["zone"]}, F.sum("qty").alias("qty")
    )
    assert values(totals_df) == [
        ("total", None, 3),
        ("zone", "a", 1),
        ("zone", None, 2),
    ]


def test_trailing_averages_skip_only_missing_and_current_periods(spark):
    histories = {
        "gap": {"202601": 1, "202603": 2, "202604": 3, "202605": 4, "202606": 99},
        "future": {"202604": 100, "202605": 1, "202609": 5},
        "no previous": {"202604": 3, "202606": 3},
    }
    rows = [
        (name, *month)
        for name, history in histories.items()
        for month in history.items()
    ]
    monthly_df = create_df(spark, "name string, period string, qty bigint", rows)
    result_df = with_trailing_averages(
        monthly_df, ["name"], ["qty"], date(2026, 6, 17), spans=[2, 6]
    )
    assert result_df.count() == len(rows)
    assert values(
        result_df.filter("avg_qty_2 IS NOT NULL OR avg_qty_6 IS NOT NULL")
    ) == [
        ("future", "202605", 1, 3, 35),
        ("gap", "202605", 4, 4, 2),
    ]


def test_orphans_are_listed_per_sheet_even_if_they_sum_to_zero(spark):
    facts_df = create_df(
        spark, "zone string, qty bigint", [("a", 1), ("A", 2), ("A", -2), (None, 7)]
    )
    sheets = {
        "targets": create_df(spark, "zone string", [("a",), ("a",)]),
        "prices": facts_df.limit(0),
    }
    expected = [("prices", "A", 0), ("prices", "a", 1), ("targets", "A", 0)]
    assert values(orphans(facts_df, sheets, ["zone"])) == expected


def test_digest_reports_count_of_omitted_findings(spark):
    findings_df = create_df(
        spark, "check_name string, id int", [("a", 3), ("a", 1), ("a", 2), ("b", 5)]
    )
    digest_df = digest(findings_df, ["id"], shown=2)
    assert values(digest_df) == [
        ("a", 1, 1, 3, 1),
        ("a", 2, 2, 3, 1),
        ("b", 5, 1, 1, 0),
    ]
