"""Compare every report that has a SQL equivalent against its reference query."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from closecast import catalog
from closecast.sinks.table import Table
from closecast.sources.warehouse_sql import with_run_date
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
    recorded_writes,
    run_sql,
    get_report_sql,
    values,
    write_table,
    write_warehouse,
)

REPORTS = catalog.reports()
WITH_SQL = [name for name in REPORTS if get_report_sql(name)]

# Matches cross joins, row-at-a-time Python UDFs and windows without a partition key.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|BatchEvalPython|windowspecdefinition\((specified|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def computed(spark, messy_dir):
    """Compute the reports and record their intermediate steps.

    Reports run concurrently because a single small job leaves most cores idle.
    """

    def compute(name):
        report_df = REPORTS[name](spark, messy_dir)
        return report_df, report_df.collect()

    with recorded_writes() as steps, ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(compute, name) for name in WITH_SQL}
    return SimpleNamespace(results=futures, steps=steps)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_messy_tables_with_scalable_plan(computed, messy_dir, name):
    report_df, rows = computed.results[name].result()
    assert_same_rows(rows, run_sql(get_report_sql(name), messy_dir, report_df.columns))
    assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(report_df))


def test_intermediate_plans_are_scalable(computed):
    assert computed.steps
    for step in computed.steps:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(step))


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM range(3) a, range(3) b",
        "SELECT sum(id) OVER () FROM range(3)",
        "SELECT rank() OVER (ORDER BY id) FROM range(3)",
    ],
)
def test_unscalable_plans_are_detected(spark, query):
    assert UNSCALABLE_PLAN_PATTERN.search(plan_of(spark.sql(query)))


@pytest.mark.parametrize(
    "name", ["outpatient_variance", "pharmacy_spend_outlook", "supply_daily"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(REPORTS[name](spark, empty_dir), get_report_sql(name), empty_dir)


@pytest.mark.parametrize(
    ("name", "as_of"),
    [
        ("outpatient_variance", date(2026, 10, 10)),
        ("outpatient_valuation", date(2026, 1, 15)),
        ("pharmacy_volume", date(2026, 10, 10)),
        ("pharmacy_daily", date(2026, 9, 1)),
        ("pharmacy_amount", date(2026, 1, 31)),
        ("supply_daily", date(2026, 10, 21)),
        ("supply_drugstore", date(2026, 10, 21)),
        ("prosthesis_monthly", date(2026, 1, 15)),
    ],
    ids=str,
)
def test_matches_sql_on_other_run_dates(spark, sample_dir, name, as_of):
    report_df = REPORTS[name](spark, sample_dir, as_of)
    assert_matches_sql(
        report_df, with_run_date(get_report_sql(name), as_of), sample_dir
    )


def test_outpatient_other_includes_column_added_in_later_file(spark, tmp_path):
    old_path, new_path = (
        tmp_path / "monthly_auths.parquet" / f"{name}.parquet" for name in "ab"
    )
    write_table(
        old_path, "monthly_auths", [{"report": "outpatient_other", "qty": " 1d"}, {}]
    )
    pq.write_table(
        pq.read_table(old_path).append_column("Co-pay pct.", [[12.5, 0.0]]), new_path
    )
    report_df = REPORTS["outpatient_other"](spark, str(tmp_path))
    assert report_df.columns[-1] == "Co-pay pct."
    assert {(row.qty, row[-1]) for row in report_df.collect()} == {
        (" 1d", 12.5),
        (" 1d", None),
    }


def test_rows_with_unparseable_values_are_quarantined_unchanged(spark, tmp_path):
    # The corrupt values are synthetic.
    orders = [{"event_date": "soon", "qty": "nan", "amount": " 5 "}, {"qty": " 1 "}]
    data_dir = write_warehouse(tmp_path / "data", supply_auths=orders)
    REPORTS["unreadable_cell_audit"](
        spark, data_dir, quarantine_dir=f"{tmp_path}/aside"
    )
    quarantined_df = Table(spark, f"{tmp_path}/aside/supply_auths").read()
    assert values(quarantined_df, "column_name", "event_date", "qty", "amount") == [
        (column, "soon", "nan", " 5 ") for column in ("event_date", "qty")
    ]


def test_rezoning_detection_ignores_isolated_zone_mismatches(spark, tmp_path):
    auth_rows = [
        ("moved", "South", "202506"),
        ("moved", "North", "202607"),
        ("moved", "South", "202608"),
        ("moved", "South", "202610"),
        ("stayed", "North", "202610"),
        ("stayed", "North", "202610"),
        ("stayed", "South", "202610"),
        *[("quiet", "North", "202609")] * 200,
        ("quiet", "South", "202610"),
    ]
    data_dir = write_warehouse(
        tmp_path,
        outpatient_auths=[
            dict(zip(["subzone", "zone", "period"], row), qty=2) for row in auth_rows
        ],
        subzone_plans=[
            {
                "sheet": "outpatient",
                "zone": "North",
                "subzone": subzone,
                "period": "202610",
            }
            for subzone in ("moved", "moved", "stayed", "quiet")
        ],
    )
    rezoned_df = REPORTS["rezoned_subzones"](spark, data_dir)
    assert values(rezoned_df) == [("moved", "North", "South", "202608", 4, 2)]


def test_invalid_period_is_flagged_as_malformed(spark, tmp_path):
    expected = dict.fromkeys(["", " 202610", "n/a", "202613"], "malformed") | {
        "202612": "future"
    }
    data_dir = write_warehouse(
        tmp_path, outpatient_auths=[{"period": text} for text in expected]
    )
    assert (
        dict(values(REPORTS["filter_periods"](spark, data_dir), "period", "status"))
        == expected
    )
