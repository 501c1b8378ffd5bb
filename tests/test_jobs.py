"""End-to-end tests for the daily jobs on the messy dataset."""

import logging
from dataclasses import replace
from datetime import date

import pytest

from closecast.domain import RUN_DATE
from closecast.functions.cells_sql import parse_iso_date
from closecast.jobs import (
    daily,
    freshness,
    inpatient,
    monthly,
    outpatient,
    pharmacy,
    supply,
)
from closecast.jobs.freshness_sql import WAREHOUSE_FRESHNESS_SQL
from closecast.jobs.line import RunContext
from closecast.jobs.outpatient_sql import OUTPATIENT_PERIOD_BACKFILL_SQL
from closecast.jobs.supply_sql import SUPPLY_JOB_SQL
from closecast.plans import inpatient_sql, monthly_sql, pharmacy_sql
from closecast.sinks.stage import NotStagedError
from closecast.sinks.store import EXPORT, SERVING
from closecast.sources.warehouse_sql import with_table_filter
from tests.support import (
    assert_matches_sql,
    run_sql,
    get_report_sql,
    values,
    write_warehouse,
)

REPORTS = [report.name for line in daily.LINES.values() for report in line.reports]
KNOWN_FEED_FILTER = "feed IN ('pharmacy', 'vaccines')"
ACCUMULATED_SQL = {
    "pharmacy_amount_tracker": pharmacy_sql.PHARMACY_SPEND_OUTLOOK_SQL,
    "inpatient_stays_history": inpatient_sql.INPATIENT_STAYS_SQL,
    "inpatient_surgeries_history": inpatient_sql.INPATIENT_SURGERIES_SQL,
}


@pytest.fixture(scope="module")
def finished(spark, messy_dir):
    context = replace(RunContext.over(spark, messy_dir, RUN_DATE), complete_sync=True)
    assert daily.run_pipelines(context) == {}
    return context


@pytest.mark.parametrize("name", REPORTS)
def test_published_report_matches_reference_sql(finished, messy_dir, name):
    snapshot_df = finished.store.snapshots(name).on(RUN_DATE).drop("load_date")
    query = with_table_filter(
        ACCUMULATED_SQL.get(name) or get_report_sql(name),
        "pharmacy_auths",
        KNOWN_FEED_FILTER,
    )
    assert_matches_sql(snapshot_df, query, messy_dir)


@pytest.mark.parametrize(
    ("line", "table", "staged", "name"),
    [
        (outpatient.LINE, "outpatient_auths", "true", "outpatient_variance"),
        (pharmacy.LINE, "pharmacy_auths", KNOWN_FEED_FILTER, "pharmacy_volume"),
    ],
    ids=["outpatient", "pharmacy"],
)
def test_incremental_run_restates_then_publishes(
    spark, messy_dir, line, table, staged, name
):
    context = RunContext.over(spark, messy_dir, RUN_DATE)
    earlier_warehouse = context.warehouse.known_before(date(2026, 10, 1))
    line.stage(replace(context, warehouse=earlier_warehouse, complete_sync=True))
    line.run(replace(context, skip=[EXPORT, SERVING]))
    retained_filter = (
        f"{parse_iso_date()} < DATE '2026-04-21' AND loaded_at < DATE '2026-10-01'"
    )
    expected_filter = (
        f"{staged} AND ({retained_filter} OR {parse_iso_date()} >= DATE '2026-04-21')"
    )
    snapshot_df = context.store.snapshots(name).on(RUN_DATE).drop("load_date")
    assert_matches_sql(
        snapshot_df,
        with_table_filter(get_report_sql(name), table, expected_filter),
        messy_dir,
    )


def test_unknown_pharmacy_feeds_log_warning_with_row_count(spark, tmp_path, caplog):
    feeds = [{"feed": feed} for feed in ("vaccines", "Pharmacy", "mail order", None)]
    context = RunContext.over(
        spark, write_warehouse(tmp_path, pharmacy_auths=feeds), RUN_DATE
    )
    pharmacy.LINE.stage(replace(context, complete_sync=True))
    assert context.store.stage(pharmacy.AUTHS_STAGE).read().count() == 1
    assert "3 pharmacy rows are not staged" in caplog.text


@pytest.mark.parametrize("line", daily.LINES.values(), ids=daily.LINES)
def test_control_totals_match_across_destinations(finished, line):
    totals = line.control_totals(finished.store).collect()
    snapshot_totals = {
        row.report: row for row in totals if row.destination == "snapshot"
    }
    assert len(totals) == sum(len(report.destinations) for report in line.reports)
    for row in totals:
        assert row.row_count == snapshot_totals[row.report].row_count > 0
        assert row.control_total == pytest.approx(
            snapshot_totals[row.report].control_total
        )


def test_supply_projected_amount_is_excluded_from_export_and_serving(finished):
    for destination in (EXPORT, SERVING):
        assert (
            "projected_amount"
            not in finished.store.read(destination, "supply_daily").columns
        )


def test_rerun_is_idempotent_and_logs_findings_and_row_counts(finished, caplog):
    caplog.set_level(logging.INFO, "closecast")
    counts_before = values(
        daily.snapshot_counts(finished.store, RUN_DATE, [pharmacy.LINE])
    )
    row_counts = pharmacy.LINE.publish(finished)
    assert row_counts == {
        report: row_count for _, report, _, row_count in counts_before
    }
    assert (
        values(daily.snapshot_counts(finished.store, RUN_DATE, [pharmacy.LINE]))
        == counts_before
    )
    assert finished.store.history("pharmacy_amount_tracker").read().count() == 1
    assert "pharmacy_qty_targets has" in caplog.text and " more" in caplog.text
    assert "pharmacy_daily 31 rows" in caplog.text


@pytest.mark.parametrize("line", daily.LINES.values(), ids=daily.LINES)
def test_publish_before_staging_raises_and_logs_cause(spark, messy_dir, line, caplog):
    with pytest.raises(NotStagedError):
        line.publish(RunContext.over(spark, messy_dir, RUN_DATE))
    assert (
        f"Publishing {line.name} for 2026-10-21 failed: Nothing is staged"
        in caplog.text
    )


def test_pipeline_failure_is_isolated_and_resume_reruns_only_failed_pipeline(
    spark, empty_dir
):
    def fail_after_first_report(context):
        yield next(inpatient.PIPELINE.build(context))
        raise TimeoutError

    context = RunContext.over(spark, empty_dir, RUN_DATE)
    healthy_pipeline = monthly.PROSTHESIS_PIPELINE
    failing_pipeline = replace(inpatient.PIPELINE, build=fail_after_first_report)
    assert list(daily.run_pipelines(context, [failing_pipeline, healthy_pipeline])) == [
        "inpatient"
    ]
    assert context.store.names("snapshot") == ["inpatient_stays", "prosthesis_monthly"]

    assert (
        daily.run_pipelines(
            context, [inpatient.PIPELINE, healthy_pipeline], resume=True
        )
        == {}
    )
    assert len(context.store.names("snapshot")) == 5
    assert context.store.snapshots("prosthesis_monthly").folder.latest().number == 1


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (supply.supply_job, SUPPLY_JOB_SQL),
        (monthly.disability_job, monthly_sql.DISABILITY_MONTHLY_SQL),
        (monthly.prosthesis_job, monthly_sql.PROSTHESIS_MONTHLY_SQL),
        (outpatient.outpatient_period_backfill, OUTPATIENT_PERIOD_BACKFILL_SQL),
    ],
    ids=["supply", "disability", "prosthesis", "backfill"],
)
def test_job_rerun_is_idempotent(spark, messy_dir, finished, job, query):
    assert_matches_sql(
        job(spark, messy_dir, store_dir=finished.store.root), query, messy_dir
    )


def test_freshness_logs_process_and_dataset_messages(spark, messy_dir, caplog):
    caplog.set_level(logging.INFO, "closecast")
    freshness_df = freshness.warehouse_freshness(spark, messy_dir)
    assert_matches_sql(freshness_df, WAREHOUSE_FRESHNESS_SQL, messy_dir)
    messages_by_kind = dict(zip(["process", "dataset"], caplog.messages, strict=True))
    for kind, _, last_updated in run_sql(WAREHOUSE_FRESHNESS_SQL, messy_dir):
        assert (last_updated or "") in messages_by_kind[kind]


def test_freshness_logs_every_monitored_load(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "closecast")
    loads = [
        {"process_id": "6", "process_kind": "process", "process_name": "nightly"}
    ] * 60
    freshness.warehouse_freshness(
        spark, write_warehouse(tmp_path, process_control=loads)
    )
    assert caplog.text.count("nightly: unknown") == 60
