"""Tests for rezoning, backup, restore and catch-up of a store that is loaded daily."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from closecast.cli import main
from closecast.jobs import inpatient, monthly, outpatient, pharmacy
from closecast.jobs.daily import run_pipelines
from closecast.jobs.line import RunContext
from closecast.jobs.recovery import catch_up, missed_days
from closecast.jobs.rezoning import rezone_store
from closecast.sinks.backup import IncompleteBackupError
from closecast.sinks.snapshots import Snapshots
from closecast.sinks.store import DESTINATIONS, EXPORT, SERVING, ReportSpec, Store
from closecast.sources.warehouse import Warehouse
from tests.support import create_df, values, write_warehouse

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 6, day) for day in (15, 16, 17))
ZONE_MAPPING_SCHEMA = "subzone string, zone string"
REPORT = ReportSpec("report", "id", DESTINATIONS, history_day="event_date")


@pytest.fixture
def run(spark, tmp_path):
    """Subzone A has 3 services in November and 5 in May; subzone B has 7 and no plan."""
    facts = [
        {
            "zone": "North",
            "subzone": subzone,
            "event_date": day,
            "period": period,
            "qty": qty,
        }
        for subzone, day, period, qty in [
            ("A", "2025-11-03", "202511", 3),
            ("A", "2026-05-28", "202605", 5),
            ("B", "2026-05-29", "202605", 7),
        ]
    ]
    string_facts = [row | {"qty": str(row["qty"])} for row in facts]
    lab, drugs = (
        {"category": name, "subcategory": name} for name in ("Lab", "pharmacy")
    )
    area = {"zone": "North", "subzone": "A"}
    data_dir = write_warehouse(
        tmp_path / "data",
        outpatient_auths=[row | {"src_category": "LAB"} for row in facts],
        pharmacy_auths=[row | drugs for row in string_facts],
        monthly_auths=[
            area | {"report": "prosthesis", "period": "202605", "origin": "inpatient"}
        ],
        inpatient_cases=[{"report": "stay", "period": 202605, "stay_days": 4}],
        code_maps=[
            {"sheet": "category", "code": "LAB", "mapped_to": "Lab", "fallback": "Lab"}
        ],
        plan_grids=[area | lab | {"sheet": "unit_price"}],
        subzone_plans=[
            area | series | {"sheet": sheet, "period": period, "figure": "1"}
            for sheet, series in [("outpatient", lab), ("pharmacy_qty", drugs)]
            for period in ("202511", "202605")
        ],
    )
    return RunContext.over(spark, data_dir, MONDAY, str(tmp_path / "store"))


def list_data_files(folder):
    return set(Path(folder).rglob("part-*"))


def test_daily_run_after_rezoning_reports_past_actuals_under_new_zone(
    run, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "closecast")
    run = replace(run, skip=[EXPORT, SERVING])
    pipelines = [outpatient.PROJECTION_LINE, pharmacy.LINE]
    assert not run_pipelines(replace(run, complete_sync=True), pipelines)
    (tmp_path / "zones.csv").write_text("subzone,zone\nA,South\n")
    cli_args = ["--data", run.warehouse.folder, "--store", run.store.root]
    caplog.clear()
    assert main(["rezone", str(tmp_path / "zones.csv"), *cli_args]) == 0
    assert (
        "Rezoned stage/pharmacy: 2 rows moved" in caplog.text
        and "North / B: 7" in caplog.text
    )

    # Subsequent extracts still contain the old zone.
    for name in ("outpatient_auths", "pharmacy_auths"):
        path = f"{run.warehouse.folder}/{name}.parquet"
        assert main(["ingest", name, path, "--format", "parquet", *cli_args[:2]]) == 0
    staged_files = list_data_files(f"{run.store.root}/stage")
    assert not run_pipelines(replace(run, as_of=TUESDAY), pipelines)
    assert list_data_files(f"{run.store.root}/stage") == staged_files
    for name in ("outpatient_variance", "pharmacy_volume"):
        assert values(
            run.store.snapshots(name).read(), "load_date", "zone", "actual"
        ) == [
            (MONDAY, "North", 3),
            (MONDAY, "North", 5),
            (TUESDAY, "South", 3),
            (TUESDAY, "South", 5),
        ]


def test_interrupted_rezoning_resumes_and_mappings_accumulate(spark, run, tmp_path):
    for pipeline in (outpatient.PROJECTION_LINE, monthly.PROSTHESIS_PIPELINE):
        pipeline.stage(replace(run, complete_sync=True))
    mapping_df = create_df(spark, ZONE_MAPPING_SCHEMA, [("A", "South")])
    with patch.object(Warehouse, "store_table", side_effect=TimeoutError):
        pytest.raises(TimeoutError, rezone_store, run, mapping_df)
    moved_counts = {
        "stage/outpatient": 0,
        "stage/prosthesis": 0,
        "subzone_plans": 4,
        "plan_grids": 1,
    }
    assert rezone_store(run, mapping_df) == moved_counts

    moved_counts = rezone_store(
        run, create_df(spark, ZONE_MAPPING_SCHEMA, [("B", "East")])
    )
    assert {name: count for name, count in moved_counts.items() if count} == {
        "stage/outpatient": 1
    }
    outpatient.backfill(run, "202511", "202605")
    monthly.PROSTHESIS_PIPELINE.stage(run)
    expected = [("A", "North", "South")] * 2 + [("B", "North", "East")]
    columns = "subzone", "original_zone", "zone"
    assert values(run.store.stage("outpatient").read(), *columns) == expected
    assert values(run.store.stage("prosthesis").read(), *columns) == expected[:1]

    restored_run = replace(
        run, store=Store(spark, f"{tmp_path}/new"), complete_sync=True
    )
    restored_run.store.restore(run.store.back_up(f"{tmp_path}/backup").root)
    outpatient.sync(restored_run)
    assert values(restored_run.store.stage("outpatient").read(), *columns) == expected


def test_code_map_changes_apply_to_preaggregated_months(spark, run):
    outpatient.sync(replace(run, complete_sync=True))
    outpatient.AUTHS.for_reports(run)
    files = list_data_files(f"{run.store.root}/sums")
    unmapped_df = run.warehouse.table("code_maps").replace("LAB", "OTHER")
    for code_maps_df, expected in [
        (unmapped_df, [0, 0]),
        (run.warehouse.table("code_maps"), [3, 5]),
    ]:
        edited_run = replace(
            run, warehouse=run.warehouse.replacing(code_maps=code_maps_df)
        )
        replace(outpatient.PROJECTION_LINE, check=None).publish(
            replace(edited_run, skip=DESTINATIONS)
        )
        published_df = run.store.snapshots("outpatient_variance").read()
        assert [actual for (actual,) in values(published_df, "actual")] == expected
    assert files and list_data_files(f"{run.store.root}/sums") == files


@pytest.fixture
def backup(spark, tmp_path):
    store = Store(spark, str(tmp_path / "lost"))
    for day, num_rows in [(MONDAY, 2), (TUESDAY, 0)]:
        store.publish(
            REPORT, spark.range(0, num_rows, 1, 2), day, skip=[EXPORT, SERVING]
        )
    return store.back_up(str(tmp_path / "backup")).root


def test_restore_recovers_all_days_without_overwriting_newer_runs(
    spark, backup, tmp_path
):
    store = Store(spark, str(tmp_path / "new"))
    assert store.restore(backup) == [MONDAY, TUESDAY]
    assert store.published_days(REPORT) == {MONDAY, TUESDAY}
    assert values(store.read("history", "report"), "event_date", "id") == [
        (MONDAY, 0),
        (MONDAY, 1),
    ]
    assert all(
        "/new/" in file for file in store.read("snapshot", "report").inputFiles()
    )

    store.publish(REPORT, spark.range(7, 8), MONDAY)
    assert store.restore(backup) == []
    assert values(store.read("snapshot", "report")) == [(MONDAY, 7)]


@pytest.mark.parametrize(
    ("pattern", "harm"),
    [
        ("contents/_journal/*.json", Path.unlink),
        ("history/report/_journal/*.json", Path.unlink),
        ("snapshot/report/data/*/*/part-*", Path.unlink),
        (
            "snapshot/report/data/*/*/part-*",
            lambda file: file.write_bytes(file.read_bytes()[:99]),
        ),
    ],
    ids=["never finished", "no journal", "a file is lost", "a file is cut short"],
)
def test_restoring_incomplete_backup_fails_without_writing(
    spark, backup, tmp_path, pattern, harm
):
    harm(next(Path(backup).glob(pattern)))
    with pytest.raises(IncompleteBackupError):
        Store(spark, str(tmp_path / "new")).restore(backup)
    assert main(["restore", backup, "--store", str(tmp_path / "new")]) == 1
    assert not (tmp_path / "new").exists()


def test_interrupted_backup_preserves_previous_backup(spark, backup, tmp_path):
    def copy_history_or_fail(source, target):
        if "/history/" not in source.folder.path:
            raise TimeoutError
        original_copy_to(source, target)

    source_store = Store(spark, str(tmp_path / "lost"))
    original_copy_to = Snapshots.copy_to
    source_store.publish(REPORT, spark.range(1), WEDNESDAY)
    with patch.object(Snapshots, "copy_to", copy_history_or_fail), pytest.raises(
        TimeoutError
    ):
        source_store.back_up(backup)
    assert Store(spark, str(tmp_path / "new")).restore(backup) == [MONDAY, TUESDAY]


def test_catch_up_runs_missed_days_once_despite_interruption(spark, run, tmp_path):
    def fail_on_wednesday(run):
        for index, result in enumerate(inpatient.PIPELINE.build(run)):
            if (run.as_of, index) == (WEDNESDAY, 2):
                raise TimeoutError
            yield result

    pipeline = inpatient.PIPELINE
    assert missed_days(pipeline, run.store, WEDNESDAY) == [WEDNESDAY]
    pipeline.run(run)
    backup = run.store.back_up(f"{tmp_path}/backup")
    store = Store(spark, f"{tmp_path}/new")
    assert main(["restore", backup.root, "--store", store.root]) == 0

    run = replace(run, store=store, as_of=WEDNESDAY)
    pytest.raises(
        TimeoutError, catch_up, replace(pipeline, build=fail_on_wednesday), run
    )
    assert catch_up(pipeline, run) == {"2026-06-17": 2}
    cli_args = [
        "--data",
        run.warehouse.folder,
        "--store",
        store.root,
        "--run-date",
        "2026-06-17",
    ]
    files = list_data_files(f"{store.root}/snapshot")
    assert main(["catch-up", "--line", "inpatient", *cli_args]) == 0
    assert list_data_files(f"{store.root}/snapshot") == files

    history = values(
        store.read("history", "inpatient_stays_history"), "load_date", "days"
    )
    assert history == [(MONDAY, 4), (TUESDAY, 4), (WEDNESDAY, 4)]
    for destination in (EXPORT, SERVING):
        published_df = store.read(destination, "inpatient_stays")
        assert (
            values(published_df, "days") == [(4,)]
            and "load_date" not in published_df.columns
        )
