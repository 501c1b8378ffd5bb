import csv
from contextlib import suppress
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closecast.functions.periods import restatement_cutoff
from closecast.runtime import settings
from closecast.sinks.export import format_money
from closecast.sinks.folder import (
    ConcurrentWriteError,
    JournaledFolder,
    NotWrittenError,
)
from closecast.sinks.serving import merge
from closecast.sinks.snapshots import MissingColumnsError
from closecast.sinks.stage import NotStagedError, LoadResult
from closecast.sinks.store import EXPORT, ReportSpec, Store
from closecast.sinks.table import Table, by_period
from tests.support import create_df, values

MONDAY = date(2026, 6, 15)
TUESDAY = date(2026, 6, 16)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def create_failing_df(spark):
    return spark.range(0, 40, numPartitions=4).selectExpr(
        "if(id < 35, id, raise_error('disk full')) AS id"
    )


def auths(spark, *event_dates):
    rows = [(day, day and day[:7].replace("-", "")) for day in event_dates]
    return create_df(spark, "event_date string, period string", rows)


def get_staged_dates(stage):
    return [day and day.isoformat() for (day,) in values(stage.read(), "event_date")]


def test_unwritten_stage_and_export_raise_clear_errors(spark, store):
    with pytest.raises(NotStagedError, match="complete sync"):
        store.dated_stage("auths").restate(auths(spark), MONDAY)
    with pytest.raises(NotWrittenError):
        store.export("report").read()


@pytest.mark.parametrize("kind", ["stage", "export"])
def test_failed_write_preserves_existing_rows(spark, store, kind):
    sink = getattr(store, kind)("numbers")
    sink.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        sink.replace(create_failing_df(spark))
    assert values(sink.read()) == [(0,), (1,), (2,)]


def test_finds_latest_entry_for_any_journal_length(spark, tmp_path):
    folder = JournaledFolder(spark, str(tmp_path))
    for run_number in range(1, 19):
        assert folder.commit(folder.latest(), {"run": run_number}) == folder.latest()
    assert folder.latest().number == 18


def test_rejects_concurrent_commit_from_stale_version(spark, tmp_path):
    folder = JournaledFolder(spark, str(tmp_path))
    base_entry = folder.latest()
    folder.commit(base_entry, {"writer": 1})
    with pytest.raises(ConcurrentWriteError):
        folder.commit(base_entry, {"writer": 2})
    assert folder.latest().state == {"writer": 1}


def test_complete_sync_overwrites_stage_and_keeps_undated_rows(spark, store):
    stage = store.dated_stage("auths")
    stage.sync(auths(spark, "2020-01-01"))
    assert (
        stage.sync(auths(spark, "2026-01-05", "2026-01-05", "2026-02-30", "", None))
        == 5
    )
    assert get_staged_dates(stage) == ["2026-01-05", "2026-01-05", None, None, None]
    assert ("",) in values(stage.read(), "period")


def test_restatement_preserves_rows_and_files_before_cutoff(spark, store):
    stage = store.dated_stage("auths")
    cutoff = restatement_cutoff(date(2026, 6, 17))
    stage.sync(
        auths(spark, "2025-11-30", "2025-12-16", "2025-12-17", "2026-03-01", None)
    )
    older_files = set(stage.read(["2025-11-30", "2025-12-16"]).inputFiles())

    batch_df = auths(spark, "2026-01-05")
    assert stage.restate(batch_df, cutoff) == LoadResult(
        3, staged=3, changed_slices=4, written=1
    )
    assert stage.restate(batch_df, cutoff) == LoadResult(
        1, staged=3, changed_slices=0, written=0
    )
    assert get_staged_dates(stage) == ["2025-11-30", "2025-12-16", "2026-01-05"]
    assert len(older_files) == 2 and older_files < set(stage.read().inputFiles())

    active_files = stage.read().inputFiles()
    superseded = store.superseded()
    assert len(superseded) == 3
    assert not [
        file for file in active_files for folder in superseded if f"{folder}/" in file
    ]


def test_restatement_appends_batch_rows_dated_before_cutoff(spark, store):
    stage = store.dated_stage("auths")
    stage.sync(auths(spark, "2025-12-16", "2025-12-17", None))
    stage.restate(auths(spark, "2025-12-16", "2026-01-05"), date(2025, 12, 17))
    assert get_staged_dates(stage) == ["2025-12-16", "2025-12-16", "2026-01-05"]


def test_interrupted_backfill_resumes_without_reloading_months(spark, store):
    def raise_timeout(_):
        raise TimeoutError

    stage = store.dated_stage("auths")
    stage.sync(auths(spark, "2025-12-31", "2026-01-09", "2026-03-09", None))
    with pytest.raises(TimeoutError):
        stage.backfill(
            auths(spark, "2026-01-05"), "202601", "202603", 1, on_stored=raise_timeout
        )

    updated_df = auths(spark, "2026-01-06", "2026-02-05", "2026-02-05", "2026-04-01")
    counts = stage.backfill(updated_df, "202601", "202603")
    assert counts == {"202601": 1, "202602": 2, "202603": 0}
    assert get_staged_dates(stage) == [
        "2025-12-31",
        "2026-01-05",
        "2026-02-05",
        "2026-02-05",
        None,
    ]

    stage.backfill(updated_df, "202601", "202603")
    assert get_staged_dates(stage) == [
        "2025-12-31",
        "2026-01-06",
        "2026-02-05",
        "2026-02-05",
        None,
    ]


@pytest.mark.parametrize("stops", [False, True])
def test_backfill_does_not_change_complete_sync_status(spark, store, stops):
    def run_backfill():
        with suppress(ZeroDivisionError):
            stage.backfill(
                source_df, "202601", "202602", 1, on_stored=lambda _: 1 / (not stops)
            )

    stage = store.dated_stage("auths")
    source_df = auths(spark, "2026-01-05")
    run_backfill()
    with pytest.raises(NotStagedError, match="complete sync"):
        stage.restate(auths(spark), MONDAY)
    stage.sync(source_df)
    run_backfill()
    for _ in range(2):
        assert stage.restate(auths(spark), MONDAY).staged == 1


def test_rerun_overwrites_same_day_snapshot_even_with_empty_input(spark, store):
    snapshots = store.snapshots("report")
    for day, row_count in [(MONDAY, 2), (TUESDAY, 2), (TUESDAY, 1)]:
        assert snapshots.save(spark.range(row_count), day) == row_count
    assert values(snapshots.read()) == [(MONDAY, 0), (MONDAY, 1), (TUESDAY, 0)]
    assert snapshots.save(spark.range(0), MONDAY) == 0
    assert values(snapshots.read()) == [(TUESDAY, 0)]
    assert snapshots.on(MONDAY).isEmpty()


def test_snapshots_allow_new_columns_but_reject_type_changes(spark, store):
    snapshots = store.snapshots("report")
    snapshots.save(create_df(spark, "qty bigint", [(1,)]), MONDAY)
    snapshots.save(create_df(spark, "amount double", [(2.5,)]), TUESDAY)
    with pytest.raises(TypeError, match="qty is bigint"):
        snapshots.save(create_df(spark, "qty string", [("1",)]), TUESDAY)
    assert values(snapshots.read()) == [(MONDAY, 1, None), (TUESDAY, None, 2.5)]


def test_history_accepts_new_columns_only_when_empty(spark, store):
    history = store.history("report")
    history.save(spark.range(0), MONDAY)
    history.save(spark.range(1).withColumn("qty", F.lit(5)), MONDAY)
    with pytest.raises(MissingColumnsError, match="extra"):
        history.save(spark.range(1).withColumn("extra", F.lit(5)), MONDAY)
    history.save(spark.range(1), TUESDAY)
    assert values(history.read()) == [(MONDAY, 0, 5), (TUESDAY, 0, None)]


@pytest.mark.parametrize("header", [True, False])
def test_export_writes_standard_csv_sorted_with_nulls_last(spark, store, header):
    rows = [(None, ""), (TUESDAY, ' a "b",\r\nc\\'), (MONDAY, None)]
    export = store.export("report")
    export.replace(create_df(spark, "day date, note string", rows), ["day"], header)
    csv_rows = []
    for path in export.files():
        with open(path, newline="") as file:
            csv_rows += csv.reader(file)
    expected = [["2026-06-15", ""], ["2026-06-16", ' a "b",\r\nc\\'], ["", ""]]
    assert csv_rows == [["day", "note"]] * header + expected
    assert values(export.read()) == rows[::-1]


def test_row_numbers_are_consecutive_across_export_files(spark, store, monkeypatch):
    monkeypatch.setattr("closecast.sinks.export.MAX_ROWS_PER_FILE", 7)
    export = store.export("report")
    export.replace(spark.range(200))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export.replace(spark.range(100, 0, -1), ["id"])
    assert len(export.files()) > 14
    assert values(export.read_cells()) == [
        (row_no, str(row_no)) for row_no in range(1, 101)
    ]


def test_money_is_formatted_with_two_decimals(spark):
    expected = {
        "-0.004": "0.00",
        "0.125": "0.12",
        "0.135": "0.14",
        "1e11": "100000000000.00",
    }
    df = create_df(
        spark, "amount decimal(18,6)", [(Decimal(text),) for text in expected]
    )
    assert values(df.select(format_money("amount"))) == [
        (text,) for text in expected.values()
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("replace", {"202602": 2, "202603": 2, None: 2}),
        ("add", {"202601": 1, "202602": 1, "202603": 2, None: 1}),
        ("update", {"202601": 1, "202602": 2, None: 2}),
        ("upsert", {"202601": 1, "202602": 2, "202603": 2, None: 2}),
    ],
)
def test_merge_is_idempotent(spark, tmp_path, policy, expected):
    table = Table(spark, str(tmp_path), by_period())
    schema = "period string, qty bigint"
    table.replace(create_df(spark, schema, [("202601", 1), ("202602", 1), (None, 1)]))
    batch_df = create_df(spark, schema, [("202602", 2), ("202603", 2), (None, 2)])
    for _ in range(2):
        merge(table, batch_df, policy, ["period"])
        assert values(table.read()) == list(expected.items())


@pytest.mark.parametrize(("policy", "keys"), [("overwrite", ["id"]), ("upsert", [])])
def test_merge_requires_valid_policy_and_keys(spark, store, policy, keys):
    with pytest.raises(ValueError):
        store.serving("report").publish(spark.range(1), policy, keys)


def test_publish_can_skip_export_and_normalizes_serving_types(spark, store):
    report = ReportSpec("report", control="qty")
    schema = "period int, qty bigint, closed boolean"
    store.publish(report, create_df(spark, schema, [(202606, 1, True)]), MONDAY)
    store.publish(
        report, create_df(spark, schema, [(202606, 2, True)]), TUESDAY, skip=[EXPORT]
    )
    serving_df = store.serving("report").read()
    assert serving_df.dtypes == [
        ("period", "string"),
        ("qty", "double"),
        ("closed", "boolean"),
    ]
    assert values(serving_df) == [("202606", 2, True)]
    assert values(store.export("report").read()) == [(202606, 1, True)]


def test_serving_failure_logs_warning_without_failing_publish(spark, store, caplog):
    Path(store.root).mkdir()
    Path(store.root, "serving").write_text("a file where the folder should be")
    assert (
        store.publish(ReportSpec("report", control="id"), spark.range(2), MONDAY) == 2
    )
    assert "keeps its old rows" in caplog.text
    assert store.snapshots("report").on(MONDAY).count() == 2


def test_backup_is_self_contained_and_copies_only_changed_partitions(
    spark, store, tmp_path
):
    snapshots = store.snapshots("report")
    wednesday = date(2026, 6, 17)
    for day in (MONDAY, TUESDAY, wednesday):
        snapshots.save(spark.range(1), day)
    backup = store.back_up(str(tmp_path / "backup")).snapshots("report")
    monday_files = backup.on(MONDAY).inputFiles()

    snapshots.save(spark.range(0), TUESDAY)
    snapshots.save(spark.range(7, 8), wednesday)
    store.back_up(str(tmp_path / "backup"))
    assert values(backup.read()) == [(MONDAY, 0), (wednesday, 7)]
    assert backup.on(MONDAY).inputFiles() == monday_files
    assert all("/backup/" in file for file in backup.read().inputFiles())


def test_repeated_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("closecast.sinks.table.MAX_FOLDERS", 2)
    table = Table(spark, str(tmp_path))
    for i in range(3):
        table.append(spark.range(i, i + 1))
    assert values(table.read()) == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1
