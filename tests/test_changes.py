"""Test change detection between tables, and the loads and merges that rely on it."""

import logging
import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from closecast.cli import main
from closecast.operators.changes import diff_keys, diff_rows
from closecast.sinks.folder import JournaledFolder
from closecast.sinks.stage import ExcessiveRowLossError, UnstableInputError
from closecast.sinks.store import Store
from tests.support import create_df, values, write_warehouse

CELL_SCHEMA = "id long, zone string, subzone string"
FACT_SCHEMA = "event_date date, period string, qty long, loaded_at timestamp_ntz"
CUTOFF = date(2026, 3, 2)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def list_data_files(store):
    return set(Path(store.root).rglob("part-*"))


def facts(spark, *rows):
    """Build a fact DataFrame from (day in March or None, quantity, load hour) tuples."""
    records = [
        (day and date(2026, 3, day), "202603", qty, datetime(2026, 4, 1, hour))
        for day, qty, hour in rows
    ]
    return create_df(spark, FACT_SCHEMA, records)


def test_diff_rows_and_diff_keys_match_python_reference(spark):
    rng, texts = random.Random(3), [None, "", "N"]
    before, after = (
        [
            (rng.choice([None, *range(150)]), *rng.choices(texts, k=2))
            for _ in range(200)
        ]
        for _ in range(2)
    )
    after = [row for row in after if (row[0] or 0) < 100] + [
        r for r in before if (r[0] or 0) > 99
    ]
    dfs = [create_df(spark, CELL_SCHEMA, rows) for rows in (before, after)]
    count_deltas = Counter(after)
    count_deltas.subtract(before)
    actual = {row[:3]: row[3] for row in values(diff_rows(*dfs))}
    assert actual == {row: change for row, change in count_deltas.items() if change}

    def classify_change(key):
        old, new = (
            Counter(row for row in rows if row[0] == key) for rows in (before, after)
        )
        if old and new:
            return "unchanged" if old == new else "updated"
        return "inserted" if new else "deleted"

    expected = {row[0]: classify_change(row[0]) for row in before + after}
    assert dict(values(diff_keys(*dfs, ["id"]))) == expected
    assert len(set(expected.values())) == 4


def test_diff_rows_handles_empty_inputs_and_arbitrary_extra_columns(spark):
    df = create_df(spark, CELL_SCHEMA, [(1, "N", None)] * 2)
    assert diff_rows(df, df.withColumn("a.note", F.lit(None).cast("string"))).isEmpty()
    assert diff_rows(df.limit(0), df.limit(0)).isEmpty()
    with_map_df = df.withColumn("change", F.create_map(F.lit("k"), F.lit(1)))
    assert diff_rows(with_map_df, df.limit(0), "gain").collect() == [
        (1, "N", None, {"k": 1}, -2)
    ]


def test_drift_reads_only_stale_partitions_and_full_sync_resolves_it(spark, store):
    stage = store.dated_stage("auths")
    stage.sync(facts(spark, (1, 1, 0), (2, 2, 0), (3, 4, 0), (4, 8, 0)))
    source_df = facts(spark, (1, 1, 0), (2, 2, 0), (2, 2, 0), (3, 5, 0), (None, 16, 0))
    files_before = list_data_files(store)
    assert values(
        stage.drift(source_df).withColumn("event_date", F.day("event_date"))
    ) == [
        (1, 1, 1, False),
        (2, 1, 2, True),
        (3, 1, 1, True),
        (4, 1, 0, True),
        (None, 0, 1, True),
    ]
    drifted_df = stage.drifted_rows(source_df)
    assert values(drifted_df, "qty", "change") == [
        (2, 1),
        (4, -1),
        (5, 1),
        (8, -1),
        (16, 1),
    ]
    assert len(drifted_df.inputFiles()) == 3 and list_data_files(store) == files_before
    stage.sync(source_df)
    assert (
        stage.drift(source_df).filter("stale").isEmpty()
        and stage.drifted_rows(source_df).isEmpty()
    )


def test_truncated_extract_is_rejected_before_writing(spark, store):
    stage = Store(spark, store.root, max_loss=0.25).dated_stage("auths")
    recent_rows = [(2, 1, 0), (3, 1, 0), (3, 2, 0), (4, 1, 0)]
    stage.sync(facts(spark, *[(1, 1, 0)] * 20, *recent_rows, *[(None, 1, 0)] * 9))
    files_before = list_data_files(store)
    # Neither rows before the cutoff nor rows added on another date mask the row loss.
    with pytest.raises(ExcessiveRowLossError, match=r"2 of 4 .* 2026-03-03 \(2\)"):
        stage.restate(facts(spark, recent_rows[0], *[recent_rows[3]] * 9), CUTOFF)
    pytest.raises(ExcessiveRowLossError, stage.sync, facts(spark).drop("qty"))
    pytest.raises(
        ExcessiveRowLossError,
        stage.backfill,
        facts(spark, *recent_rows),
        "202603",
        "202603",
    )
    assert list_data_files(store) == files_before and stage.read().count() == 33
    assert stage.restate(facts(spark, *recent_rows[1:]), CUTOFF).staged == 23


def test_compacting_fragmented_partitions_preserves_rows_and_sums(spark, store):
    sums = store.sums("auths", [], ["qty"])
    rows = [(2, 1, 0), (3, 2, 0), (4, 4, 0)]
    stage, april_start = sums.stage, date(2026, 4, 1)
    stage.sync(facts(spark, *rows))
    for late_rows in ([(2, 8, 1), (3, 16, 1)], [(2, 32, 2)]):
        rows += late_rows
        stage.restate(facts(spark, *rows), CUTOFF, append_late=True)
    sums.refresh(april_start)
    assert (stage.gather(min_folders=3), stage.gather(min_folders=3)) == (
        ["2026-03-02"],
        [],
    )
    assert [len(day_folders) for _, day_folders in sorted(stage.slices().items())] == [
        1,
        2,
        1,
    ]
    assert (
        values(stage.read()) == values(facts(spark, *rows))
        and sums.refresh(april_start) == []
    )
    assert (
        stage.restate(facts(spark, *rows, (2, 64, 3)), CUTOFF, append_late=True).written
        == 1
    )

    # Simulate a lost data file.
    next(
        Path(stage.folder.path, stage.slices()["2026-03-03"][1]).glob("part-*")
    ).unlink()
    folders_before = stage.slices()
    pytest.raises(UnstableInputError, stage.gather)
    assert stage.slices() == folders_before


def test_cli_drift_detection_row_loss_check_and_compaction(
    spark, store, tmp_path, capsys
):
    def prepare_source_args(name, *days):
        rows = [{"event_date": day, "auth_id": 1} for day in days]
        data_dir = write_warehouse(tmp_path / name, outpatient_auths=rows)
        return ["--data", data_dir, "--store", store.root]

    initial_args = prepare_source_args("first", "2026-06-02")
    updated_args = prepare_source_args("later", "2026-06-02", "2025-07-01")
    sync_args = ["sync", "outpatient", "--run-date", "2026-06-17", "--max-loss", "0.1"]
    assert (
        main([*sync_args, *initial_args, "--complete"])
        == main(["drift", *initial_args])
        == 0
    )
    assert (
        main([*sync_args, *prepare_source_args("outage")]),
        main([*sync_args, *updated_args]),
    ) == (1, 0)
    assert main(["drift", *updated_args]) == 1
    assert capsys.readouterr().out.split()[1:] == ["outpatient,2025-07-01,0,1"]
    main(["drifted-rows", "outpatient", *updated_args, "--out", f"{tmp_path}/rows"])
    missing_df = spark.read.parquet(f"{tmp_path}/rows")
    assert values(missing_df, "event_date", "change") == [(date(2025, 7, 1), 1)]
    assert main(["gather", "--store", store.root]) == 0


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("replace", {1: "deleted", 2: "unchanged", 3: "inserted", None: "updated"}),
        ("add", {2: "unchanged", 3: "inserted", None: "ignored"}),
        ("update", {2: "unchanged", 3: "ignored", None: "updated"}),
        ("upsert", {2: "unchanged", 3: "inserted", None: "updated"}),
    ],
)
def test_preview_matches_merge_result(spark, store, policy, expected):
    table = store.serving("report")
    table.publish(
        create_df(spark, "id long, qty long", [(1, 1), (2, None), (None, 4)]),
        keys=["id"],
    )
    before_df = table.read()
    batch_df = create_df(spark, "id int, qty int", [(2, None), (3, 8), (None, 5)])
    assert dict(values(table.preview(batch_df, policy, ["id"]))) == expected
    table.publish(batch_df, policy, ["id"])
    applied_changes = dict(
        values(
            diff_keys(before_df, table.read(), ["id"]).filter("change != 'unchanged'")
        )
    )
    assert applied_changes == {
        key: change
        for key, change in expected.items()
        if change not in ("unchanged", "ignored")
    }


def test_full_batch_upsert_rewrites_only_changed_partition(spark, store, caplog):
    caplog.set_level(logging.INFO, "closecast")
    table = store.serving("report")
    batch_df = spark.range(200).selectExpr("id", "int(id = 7) AS qty")
    table.publish(batch_df.withColumn("qty", F.lit(0)), keys=["id"])
    for new_file_count in (1, 0):
        files_before = list_data_files(store)
        table.publish(batch_df, "upsert", ["id"])
        assert len(list_data_files(store) - files_before) == new_file_count and values(
            table.read()
        ) == values(batch_df)
    assert "0 inserted, 1 updated, 199 unchanged, 0 ignored" in caplog.text
    table.publish(
        batch_df.withColumn("note", F.lit(None).cast("string")), "upsert", ["id"]
    )
    assert table.read().columns == ["id", "qty", "note"]


def test_listing_replaced_versions_skips_expired_journal_entries(spark, store):
    table = store.stage("numbers")
    for row_count in range(1, 9):
        table.replace(spark.range(row_count))
        if row_count <= 6:
            store.expire(timedelta(0))
    with patch.object(
        JournaledFolder, "entry", autospec=True, side_effect=JournaledFolder.entry
    ) as entry_spy:
        replaced_versions = table.folder.replaced()
    assert [
        spark.read.parquet(version.path).count() for version in replaced_versions
    ] == [6, 7]
    assert {call.args[1] for call in entry_spy.call_args_list} == {7, 8}
