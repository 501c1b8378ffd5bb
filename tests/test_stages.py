"""Tests for month-partitioned stages and recovery from unstable input or corrupt files."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closecast.cli import main
from closecast.jobs import monthly, outpatient, stages, supply
from closecast.jobs.line import RunContext
from closecast.jobs.rezoning import rezone_store
from closecast.sinks.stage import LoadResult, IncrementalStage, UnstableInputError
from closecast.sinks.store import Store
from tests.support import create_df, values, write_warehouse

MONDAY = datetime(2026, 6, 15)
TUESDAY = datetime(2026, 6, 16)
ORDER_SCHEMA = "event_date string, period string, qty long, loaded_at timestamp_ntz"
ROWS = [
    ("2026-01-05", "202601", 1, MONDAY),
    ("2026-01-06", " 202601\t", 2, MONDAY),
    ("2026-02-02", "202602", 4, MONDAY),
    ("2026-02-02", "202602", 4, MONDAY),
    ("2026-03-02", "202603", 8, MONDAY),
    ("2026-04-01", "202604", 16, MONDAY),
    (None, None, 32, MONDAY),
    (None, "soon", 64, MONDAY),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stage(spark, store):
    store.monthly_stage("orders").sync(create_df(spark, ORDER_SCHEMA, ROWS))
    return store.monthly_stage("orders")


def list_data_files(store):
    return set(Path(store.root).rglob("part-*"))


def get_stage_file(stage, partition):
    [file] = Path(stage.folder.path, stage.slices()[partition][0]).glob("part-*")
    return file


def test_sync_writes_only_changed_partitions(spark, store, stage):
    files = list_data_files(store)
    assert stage.sync(create_df(spark, ORDER_SCHEMA, ROWS[::-1])) == LoadResult(
        8, 8, 0, 0
    )
    assert list_data_files(store) == files

    # Add a row to January, drop a duplicate from February, and delete March.
    df = create_df(
        spark,
        ORDER_SCHEMA,
        [*ROWS[:3], *ROWS[5:], ("2026-01-07", "202601", 128, TUESDAY)],
    )
    assert stage.sync(df) == LoadResult(8, staged=7, changed_slices=3, written=4)
    assert (
        values(stage.read()) == values(df) and len(list_data_files(store) - files) == 2
    )
    assert values(stage.last_changes()) == [
        ("202601", 2, 3, True, 3),
        ("202602", 2, 1, True, 1),
        ("202603", 1, 0, True, 0),
        ("202604", 1, 1, False, 0),
        ("other", 2, 2, False, 0),
    ]
    assert stage.sync(df.limit(0)) == LoadResult(7, 0, 4, 0) and stage.read().isEmpty()


def test_sync_appends_to_insert_only_partitions_and_rewrites_corrected_ones(
    spark, stage
):
    late_rows = [
        ("2026-01-07", "202601", 128, TUESDAY),
        ("2026-02-03", "202602", 256, TUESDAY),
    ]
    df = create_df(spark, ORDER_SCHEMA, [*ROWS[:3], *ROWS[4:], *late_rows])
    assert stage.sync(df, append_late=True).written == 1 + 2
    assert [len(stage.slices()[month]) for month in ("202601", "202602")] == [2, 1]
    assert values(stage.read()) == values(df)
    assert stage.sync(df, append_late=True).written == 0
    assert stage.audit().filter("damaged").isEmpty()


def test_sync_migrates_unpartitioned_stage_and_accepts_new_complex_columns(
    spark, store
):
    df = create_df(spark, ORDER_SCHEMA, ROWS)
    stage = store.monthly_stage("orders")
    store.stage("orders").replace(df)
    assert stage.sync(df).written == 8

    def with_tags(*tags):
        return df.withColumn(
            "a.tag", F.create_map(F.lit("k"), F.array(*map(F.lit, tags)))
        )

    assert [stage.sync(with_tags(1, None)).written for _ in range(2)] == [8, 0]
    assert stage.sync(with_tags(None, 1)).written == 8
    assert stage.read().first()["a.tag"] == {"k": [None, 1]}


def test_load_is_not_committed_if_input_changes_midway(spark, stage):
    old_df, new_df = (
        create_df(spark, ORDER_SCHEMA, [(None, "202605", qty, MONDAY)])
        for qty in (1, 2)
    )
    rows_before = values(stage.read())
    summarize = IncrementalStage._summed_up
    with patch.object(
        IncrementalStage,
        "_summed_up",
        lambda self, _, late: summarize(self, old_df, late),
    ):
        with pytest.raises(UnstableInputError):
            stage.sync(new_df)
    assert values(stage.read()) == rows_before
    assert stage.sync(new_df).staged == 1


def test_audit_detects_corrupt_partitions_and_repair_rewrites_only_those(
    spark, store, stage
):
    # Simulate corruption with missing, truncated, modified and duplicated files.
    shutil.rmtree(get_stage_file(stage, "202601").parent)
    truncated = get_stage_file(stage, "202602")
    modified = get_stage_file(stage, "202603")
    truncated.write_bytes(truncated.read_bytes()[:100])
    pq.write_table(
        pq.ParquetFile(modified).read().set_column(2, "qty", pa.array([9])), modified
    )
    modified.with_name(f".{modified.name}.crc").unlink()
    shutil.copy(
        get_stage_file(stage, "other"),
        get_stage_file(stage, "other").with_name("part-copy.parquet"),
    )
    assert values(stage.audit()) == [
        ("202601", 2, 0, True),
        ("202602", 2, 0, True),
        ("202603", 1, 1, True),
        ("202604", 1, 1, False),
        ("other", 2, 4, True),
    ]

    df = create_df(spark, ORDER_SCHEMA, ROWS)
    intact_file = get_stage_file(stage, "202604")
    assert stage.repair(df) == ["202601", "202602", "202603", "other"]
    assert (
        values(stage.read()) == values(df)
        and get_stage_file(stage, "202604") == intact_file
    )
    files = list_data_files(store)
    assert stage.repair(df) == [] and list_data_files(store) == files


def test_aggregates_from_corrupt_partition_are_recomputed_after_repair(spark, store):
    df = create_df(spark, ORDER_SCHEMA, ROWS)
    cutoff = date(2026, 4, 1)
    aggregates = store.sums("orders", [], ["qty"])
    aggregates.stage.sync(df)
    get_stage_file(aggregates.stage, "2026-01-06").unlink()
    aggregates.refresh(cutoff)
    assert aggregates.facts(cutoff).agg(F.sum("qty")).first()[0] == 131 - 2

    assert aggregates.stage.repair(df) == ["2026-01-06"]
    aggregates.stage.sync(df)
    assert aggregates.refresh(cutoff) == ["202601"]
    assert aggregates.facts(cutoff).agg(F.sum("qty")).first()[0] == 131


def test_cli_audits_and_repairs_rezoned_store(spark, tmp_path, capsys):
    order = {"zone": "North", "subzone": "A", "period": "202605"}
    data_dir = write_warehouse(
        tmp_path / "data",
        outpatient_auths=[order | {"event_date": "2026-05-04", "qty": 3}],
        monthly_auths=[order | {"report": "prosthesis", "qty": "5"}],
        supply_auths=[{"period": "202605", "amount": "7"}],
    )
    ctx = RunContext.over(spark, data_dir, date(2026, 6, 17), str(tmp_path / "store"))
    audit_args = ["audit", "--store", ctx.store.root]
    assert main(audit_args) == 1
    fact_tables = [
        outpatient.AUTHS,
        monthly.PROSTHESIS_ORDERS,
        supply.ORDERS,
        supply.CREDITS,
    ]
    rezone_store(
        ctx,
        create_df(spark, "subzone string, zone string", [("A", "South")]),
        tables=[],
    )
    for fact_table in fact_tables:
        fact_table.sync(replace(ctx, complete_sync=True))
    assert (main(audit_args), capsys.readouterr().out) == (0, "")

    for fact_table, partition in zip(fact_tables, ["2026-05-04", "202605", "202605"]):
        get_stage_file(fact_table.stage(ctx.store), partition).unlink()
    assert main(audit_args) == 1
    assert capsys.readouterr().out.split() == [
        "stage,slice,recorded_rows,readable_rows",
        "outpatient,2026-05-04,1,0",
        "prosthesis,202605,1,0",
        "supply,202605,1,0",
    ]
    assert stages.repair(ctx, ["supply"]) == {"supply": ["202605"]}
    assert (
        main(["repair", "--data", data_dir, "--store", ctx.store.root])
        == main(audit_args)
        == 0
    )
    assert values(ctx.store.stage("outpatient").read(), "zone", "qty") == [("South", 3)]
    assert values(ctx.store.stage("prosthesis").read(), "zone", "qty") == [("South", 5)]
