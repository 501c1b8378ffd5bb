"""Verify that every load mode bounds the rows sorted per task, even when duplicates cause skew."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from closecast.sinks.stage import DatedStage, MonthlyStage
from tests.support import values

SHARE, COPIES = 200, 1600
DAY, CUTOFF = date(2026, 3, 2), date(2026, 3, 1)


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    monkeypatch.setattr("closecast.sinks.stage.ROWS_PER_FILE", SHARE)


@pytest.fixture
def stage(spark, tmp_path):
    stage = DatedStage(spark, str(tmp_path / "auths"))
    stage.sync(copies(spark, 1))
    return stage


def copies(spark, num_rows=COPIES, day=DAY, loaded="2026-03-05"):
    exprs = f"DATE '{day}' AS event_date", f"TIMESTAMP_NTZ '{loaded}' AS loaded_at"
    return spark.range(0, num_rows, 1, 16).selectExpr(*exprs, "'202603' AS period")


def count_rows_per_task(stage):
    """Return the number of staged rows written by each task, in ascending order."""
    path = F.input_file_name()
    task_keys = [
        F.regexp_extract(path, pattern, 1)
        for pattern in (r"table_write=(\d+)", r"/part-(\d+)")
    ]
    return sorted(
        row["count"] for row in stage.read().groupBy(*task_keys).count().collect()
    )


def test_backfill_distributes_duplicates_evenly(spark, stage):
    assert stage.backfill(copies(spark), "202603", "202603") == {"202603": COPIES}
    assert count_rows_per_task(stage) == [SHARE] * 8


def test_complete_sync_distributes_duplicates_evenly(spark, stage):
    assert stage.sync(copies(spark)) == COPIES
    assert count_rows_per_task(stage) == [SHARE] * 8


def test_restatement_distributes_duplicates_evenly(spark, stage):
    assert stage.restate(copies(spark), CUTOFF).staged == COPIES
    assert count_rows_per_task(stage) == [SHARE] * 8


def test_repair_distributes_duplicates_evenly(spark, stage, tmp_path):
    [file] = tmp_path.rglob("part-*")
    file.unlink()
    assert stage.repair(copies(spark)) == [str(DAY)]
    assert count_rows_per_task(stage) == [SHARE] * 8


def test_monthly_sync_distributes_duplicates_evenly_without_drift(spark, tmp_path):
    stage = MonthlyStage(spark, str(tmp_path / "orders"))
    stage.sync(copies(spark))
    assert values(stage.drift(copies(spark))) == [("202603", COPIES, COPIES, False)]
    assert count_rows_per_task(stage) == [SHARE] * 8


def test_restatement_distributes_duplicates_and_writes_only_changed_partition(
    spark, stage
):
    next_day = date(2026, 3, 3)
    stage.restate(copies(spark, 1).union(copies(spark, day=next_day)), CUTOFF)
    assert values(stage.last_changes()) == [
        (DAY, 1, 1, False, 0),
        (next_day, 0, COPIES, True, COPIES),
    ]
    assert count_rows_per_task(stage) == [1] + [SHARE] * 8


def test_late_arriving_duplicates_are_distributed_evenly(spark, stage):
    batch_df = copies(spark, 1).union(copies(spark, loaded="2026-03-06"))
    assert stage.restate(batch_df, CUTOFF, append_late=True).written == COPIES
    assert count_rows_per_task(stage) == [1] + [SHARE] * 8
