"""Every load mode scans a large file in bounded input splits, wherever the new rows are located."""

from collections import Counter
from datetime import date, datetime
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closecast.runtime import (
    MIN_SCAN_PARTITIONS_KEY,
    run_concurrently,
    scanning_in_many_tasks,
    settings,
)
from closecast.sinks.stage import DatedStage, MonthlyStage
from tests.support import values

MAX_ROWS_PER_TASK = 200
OLD_DAY = date(2026, 2, 2)
CUTOFF = date(2026, 3, 1)
DAY = date(2026, 3, 2)


@pytest.fixture(autouse=True)
def small_shares(spark, monkeypatch):
    monkeypatch.setattr("closecast.sinks.stage.ROWS_PER_FILE", MAX_ROWS_PER_TASK)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        yield


@pytest.fixture
def many(spark):
    """Return a row count that gives four times the per-task limit at one task per core."""
    return 4 * MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism


@pytest.fixture
def as_file(spark, tmp_path):
    paths = (str(tmp_path / f"report-{index}.parquet") for index in count())

    def write_and_read(rows):
        path = next(paths)
        options = {"compression": "none", "use_dictionary": False}
        pq.write_table(
            pa.Table.from_pylist(rows),
            path,
            row_group_size=MAX_ROWS_PER_TASK // 2,
            **options,
        )
        return spark.read.parquet(path)

    return write_and_read


@pytest.fixture
def stage(spark, tmp_path):
    return DatedStage(spark, str(tmp_path / "auths"))


def copies(num_rows, day=DAY, loaded=datetime(2026, 3, 5)):
    return [
        {"event_date": day, "loaded_at": loaded, "period": f"{day:%Y%m}"}
    ] * num_rows


def get_max_rows_per_task(stage):
    """Return the largest file's row count, as each task writes its identical rows to one file."""
    return max(Counter(stage.read().select(F.input_file_name()).collect()).values())


def test_full_sync_bounds_rows_per_task(stage, as_file, many):
    assert stage.sync(as_file(copies(many))) == many
    assert get_max_rows_per_task(stage) < 2 * MAX_ROWS_PER_TASK


def test_min_scan_partitions_is_unset_after_error(spark):
    with pytest.raises(OSError), scanning_in_many_tasks(spark, 5000):
        assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) == "5000"
        raise OSError
    assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) is None


@pytest.mark.parametrize(("own", "within"), [("3", "5000"), ("9000", "9000")])
def test_session_min_scan_partitions_is_never_lowered_and_is_restored(
    spark, own, within
):
    with settings(spark, {MIN_SCAN_PARTITIONS_KEY: own}):
        with scanning_in_many_tasks(spark, 5000):
            assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) == within
        assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) == own


def test_restating_rows_at_end_of_file_bounds_rows_per_task(stage, as_file, many):
    history = copies(many, OLD_DAY)
    stage.sync(as_file(history))
    batch_df = as_file(history + copies(many // 4)).filter(
        F.col("event_date") >= CUTOFF
    )
    assert stage.restate(batch_df, CUTOFF).staged == many + many // 4
    assert get_max_rows_per_task(stage) < 2 * MAX_ROWS_PER_TASK


def test_repairing_corrupt_partition_bounds_rows_per_task(
    stage, as_file, many, tmp_path
):
    report_df = as_file(copies(many, OLD_DAY) + copies(many // 4))
    stage.sync(report_df)
    # Simulate corruption by truncating one file in the day's partition.
    next(tmp_path.rglob(f"event_date={DAY}/part-*")).write_bytes(b"")
    assert stage.repair(report_df) == [str(DAY)]
    assert stage.read([str(DAY)]).count() == many // 4
    assert get_max_rows_per_task(stage) < 2 * MAX_ROWS_PER_TASK


def test_monthly_sync_bounds_rows_per_task_without_drift(
    spark, as_file, many, tmp_path
):
    stage = MonthlyStage(spark, str(tmp_path / "orders"))
    report_df = as_file(copies(many))
    stage.sync(report_df)
    assert values(stage.drift(report_df)) == [("202603", many, many, False)]
    assert get_max_rows_per_task(stage) < 2 * MAX_ROWS_PER_TASK


def test_concurrent_restatements_bound_rows_per_task(spark, as_file, many, tmp_path):
    def sync_and_restate(name, initial_df, updated_df):
        stage = DatedStage(spark, str(tmp_path / name))
        stage.sync(initial_df)
        assert stage.restate(updated_df, CUTOFF).written == many // 4
        return get_max_rows_per_task(stage)

    unchanged = {
        "auths": copies(many, CUTOFF),
        "prescriptions": copies(many // 2, CUTOFF),
    }
    steps = [
        partial(
            sync_and_restate, name, as_file(rows), as_file(rows + copies(many // 4))
        )
        for name, rows in unchanged.items()
    ]
    assert max(run_concurrently(spark, steps)) < 2 * MAX_ROWS_PER_TASK
    assert spark.conf.get(MIN_SCAN_PARTITIONS_KEY) is None


def test_appending_late_rows_at_end_of_file_bounds_rows_per_task(stage, as_file, many):
    stage.sync(as_file(copies(many)))
    batch_df = as_file(copies(many) + copies(many // 4, loaded=datetime(2026, 3, 6)))
    assert stage.restate(batch_df, CUTOFF, append_late=True).written == many // 4
    assert get_max_rows_per_task(stage) < 2 * MAX_ROWS_PER_TASK
