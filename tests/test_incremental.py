"""Test that incremental loads, merges and reads touch only the relevant partitions."""

import logging
import re
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from closecast.jobs import outpatient
from closecast.operators.columns import parse_dates
from closecast.plans.outpatient_sql import PLAN_VALUATION_SQL
from closecast.runtime import settings
from closecast.sinks import folder
from closecast.sinks.stage import NotStagedError, LoadResult
from closecast.sinks.store import ReportSpec, Store
from closecast.sinks.table import Table, partition_by_month
from tests.support import assert_matches_sql, date_range, create_df, plan_of, values

FACT_SCHEMA = "event_date string, period string, zone string, subzone string, qty long"
CUTOFF = date(2026, 3, 1)
ROWS = [
    ("2026-01-30", "202601", "N", "N1", 1),
    ("2026-01-31", "202601", "N", "N1", 2),
    ("2026-01-31", "202603", "N", "N1", 4),
    ("2026-03-02", "202603", "N", None, 8),
    ("2026-03-03", "202603", "N", "N1", 16),
    ("2026-03-03", "202603", "S", "S1", 32),
    ("2026-05-04", "202605", "N", "N1", 64),
]
RECENT_ROWS = ROWS[3:]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stage(spark, store):
    store.dated_stage("auths").sync(create_df(spark, FACT_SCHEMA, ROWS))
    with patch.dict(folder.PROCESS_DATA_VERSIONS, clear=True):
        yield store.dated_stage("auths")


def list_data_files(store):
    return set(Path(store.root).rglob("part-*"))


def get_partition_values(paths):
    return sorted(
        {re.search(r"=([^=/]+)(/part-[^/]*)?$", str(path))[1] for path in paths}
    )


@contextmanager
def opened_slices():
    """Record the partition values scanned by any table while the context is active."""
    scanned_partitions = set()
    original_scan = Table._scan

    def scan_spy(table, state, paths):
        scanned_partitions.update(get_partition_values(paths))
        return original_scan(table, state, paths)

    with patch.object(Table, "_scan", scan_spy):
        yield scanned_partitions


def test_unchanged_batch_reads_and_writes_no_data_files(spark, store, stage):
    files_before = list_data_files(store)
    reordered_df = create_df(spark, FACT_SCHEMA, RECENT_ROWS[::-1]).select(
        *sorted(re.findall(r"(\w+) ", FACT_SCHEMA))
    )
    with opened_slices() as scanned_partitions:
        assert stage.restate(reordered_df.repartition(3), CUTOFF) == LoadResult(
            4, 7, 0, 0
        )
        assert stage.sync(create_df(spark, FACT_SCHEMA, ROWS)) == 7
    assert (
        list_data_files(store) == files_before
        and not scanned_partitions
        and not store.superseded()
    )


@pytest.mark.parametrize(
    ("batch", "written"),
    [
        ([*RECENT_ROWS, ("2026-03-02", "202605", "S", "S1", 1)], 2),
        ([*RECENT_ROWS, RECENT_ROWS[0], RECENT_ROWS[0]], 3),
        ([("2026-03-02", "202603", None, "N", 8), *RECENT_ROWS[1:]], 1),
        ([("2026-03-02", "202603", "N", "", 8), *RECENT_ROWS[1:]], 1),
        (RECENT_ROWS[1:], 0),
    ],
    ids=["late row", "two more repeats", "a null moves", "null to empty", "withdrawn"],
)
def test_restate_rewrites_only_the_changed_partition(
    spark, store, stage, caplog, batch, written
):
    caplog.set_level(logging.INFO, "closecast")
    [old_file] = [file for file in list_data_files(store) if "2026-03-02" in str(file)]
    files_before = list_data_files(store)
    stage.restate(create_df(spark, FACT_SCHEMA, batch), CUTOFF)
    assert get_partition_values(list_data_files(store) - files_before) == [
        "2026-03-02"
    ] * (written > 0)
    changes = values(stage.last_changes().filter("changed OR written_rows > 0"))
    assert changes == [(date(2026, 3, 2), 1, written, True, written)]
    expected_df = parse_dates(create_df(spark, FACT_SCHEMA, ROWS[:3] + batch))
    assert values(stage.read()) == values(expected_df)
    superseded_bytes = old_file.stat().st_size
    assert (
        f"{written} rows written; replaced copies still hold {superseded_bytes} bytes"
        in caplog.text
    )


def test_late_rows_can_be_appended_to_otherwise_unchanged_partitions(
    spark, store, monkeypatch
):
    def create_batch(*rows):
        """Build a DataFrame from (event day in March, load hour) pairs."""
        records = [
            (date(2026, 3, day), "202603", datetime(2026, 4, 1, hour))
            for day, hour in rows
        ]
        return create_df(
            spark, "event_date date, period string, loaded_at timestamp_ntz", records
        )

    monkeypatch.setattr("closecast.sinks.stage.MAX_FOLDERS", 3)
    stage = store.dated_stage("auths")
    rows = [(2, 0), (2, 1), (3, 1)]
    stage.sync(create_batch(*rows))
    # The last two rows force a rewrite: the third has a load time too early to identify it as
    # late-arriving, and the fourth would exceed MAX_FOLDERS.
    for late_row, rows_written, superseded_count in [
        ((2, 2), 1, 0),
        ((2, 3), 1, 0),
        ((3, 0), 2, 1),
        ((2, 4), 5, 4),
    ]:
        rows.append(late_row)
        for expected in (rows_written, 0):
            assert (
                stage.restate(create_batch(*rows), CUTOFF, append_late=True).written
                == expected
            )
        assert (
            values(stage.read()) == values(create_batch(*rows))
            and len(store.superseded()) == superseded_count
        )


def test_restate_can_be_retried_after_failed_commit(spark, stage):
    batch_df = create_df(spark, FACT_SCHEMA, RECENT_ROWS * 2)
    with patch.object(stage.folder, "commit", side_effect=TimeoutError):
        pytest.raises(TimeoutError, stage.restate, batch_df, CUTOFF)
    assert stage.read().count() == 7
    assert stage.restate(batch_df, CUTOFF).staged == stage.read().count() == 11


def test_complete_sync_can_change_schema_and_partitioning(spark, store, stage):
    stage.sync(
        create_df(spark, FACT_SCHEMA, ROWS)
        .drop("zone")
        .withColumn("qty", F.lit("text"))
    )
    assert stage.read().dtypes[2:] == [("subzone", "string"), ("qty", "string")]

    Table(spark, stage.folder.path, partition_by_month()).replace(
        stage.read(), {"complete": True}
    )
    with pytest.raises(NotStagedError, match="not kept by day"):
        stage.restate(create_df(spark, FACT_SCHEMA, RECENT_ROWS), CUTOFF)
    assert stage.sync(create_df(spark, FACT_SCHEMA, ROWS)) == stage.read().count() == 7


def test_skewed_partition_is_written_by_multiple_tasks(spark, store, monkeypatch):
    monkeypatch.setattr("closecast.sinks.stage.ROWS_PER_FILE", 200)
    date_expr = (
        "date_add(DATE '2026-01-01', int(if(id % 3 = 0, 0, 1 + id % 20))) AS event_date"
    )
    store.dated_stage("auths").sync(
        spark.range(3000).selectExpr(date_expr, "'202601' AS period", "id")
    )
    skewed_files = [
        file for file in list_data_files(store) if "2026-01-01" in str(file)
    ]
    assert len(skewed_files) > 2 and len(list_data_files(store)) == 20 + len(
        skewed_files
    )


@pytest.mark.parametrize("days", [40, 160])
def test_rows_per_write_task_stay_bounded_as_stage_grows(
    spark, store, monkeypatch, days
):
    monkeypatch.setattr("closecast.sinks.stage.ROWS_PER_FILE", 200)
    date_expr = (
        f"date_add(DATE '2026-01-01', nullif(int(id % {days}), 0)) AS event_date"
    )
    source_df = spark.range(100 * days)
    stage = store.dated_stage("auths")
    stage.sync(source_df.selectExpr(date_expr, "'202601' AS period", "id"))
    task_col = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).alias("task")
    rows_per_task = dict(
        stage.read().select(task_col).groupBy("task").count().collect()
    )
    assert (
        sum(rows_per_task.values()) == 100 * days and max(rows_per_task.values()) <= 200
    )


def test_single_period_backfill_scans_only_partitions_containing_that_period(
    spark, store, stage
):
    files_before = list_data_files(store)
    late_row = ("2026-01-30", "202603", "S", "S1", 128)
    report_df = create_df(spark, FACT_SCHEMA, [*ROWS[:5], late_row])
    with opened_slices() as scanned_partitions:
        assert stage.backfill(report_df, "202603", "202603") == {"202603": 4}
    assert sorted(scanned_partitions) == ["2026-01-31", "2026-03-02", "2026-03-03"]
    assert get_partition_values(list_data_files(store) - files_before) == [
        "2026-01-30",
        "2026-03-03",
    ]
    assert values(stage.read(), "qty") == [(1,), (2,), (4,), (8,), (16,), (64,), (128,)]
    assert get_partition_values(stage.booked_in(["202605"]).inputFiles()) == [
        "2026-05-04"
    ]

    files_before = list_data_files(store)
    stage.backfill(report_df, "202603", "202603")
    assert (
        stage.sync(create_df(spark, FACT_SCHEMA, [*ROWS[:5], late_row, ROWS[6]])) == 7
    )
    assert list_data_files(store) == files_before


def test_aggregates_refresh_only_changed_months_and_never_serve_stale_data(
    spark, store, stage
):
    def get_monthly_totals(df):
        return values(df.groupBy(partition_by_month(), "period", "zone").sum("qty"))

    aggregates = store.sums("auths", ["zone"], ["qty"])
    recent_date = date(2026, 5, 20)
    assert (aggregates.refresh(recent_date), aggregates.refresh(recent_date)) == (
        ["202601", "202603"],
        [],
    )
    facts_df = aggregates.facts(recent_date)
    assert get_partition_values(facts_df.inputFiles()) == [
        "2026-05-04",
        "202601",
        "202603",
    ]
    assert values(facts_df.filter("month(event_date) = 1"), "event_date", "qty") == [
        (date(2026, 1, 1), 3),
        (date(2026, 1, 31), 4),
    ]

    for batch, stale_months in [
        (RECENT_ROWS * 2, ["202603"]),
        ([(None, "202603", "N", "N1", 5)], ["0"]),
    ]:
        stage.restate(create_df(spark, FACT_SCHEMA, batch), CUTOFF)
        assert get_monthly_totals(aggregates.facts(recent_date)) == get_monthly_totals(
            stage.read()
        )
        with opened_slices() as scanned_partitions:
            assert aggregates.refresh(recent_date) == stale_months
        assert not [name for name in scanned_partitions if name.startswith("2026-01")]
        assert get_monthly_totals(aggregates.facts(recent_date)) == get_monthly_totals(
            stage.read()
        )
    assert store.sums("auths", ["subzone"], ["qty"]).refresh(recent_date) == [
        "0",
        "202601",
    ]


def test_single_key_upsert_reads_and_writes_one_partition(spark, store):
    report = ReportSpec("report", "qty", keys=["id"])
    store.publish(
        report, spark.range(200).withColumn("qty", F.lit(1)), date(2026, 6, 15)
    )
    files_before = list_data_files(store)
    update_df = create_df(spark, "id int, qty long", [(7, 5)])
    with opened_slices() as scanned_partitions:
        store.serving("report").publish(update_df, "upsert", ["id"])
        assert values(store.serving("report").find(update_df.select("id"))) == [(7, 5)]
    assert len(store.serving("report").slices()) == 8
    assert len(scanned_partitions) == 1 and get_partition_values(
        list_data_files(store) - files_before
    ) == list(scanned_partitions)
    assert values(
        store.serving("report").read().selectExpr("count(*)", "sum(qty)")
    ) == [(200, 204)]


def test_serving_table_is_repartitioned_on_key_change_and_growth(
    spark, store, monkeypatch
):
    def create_batch(start, end):
        return spark.range(start, end).selectExpr(
            "id", "nullif(string(id), '3') AS name"
        )

    monkeypatch.setattr("closecast.sinks.serving.PARTITION_ROWS", 10)
    table = store.serving("report")
    table.publish(create_batch(0, 40))
    for id_range, key, num_partitions in [
        ((0, 60), "id", 8),
        ((2, 70), "name", 8),
        ((0, 300), "name", 8),
    ]:
        table.publish(create_batch(*id_range), "upsert", [key])
        assert table.notes() == {"keys": [key], "count": num_partitions}
    table.publish(create_batch(0, 301), "add", ["name"])
    assert len(table.slices()) == 32 and values(table.read()) == values(
        create_batch(0, 301)
    )
    assert values(table.find(create_batch(3, 4).select("name"))) == [(3, None)]


def test_date_range_filter_prunes_partitions(spark, store):
    snapshots = store.snapshots("report")
    for day in date_range("2026-06-14", "2026-06-17"):
        snapshots.save(spark.range(day.day, day.day + 1), day)
    filtered_df = snapshots.read().filter(
        "load_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-16'"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        partition_filters = re.search(
            r"PartitionFilters: \[(.*?)\]", plan_of(filtered_df)
        )[1]
    assert ">= 2026-06-15" in partition_filters and "<= 2026-06-16" in partition_filters
    between_df = snapshots.between(date(2026, 6, 15), date(2026, 6, 16))
    assert (
        values(filtered_df)
        == values(between_df)
        == [(date(2026, 6, 15), 15), (date(2026, 6, 16), 16)]
    )


def test_can_append_to_snapshots_with_load_date_stored_in_data_files(spark, store):
    snapshots = store.snapshots("report")
    first_date = date(2026, 6, 15)
    second_date = date(2026, 6, 16)
    partitioned_table = Table(
        spark, snapshots.folder.path, F.col("load_date").cast("string")
    )
    partitioned_table.replace(
        spark.range(1).select(F.lit(first_date).alias("load_date"), "id")
    )
    snapshots.save(spark.range(2), second_date)
    assert values(snapshots.read()) == [
        (first_date, 0),
        (second_date, 0),
        (second_date, 1),
    ]
    assert snapshots.days() == {"2026-06-15": 1, "2026-06-16": 2}


def test_bucketed_targets_and_prices_join_without_shuffle(spark, messy_dir, store):
    outpatient.stored_plan_valuation(spark, messy_dir, store.root)
    files_before = list_data_files(store)
    valuation_df = outpatient.stored_plan_valuation(spark, messy_dir, store.root)
    assert_matches_sql(valuation_df, PLAN_VALUATION_SQL, messy_dir)
    query_plan = plan_of(valuation_df)
    assert query_plan.count("Bucketed: true") == 2 and "SortMergeJoin" in query_plan
    assert "Exchange hashpartitioning" not in query_plan
    assert list_data_files(store) == files_before and not spark.catalog.listTables(
        pattern="closecast_*"
    )


def test_bucketed_copy_refreshes_when_source_changes(spark, tmp_path):
    bucketed_copy = Store(spark, str(tmp_path / "a store's folder")).bucketed_sheet(
        "prices", ["id"]
    )
    for row_count in (3, 0, 5):
        assert values(bucketed_copy.of(spark.range(row_count))) == values(
            spark.range(row_count)
        )
