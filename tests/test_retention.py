import csv
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import CALL_COMMAND_NAME

from closecast.sinks import folder
from closecast.sinks.retention import Expiry, total_size
from closecast.sinks.store import DESTINATIONS, STAGE, ReportSpec, Store
from closecast.sinks.table import Table
from tests.support import create_df, values

NO_GRACE = timedelta(0)
AN_HOUR = timedelta(hours=1)
EMPTY_EXPIRY = Expiry([], [])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def get_data_size_bytes(store):
    return sum(file.stat().st_size for file in Path(store.root).rglob("part-*"))


def test_expire_keeps_current_version_all_snapshot_days_and_unmanaged_files(
    spark, store
):
    facts_df = create_df(
        spark, "event_date string, id long", [("2026-01-05", 1), ("2026-06-01", 2)]
    )
    facts_df = facts_df.selectExpr("*", "'first' AS period")
    stage = store.dated_stage("report")
    stream_table = Table(spark, f"{store.root}/streams/a/alerts")
    stage.sync(facts_df)
    for day, period in [(15, "second"), (16, "third"), (16, "fourth")]:
        stage.restate(
            facts_df.filter("id = 2").replace("first", period), date(2026, 3, 1)
        )
        store.publish(
            ReportSpec("report", "id", DESTINATIONS),
            spark.range(day),
            date(2026, 6, day),
        )
        stream_table.replace(spark.range(2))

    def get_usage():
        return [
            values(store.usage(kind, "report", "id"))[0]
            for kind in (STAGE, *DESTINATIONS)
        ]

    assert [stored_rows for *_, stored_rows in get_usage()] == [5, 47, 47, 47, 47]
    assert (store.superseded(AN_HOUR), store.expire(AN_HOUR)) == ([], EMPTY_EXPIRY)

    superseded = store.superseded()
    unmanaged_files = [
        Path(superseded[-1], "notes.txt"),
        Path(stream_table.folder.path, "data/theirs/part-0"),
    ]
    for file in unmanaged_files:
        file.parent.mkdir(exist_ok=True)
        file.write_text("not the store's")
    bytes_before = get_data_size_bytes(store)
    expiry = store.expire(NO_GRACE)
    assert len(expiry.freed) == len(superseded) == 11 and not expiry.left
    assert total_size(expiry.freed) == bytes_before - get_data_size_bytes(store)
    assert get_usage() == [
        ("stage", 2, 3, 2),
        ("export", 16, 120, 16),
        ("history", 31, 225, 31),
        ("snapshot", 31, 225, 31),
        ("serving", 16, 120, 16),
    ]
    assert (
        all(file.exists() for file in unmanaged_files)
        and stream_table.read().count() == 2
    )
    assert store.expire(NO_GRACE) == EMPTY_EXPIRY


def test_expire_keeps_versions_from_other_processes_and_stores(spark, store):
    table = store.stage("numbers")
    other_table = Store(spark, f"{store.root}-2").stage("numbers")
    table.replace(spark.range(1))
    folder.PROCESS_DATA_VERSIONS.clear()
    for target in (table, other_table, other_table):
        target.replace(spark.range(2))
    expiry = store.expire(NO_GRACE)
    assert (
        not expiry.freed
        and [version.path for version in expiry.left] == store.superseded()
    )
    assert len(store.superseded()) == 1
    assert (table.read_all_copies().count(), other_table.read_all_copies().count()) == (
        3,
        4,
    )


def test_new_process_reports_expired_versions_and_sizes_without_deleting(spark, store):
    for num_rows in (1, 2, 3):
        store.publish(
            ReportSpec("report", "id"), spark.range(num_rows), date(2026, 6, 15)
        )
    bytes_before = get_data_size_bytes(store)
    command = [
        sys.executable,
        "-m",
        "closecast",
        "expire",
        "--store",
        store.root,
        "--grace",
        "0",
    ]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=300
    )
    reported = list(csv.DictReader(stdout.decode().splitlines()))
    assert [row["outcome"] for row in reported] == ["left"] * 6 and get_data_size_bytes(
        store
    ) == bytes_before

    # Simulate the platform's retention job deleting one version, which is then no longer reported.
    files = list(Path(reported[0]["path"]).glob("part-*"))
    assert sum(file.stat().st_size for file in files) == int(reported[0]["bytes"])
    for file in files:
        file.unlink()
    freed = store.expire(NO_GRACE).freed
    assert [(v.path, str(v.size)) for v in freed] == [
        (r["path"], r["bytes"]) for r in reported[1:]
    ]


@pytest.mark.parametrize("kind", ["stage", "export", "snapshots"])
def test_orphaned_write_is_reported_once_it_can_no_longer_commit(spark, store, kind):
    table = getattr(store, kind)("numbers")
    df = spark.range(5).selectExpr("id", "DATE '2026-06-15' AS load_date")
    table.replace(df)
    bytes_before = get_data_size_bytes(store)
    with patch.object(
        folder.JournaledFolder, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        table.replace(df)
    orphaned_bytes = get_data_size_bytes(store) - bytes_before
    assert store.expire(NO_GRACE) == EMPTY_EXPIRY

    table.replace(df)
    assert store.expire(AN_HOUR) == EMPTY_EXPIRY
    expiry = store.expire(NO_GRACE)
    assert (total_size(expiry.freed), total_size(expiry.left)) == (
        bytes_before,
        orphaned_bytes,
    )
    assert table.read().count() == 5 and table.read_all_copies().count() == 10


def test_expire_jvm_calls_scale_at_most_linearly_with_expired_partitions(spark, store):
    client = spark.sparkContext._gateway._gateway_client
    stage = store.dated_stage("report")

    def count_expire_jvm_calls(num_days):
        df = spark.range(num_days).selectExpr(
            "date_add(DATE '2026-01-01', int(id)) AS event_date"
        )
        for period in ("first", "second"):
            store.expire(NO_GRACE)
            stage.sync(df.selectExpr("*", f"'{period}' AS period"))
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            assert len(store.expire(NO_GRACE).freed) == num_days
        assert len(stage.folder.children(folder.DATA_DIR)) == 1
        assert stage.read_all_copies().count() == num_days
        return sum(
            call.args[0].startswith(CALL_COMMAND_NAME)
            for call in send_spy.call_args_list
        )

    assert 5 * count_expire_jvm_calls(8) >= count_expire_jvm_calls(40)
