"""Test each streaming job on handcrafted files, restarting with its last batch uncommitted."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path

import pytest

from closecast.sinks.retention import find_superseded_versions
from closecast.sinks.table import Table
from closecast.sources.warehouse import Warehouse
from closecast.streaming import orphans, outpatient, pharmacy, supply
from closecast.streaming.stream import StreamConfig
from tests.support import values, write_table, write_warehouse

NORTH = {"zone": "North", "subzone": "N1"}
LINE = {"category": "pharmacy", "subcategory": "pharmacy", **NORTH, "period": "202606"}
FILE_COUNTER = count()


@pytest.fixture
def stream(spark, tmp_path):
    sheets_dir = write_warehouse(
        tmp_path / "sheets",
        code_maps=[
            {
                "sheet": "category",
                "code": "LAB",
                "mapped_to": "Lab",
                "fallback": "Sundry",
            }
        ],
        special_days=[{"event_date": "1/6/2026", "kind": "holiday"}],
        subzone_plans=[
            {"sheet": "outpatient", **NORTH},
            *(
                {
                    "sheet": "pharmacy_spend",
                    **LINE,
                    "subzone": subzone,
                    "figure": "49,5",
                }
                for subzone in ["N1", "N1", "N2", "N3"]
            ),
        ],
    )
    return StreamConfig(
        Warehouse(spark, sheets_dir), str(tmp_path / "in"), str(tmp_path / "out"), 1
    )


def write_landing_file(stream, table, *rows):
    write_table(
        Path(stream.landing, table, f"{next(FILE_COUNTER)}.parquet"), table, rows
    )


def run_and_crash_before_commit(stream, start_query):
    """Process available files, then delete the last checkpoint commit to simulate a crash."""
    query = start_query(stream)
    query.awaitTermination()
    last_batch_id = query.lastProgress["batchId"]
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        Path(stream.output, "progress", "commits", filename).unlink()


def test_every_row_is_staged_exactly_once(stream):
    auth = {"auth_id": 1, "event_date": "2026-06-02", "src_category": "LAB", "qty": 2}
    write_landing_file(
        stream, "outpatient_auths", auth, auth, {"event_date": "pending"}
    )
    run_and_crash_before_commit(stream, outpatient.start_staging)
    write_landing_file(stream, "outpatient_auths", auth)
    outpatient.start_staging(stream).awaitTermination()
    assert values(outpatient.summarise_stage(stream)) == [
        ("202606", "Lab", 3, 6),
        (None, None, 1, 0),
    ]


def test_staging_uses_concurrent_partition_writers_to_avoid_sort(spark, stream):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_landing_file(
        stream,
        "outpatient_auths",
        *({"event_date": f"2026-0{n % 9 + 1}-02"} for n in range(90)),
    )
    query = outpatient.start_staging(stream)
    query.awaitTermination()
    assert (
        int(query._jsq.sparkSession().conf().get(conf_key)) > 9
        and spark.conf.get(conf_key) == "0"
    )
    assert len(outpatient.staged(stream).inputFiles()) == 9
    assert values(outpatient.summarise_stage(stream), "row_count") == [(10,)] * 9


def test_late_row_updates_daily_actuals_without_rewriting_other_months(stream):
    auth = {
        "event_date": "2025-06-02",
        "src_category": "LAB",
        "zone": "North",
        "qty": 2,
    }
    write_landing_file(
        stream,
        "outpatient_auths",
        auth,
        auth | {"event_date": "2026-06-02", "qty": None},
    )
    run_and_crash_before_commit(stream, outpatient.start_daily_actuals)
    outpatient.start_daily_actuals(stream).awaitTermination()
    table = outpatient.daily_actuals(stream)
    recent_files = table.read(["202606"]).inputFiles()

    write_landing_file(
        stream,
        "outpatient_auths",
        auth | {"loaded_at": datetime(2026, 6, 3)},
        {"qty": 9},
    )
    outpatient.start_daily_actuals(stream).awaitTermination()
    assert values(
        table.read(), "event_date", "row_count", "actual", "last_loaded_at"
    ) == [
        (date(2025, 6, 2), 2, 4, datetime(2026, 6, 3)),
        (date(2026, 6, 2), 1, 0, datetime(2025, 1, 1)),
    ]
    assert table.read(["202606"]).inputFiles() == recent_files


def test_removes_duplicates_within_and_across_batches(stream):
    line = {"auth_id": 1, "period": "202606", "qty": "1", "amount": "2.5"}
    no_period = {"auth_id": 2, "qty": "junk"}
    write_landing_file(stream, "pharmacy_auths", line, line, no_period)
    run_and_crash_before_commit(stream, pharmacy.start_deduplication)
    redelivered = line | {"loaded_at": datetime(2027, 1, 1)}
    write_landing_file(
        stream,
        "pharmacy_auths",
        redelivered,
        no_period,
        line | {"qty": "1.0"},
        no_period | {"period": ""},
    )
    pharmacy.start_deduplication(stream).awaitTermination()
    assert values(
        pharmacy.summarise_lines(stream), "period", "line_count", "qty", "amount"
    ) == [
        ("", 1, 0, 0),
        ("202606", 2, 2, 5),
        (None, 1, 0, 0),
    ]


def test_late_rows_update_breach_date_and_reversals_retract_alerts(stream):
    def make_spend(subzone, day, amount):
        return LINE | {
            "subzone": subzone,
            "event_date": f"2026-06-{day}",
            "amount": str(amount),
        }

    def read_alerts():
        df = pharmacy.breach_alerts(stream).read()
        return values(
            df.selectExpr("subzone", "day(breach_date)", "amount_at_breach", "amount")
        )

    initial_rows = [
        make_spend("N1", 10, 99),
        make_spend("N1", 20, 1),
        make_spend("N2", 15, 60),
        make_spend("N3", 15, 50),
    ]
    write_landing_file(
        stream,
        "pharmacy_auths",
        *initial_rows,
        make_spend("unplanned", 15, 999),
        make_spend("N1", 31, 999),
    )
    run_and_crash_before_commit(stream, pharmacy.start_breach_alerts)
    assert read_alerts() == [
        ("N1", 20, 100, 100),
        ("N2", 15, 60, 60),
        ("N3", 15, 50, 50),
    ]

    write_landing_file(
        stream,
        "pharmacy_auths",
        make_spend("N1", 12, 5),
        make_spend("N1", 25, -50),
        make_spend("N2", 15, -20),
    )
    pharmacy.start_breach_alerts(stream).awaitTermination()
    assert read_alerts() == [("N1", 12, 104, 55), ("N3", 15, 50, 50)]


def test_order_from_one_origin_updates_run_rates_for_both_origins(stream):
    order = {"supply_kind": " special medicines", "amount": "120"}
    write_landing_file(
        stream,
        "supply_auths",
        order | {"origin": "inpatient ", "event_date": "2026-06-01"},
    )
    run_and_crash_before_commit(stream, supply.start_run_rates)
    assert values(supply.run_rates(stream).read()) == [
        ("202606", "inpatient", 120, 21, 0, 0, 0)
    ]

    write_landing_file(
        stream,
        "supply_auths",
        order | {"origin": "outpatient", "event_date": "2026-06-04"},
    )
    supply.start_run_rates(stream).awaitTermination()
    assert values(supply.run_rates(stream).read()) == [
        ("202606", origin, 120, 21, 3, 40, 840)
        for origin in ("inpatient", "outpatient")
    ]


def test_orphan_detection_uses_plan_sheet_of_each_service_line(stream):
    rezoned = NORTH | {"zone": "South"}
    later_load = {"loaded_at": datetime(2026, 8, 1)}
    write_landing_file(
        stream,
        "outpatient_auths",
        NORTH | {"qty": 1},
        rezoned | {"qty": 2},
        {"zone": "South"},
    )
    write_landing_file(stream, "pharmacy_auths", NORTH | {"qty": "1.5"})
    run_and_crash_before_commit(stream, orphans.start_orphan_alerts)
    write_landing_file(stream, "outpatient_auths", rezoned | later_load)
    orphans.start_orphan_alerts(stream).awaitTermination()
    assert values(
        orphans.orphan_alerts(stream).read().drop("subzone", "first_loaded_at")
    ) == [
        ("outpatient", "South", datetime(2026, 8, 1), 2, 2),
        ("pharmacy", "North", datetime(2025, 1, 1), 1, 1.5),
    ]


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (pharmacy.start_deduplication, ["lines"]),
        (pharmacy.start_breach_alerts, ["ledger", "alerts"]),
        (orphans.start_orphan_alerts, ["totals", "alerts"]),
    ],
)
def test_late_row_reads_and_rewrites_only_its_partition(
    stream, monkeypatch, start, tables
):
    history = [
        LINE
        | {
            "subzone": f"N{i}",
            "period": f"2026{month}",
            "event_date": f"2026-{month}-{day}",
        }
        for i, month, day in product(range(1, 7), ["05", "06"], [10, 11, 12])
    ]
    write_landing_file(stream, "outpatient_auths")
    write_landing_file(
        stream, "pharmacy_auths", *(line | {"amount": "99"} for line in history)
    )
    start(stream).awaitTermination()
    partitions_before = [stream.table(name).slices() for name in tables]

    read_calls, original_read = [], Table.read
    monkeypatch.setattr(
        Table, "read", lambda *args: read_calls.append(args[1]) or original_read(*args)
    )
    write_landing_file(
        stream, "pharmacy_auths", LINE | {"event_date": "2026-06-11", "amount": "1"}
    )
    start(replace(stream, expire_after=timedelta(0))).awaitTermination()

    assert read_calls and all(len(partitions) == 1 for partitions in read_calls)
    for name, before in zip(tables, partitions_before):
        after = stream.table(name).slices()
        assert (
            len(before) > 1 and sum(after[key] != before.get(key) for key in after) == 1
        )
    assert not list(find_superseded_versions(stream.spark, stream.output, timedelta(0)))


def test_corrected_sheets_retract_alerts_on_restart(stream):
    alert_jobs = [
        (
            replace(stream, output=f"{stream.output}/{name}"),
            start_query,
            get_alerts_table,
        )
        for name, start_query, get_alerts_table in [
            ("orphans", orphans.start_orphan_alerts, orphans.orphan_alerts),
            ("breaches", pharmacy.start_breach_alerts, pharmacy.breach_alerts),
        ]
    ]
    write_landing_file(stream, "outpatient_auths")
    write_landing_file(
        stream, "pharmacy_auths", LINE | {"event_date": "2026-06-11", "amount": "100"}
    )
    corrected = [
        dict(LINE, sheet=name, figure="500")
        for name in ("pharmacy_qty", "pharmacy_spend")
    ]
    for expected in (1, 0):
        for config, start_query, get_alerts_table in alert_jobs:
            start_query(config).awaitTermination()
            assert get_alerts_table(config).read().count() == expected
        write_table(
            Path(stream.sheets.folder, "subzone_plans.parquet"),
            "subzone_plans",
            corrected,
        )


def test_state_partitions_apply_only_to_stream_session(spark, stream):
    write_landing_file(stream, "outpatient_auths")
    source = replace(stream, state_partitions=3).following("outpatient_auths")
    stream_conf = source.table("outpatient_auths").sparkSession.conf
    assert [
        conf.get("spark.sql.shuffle.partitions") for conf in (stream_conf, spark.conf)
    ] == ["3", "8"]
    assert stream_conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
