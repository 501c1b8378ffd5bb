from datetime import date

import pytest

from closecast.cli import main
from closecast.sinks.store import Store
from closecast.sources.warehouse import Warehouse
from tests.support import values, write_table, write_warehouse


@pytest.fixture
def data_dir(tmp_path):
    return write_warehouse(
        tmp_path / "data",
        outpatient_auths=[
            {"event_date": "2026-06-02", "period": "202606"},
            {"period": "202605"},
        ],
        monthly_auths=[
            {
                "report": "prosthesis",
                "zone": "N",
                "subzone": "N1",
                "origin": "inpatient",
            }
            | {"period": "202605", "qty": "3"}
        ],
    )


def test_service_line_is_staged_published_and_backed_up_in_steps(
    spark, data_dir, tmp_path, capsys
):
    store_dir = str(tmp_path / "store")
    backup_dir = str(tmp_path / "backup")
    run_args = f"run --line prosthesis --data {data_dir} --store {store_dir} --run-date 2026-06-17".split()
    assert main([*run_args, "--step", "publish"]) == 1
    assert main([*run_args, "--step", "stage"]) == 0
    assert main([*run_args, "--step", "publish", "--skip", "export", "--resume"]) == 0
    assert main(["backup", "--store", store_dir, "--to", backup_dir]) == 0
    backup_df = Store(spark, backup_dir).snapshots("prosthesis_monthly").read()
    assert values(backup_df, "load_date", "avg_qty_6") == [(date(2026, 6, 17), 3)]
    assert Store(spark, store_dir).names("export") == []
    main(["files", "serving", "prosthesis_monthly", "--store", store_dir])
    assert values(
        spark.read.parquet(*capsys.readouterr().out.split()), "avg_qty_6"
    ) == [(3,)]


def test_stage_is_fully_synced_before_restatement_or_backfill(
    spark, data_dir, tmp_path
):
    path_args = ["--data", data_dir, "--store", str(tmp_path / "store")]
    sync_args = ["sync", "outpatient", "--run-date", "2026-06-17", *path_args]
    stage = Store(spark, str(tmp_path / "store")).stage("outpatient")
    assert main(sync_args) == 1
    assert (main([*sync_args, "--complete"]), stage.read().count()) == (0, 2)
    assert (main(sync_args), stage.read().count()) == (0, 1)
    assert main(["backfill", "outpatient", "202605", "202606", *path_args]) == 0
    assert stage.read().count() == 2


def test_changes_command_summarizes_latest_load(data_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    sync_args = [
        "sync",
        "outpatient",
        "--run-date",
        "2026-06-17",
        "--data",
        data_dir,
        *store_args,
    ]
    assert main([*sync_args, "--complete"]) == main([*sync_args, "--append-late"]) == 0
    main(["changes", "outpatient", *store_args])
    assert (
        capsys.readouterr().out
        == "event_date,rows_before,rows_after,written_rows\n,1,0,0\n"
    )


def test_reports_are_listed_and_written_by_name(spark, data_dir, tmp_path, capsys):
    main(["reports"])
    assert "prosthesis_monthly: Monthly volume and spend" in capsys.readouterr().out
    options = f"--data {data_dir} --run-date 2026-06-17 --out {tmp_path}/a"
    main(["report", "filter_periods", *options.split()])
    output_df = spark.read.parquet(f"{tmp_path}/a")
    assert values(output_df, "period", "status") == [
        ("202605", "settling"),
        ("202606", "current"),
    ]
    with pytest.raises(SystemExit, match="no report"):
        main(["report", "unknown", "--data", data_dir])


def test_stream_processes_available_files_and_terminates(spark, data_dir, tmp_path):
    write_table(
        tmp_path / "in/outpatient_auths/a.parquet", "outpatient_auths", [{"qty": 4}]
    )
    path_args = f"--data {data_dir} --landing {tmp_path}/in --output {tmp_path}/out"
    assert main(["stream", "stage_outpatient", *path_args.split()]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/out/stage"), "qty") == [(4,)]


def test_ingest_loads_csv_export_into_warehouse_table(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "row_no,event_date,day_name,kind\n1,1/5/2026,,holiday\n"
    )
    main(
        ["ingest", "special_days", f"{tmp_path}/days.csv", "--data", f"{tmp_path}/data"]
    )
    special_days_df = Warehouse(spark, f"{tmp_path}/data").special_days()
    assert values(special_days_df) == [(date(2026, 5, 1), True, False, False)]


def test_check_sheet_fails_only_on_values_unparseable_under_sheet_rules(tmp_path):
    (tmp_path / "sheet.csv").write_text('row_no,period,figure\n1,202606,"7,5"\n')
    assert main(["check-sheet", "credit", f"{tmp_path}/sheet.csv"]) == 0
    assert main(["check-sheet", "stay_days", f"{tmp_path}/sheet.csv"]) == 1


def test_check_sheet_lists_every_invalid_cell_with_raw_value(tmp_path, capsys):
    lines = [f"Lab,Blood,North,N{row_no},1,junk {row_no}\n" for row_no in range(1, 26)]
    header = "category,subcategory,zone,subzone,p202606,p202607\n"
    (tmp_path / "prices.csv").write_text("".join([header, *lines]))
    assert main(["check-sheet", "unit_price", f"{tmp_path}/prices.csv"]) == 1
    assert capsys.readouterr().out.splitlines()[1:] == [
        f"{row_no},Lab,Blood,North,N{row_no},202607,junk {row_no}"
        for row_no in range(1, 26)
    ]
