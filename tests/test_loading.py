"""Tests for ingesting extract and sheet files and for rezoning warehouse tables."""

import logging
from datetime import date

import pytest

from closecast.cli import main
from closecast.jobs.rezoning import rezone
from closecast.plans.outpatient import build_rate_card
from closecast.plans.quality import orphan_zones
from closecast.sinks.store import Store
from closecast.sources.schemas import column_names
from closecast.sources.warehouse import Warehouse
from tests.support import date_range, create_df, values, write_warehouse

KEYS = "category,subcategory,zone,subzone"
BLOOD = "Lab,Blood,North,N1"


@pytest.fixture
def file(tmp_path):
    def write_file(name, *lines):
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return str(path)

    return write_file


def test_next_daily_run_uses_new_extract_and_updated_sheet(spark, tmp_path, file):
    data_args = ["--data", f"{tmp_path}/data"]
    store = Store(spark, f"{tmp_path}/store")
    run_args = [
        "run",
        "--line",
        "outpatient_projections",
        "--store",
        store.root,
        *data_args,
        "--run-date",
    ]

    def ingest_auths(days):
        lines = (
            f"1,1,{day},{day:%Y%m},LAB,X,North,N1,10,{day}T00:00:00" for day in days
        )
        path = file("auths.csv", ",".join(column_names("outpatient_auths")), *lines)
        assert main(["ingest", "outpatient_auths", path, *data_args]) == 0

    def load_sheets(**sheets):
        for name, lines in sheets.items():
            assert (
                main(["load-sheet", name, file(f"{name}.csv", *lines), *data_args]) == 0
            )

    load_sheets(
        category=["code,mapped_to,fallback", "LAB,Lab,Blood"],
        subcategory=["code,mapped_to"],
        special_days=["event_date,kind"],
        outpatient=[
            f"{KEYS},period,figure",
            f"{BLOOD},202511,1",
            f"{BLOOD},202606,200",
        ],
        unit_price=[f"{KEYS},202606", f"{BLOOD},1", f"{BLOOD},3"],
        adjustment=["period,zone,category,figure", '202606,North,Lab,"0,5"'],
        conversion=[
            "category,subcategory,zone,period,figure",
            "Lab,Blood,North,202606,2",
        ],
    )
    ingest_auths([date(2025, 11, 3), *date_range("2026-05-01", "2026-06-16")])
    assert main([*run_args, "2026-06-17", "--complete-sync"]) == 0

    load_sheets(special_days=["event_date,kind", "25/6/2026,holiday"])
    ingest_auths(date_range("2026-05-01", "2026-06-17"))
    assert main([*run_args, "2026-06-18"]) == 0

    published_df = store.snapshots("outpatient_variance").read()
    metrics_df = published_df.selectExpr(
        "day(load_date)", "period", "actual", "projected", "valued_gap"
    )
    assert values(metrics_df) == [
        (17, "202511", 10, 10, 0),
        (17, "202606", 160, 300, 300),
        (18, "202511", 10, 10, 0),
        (18, "202606", 170, 291, 273),
    ]


def test_rezone_keeps_facts_and_targets_aligned(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "closecast")
    areas = [
        ("North", "A"),
        ("South", "A"),
        (None, "A"),
        ("North", "A "),
        ("North", None),
    ]
    data_dir = write_warehouse(
        tmp_path,
        outpatient_auths=[
            {"zone": zone, "subzone": subzone} for zone, subzone in areas
        ],
        subzone_plans=[{"sheet": "outpatient", "zone": "North", "subzone": "A"}],
        plan_grids=[
            {"sheet": "unit_price", "zone": "North", "subzone": "A", "p203001": "5"}
        ],
    )
    warehouse = Warehouse(spark, data_dir)
    schema = "subzone string, zone string"
    for _ in range(2):
        assert values(
            rezone(warehouse, create_df(spark, schema, [("A", "South")] * 2), warehouse)
        ) == [
            ("outpatient_auths", "A", "North", "South", 1),
            ("outpatient_auths", "A", "South", "South", 1),
            ("outpatient_auths", "A", None, None, 1),
            ("outpatient_auths", "A ", "North", "North", 1),
            ("outpatient_auths", None, "North", "North", 1),
            ("plan_grids", "A", "North", "South", 1),
            ("subzone_plans", "A", "North", "South", 1),
        ]
    assert "Rezoned outpatient_auths: 1 rows moved" in caplog.text
    assert set(values(orphan_zones(spark, data_dir), "subzone")) == {("A ",)}
    assert values(warehouse.raw_sheet("unit_price"), "zone", "p203001") == [
        ("South", "5")
    ]
    with pytest.raises(ValueError, match="several zones"):
        rezone(
            warehouse,
            create_df(spark, schema, [("A", "South"), ("A", "East")]),
            warehouse,
        )
