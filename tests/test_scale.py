"""Tests for cluster performance and safety: scans, shuffles, skew and materialization."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from closecast.operators import joins
from closecast.operators.mapping import find_zone_mismatches, rezoned
from closecast.plans import outpatient, pharmacy, projections, supply, variance
from closecast.runtime import (
    run_concurrently,
    materialize,
    materialized_briefly,
    new_scratch_path,
    settings,
    replace_materialized,
)
from closecast.sources.schemas import column_names
from tests.support import plan_of, recorded_writes


def find_table_scans(table, plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if f"{table}.parquet" in line
    ]


def count_table_reads(table, df):
    """Count reads of an authorisations table in the optimised plan, including subqueries."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    columns_pattern = r"#\d+L?,".join(column_names(table))
    return len(re.findall(rf"Relation \[{columns_pattern}", plan))


@pytest.fixture(autouse=True)
def plans_in_full(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.fixture
def written():
    with recorded_writes() as steps:
        yield steps


def test_daily_report_scans_once_with_column_pruning_and_date_pushdown(
    spark, sample_dir
):
    report_df = outpatient.outpatient_daily(spark, sample_dir)
    report_df.collect()
    plan = plan_of(report_df)
    assert re.search(
        r"ReusedExchange \[category#\d+, subcategory#\d+, event_date", plan
    )
    scan = find_table_scans("outpatient_auths", [plan])[0]
    assert "GreaterThanOrEqual(event_date,2026-09-21)" in scan
    assert (
        "struct<event_date:string,src_category:string,src_subcategory:string,qty:bigint>"
        in scan
    )


def test_rezoning_with_large_mapping_does_not_shuffle_facts(spark):
    exprs = "hex(xxhash64(id)) AS subzone", "string(id % 6) AS zone"
    subzones_df = spark.range(120_000).selectExpr(*exprs)
    mapping_df = materialize(subzones_df)
    facts_df = subzones_df.selectExpr("subzone", "'0' AS zone")
    assert not joins.is_small(mapping_df)
    for df in (
        rezoned(facts_df, mapping_df).filter("zone != '0'"),
        find_zone_mismatches(facts_df, mapping_df),
    ):
        assert df.count() == 100_000 and "Exchange hashpartitioning" not in plan_of(df)


def test_hierarchy_mapping_does_not_shuffle(spark, sample_dir):
    assert "Exchange hashpartitioning" not in plan_of(
        outpatient.map_hierarchy(spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (outpatient.outpatient_variance, "outpatient_auths"),
        (pharmacy.pharmacy_volume, "pharmacy_auths"),
        (pharmacy.pharmacy_amount, "pharmacy_auths"),
        (pharmacy.pharmacy_spend_outlook, "pharmacy_auths"),
        (supply.supply_general, "supply_auths"),
        (supply.supply_drugstore, "supply_auths"),
    ],
)
def test_fact_table_is_scanned_once(spark, sample_dir, written, report, table):
    steps = [report(spark, sample_dir), *written]
    assert sum(count_table_reads(table, step) for step in steps) == 1


def test_volume_report_prunes_amount_column(spark, sample_dir, written):
    pharmacy.pharmacy_volume(spark, sample_dir)
    [scan] = find_table_scans("pharmacy_auths", map(plan_of, written))
    assert "qty" in scan and "amount" not in scan


def test_supply_run_rate_pushes_down_period_filter(spark, sample_dir, written):
    supply.supply_daily(spark, sample_dir)
    [scan] = find_table_scans("supply_auths", map(plan_of, written))
    assert "And(GreaterThanOrEqual(period,202610),LessThan(period,202611))" in scan


def test_variance_shuffles_volumes_and_prices_once_each(spark, sample_dir):
    report_df = outpatient.outpatient_variance(spark, sample_dir)
    report_df.collect()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_of(report_df))
    shuffle_keys = [re.sub(r"#\d+", "", shuffle) for shuffle in shuffles]
    assert shuffle_keys == ["category, subcategory, zone, subzone"] * 2


def test_replayed_runs_share_one_fact_table_scan(spark, sample_dir, written):
    projections.projection_drift(spark, sample_dir)
    assert len(find_table_scans("outpatient_auths", map(plan_of, written))) == 1


def test_top_overruns_scans_once_and_limits_before_shuffle(spark, sample_dir, written):
    plan = plan_of(variance.top_overruns(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert (
        len(find_table_scans("outpatient_auths", [plan, *map(plan_of, written)])) == 1
    )


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", -1)
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS code"
    )
    lookup_df = (
        spark.range(90_000).selectExpr("id % 45000 AS code").groupBy("code").count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup(facts_df, lookup_df, ["code"])
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_temporary_materialization_deletes_only_its_own_files(spark):
    source_df = materialize(spark.range(3))
    with materialized_briefly(spark, source_df) as temp_df:
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert source_df.count() == 3


def test_replace_materialized_deletes_only_superseded_scratch_table(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    scratch_df = replace_materialized(source_df, source_df.filter("id > 0"))
    files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
    assert replace_materialized(scratch_df, scratch_df.filter("id > 1")).count() == 1
    assert files and not any(file.exists() for file in files) and source_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
