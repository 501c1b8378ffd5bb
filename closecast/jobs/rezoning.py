"""Restate facts, targets and prices under each subzone's current zone after a rezoning."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.jobs import monthly, outpatient, pharmacy
from closecast.jobs.line import RunContext
from closecast.operators.aggregates import distinct_keys
from closecast.operators.columns import union_by_name
from closecast.operators.mapping import find_zone_mismatches, rezoned
from closecast.plans.quality import outpatient_findings, pharmacy_findings, log_findings
from closecast.runtime import run_concurrently, materialize
from closecast.sinks.serving import merge
from closecast.sinks.stage import IncrementalStage
from closecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ZONED_SHEETS = ["subzone_plans", "plan_grids"]
ZONED_TABLES = ["outpatient_auths", "pharmacy_auths", "monthly_auths", *ZONED_SHEETS]

DATED_STAGES = [outpatient.AUTHS_STAGE, pharmacy.AUTHS_STAGE]
MONTHLY_STAGES = [
    outpatient.OTHER_STAGE,
    monthly.DISABILITY_STAGE,
    monthly.PROSTHESIS_STAGE,
]


def rezone_store(
    run: RunContext, homes: DataFrame, tables: Sequence[str] = ZONED_SHEETS
) -> dict[str, int]:
    """Rezone a live store and return the number of rezoned rows per stage and table.

    ``homes`` maps subzones to their current zones. It is first upserted into the store's zone
    mapping, so later loads also rezone rows that still arrive with an old zone. The full history
    of each stage is then restated, along with the given ``tables`` in the data directory.
    Published snapshots are not modified.

    Each step replaces one table atomically and is idempotent, so an interrupted rezoning can be
    completed by rerunning. Logs a warning for areas that still lack targets or prices.
    """
    zones_table = run.store.zones()
    merge(zones_table, _validate_zone_mapping(homes), "upsert", ["subzone"])
    homes, warehouse = zones_table.read(), run.warehouse

    def restate_stage(stage: IncrementalStage) -> int:
        if mismatch_count := find_zone_mismatches(stage.read(), homes).count():
            stage.revise(partial(rezoned, homes=homes))
        return mismatch_count

    def restate_table(name: str) -> int:
        df = warehouse.known_before(None).with_further_columns(name).table(name)
        if mismatch_count := find_zone_mismatches(df, homes).count():
            warehouse.store_table(name, rezoned(df, homes))
        return mismatch_count

    stages = {name: run.store.dated_stage(name) for name in DATED_STAGES}
    stages |= {name: run.store.monthly_stage(name) for name in MONTHLY_STAGES}
    stages = {name: stage for name, stage in stages.items() if stage.exists()}
    steps = {
        f"stage/{name}": partial(restate_stage, stage) for name, stage in stages.items()
    }
    steps |= {
        name: partial(restate_table, name) for name in tables if warehouse.has(name)
    }
    rezoned_counts = dict(zip(steps, run_concurrently(run.spark, steps.values())))
    for name, row_count in rezoned_counts.items():
        log.info("Rezoned %s: %d rows moved", name, row_count)

    if all(map(warehouse.has, ZONED_SHEETS)):
        for name, run_checks in zip(
            DATED_STAGES, [outpatient_findings, pharmacy_findings]
        ):
            if name in stages:
                log_findings(
                    run_checks(
                        warehouse.replacing(**{f"{name}_auths": stages[name].read()})
                    )
                )
    return rezoned_counts


def rezone(source: Warehouse, homes: DataFrame, target: Warehouse) -> DataFrame:
    """Rezone the ``source`` tables and write them to ``target``, which may be the same warehouse.

    ``homes`` maps each ``subzone`` to its current ``zone``. Rows are rezoned regardless of date or
    sheet. Returns the written row counts by table, subzone, original zone and zone.

    Intended for reports built directly from a data directory. If daily runs have staged its facts,
    use ``rezone_store`` instead, or the targets will no longer match the staged history.
    """
    homes = _validate_zone_mapping(homes)
    jobs = (partial(_restate, source, homes, target, name) for name in ZONED_TABLES)
    return union_by_name(run_concurrently(source.spark, jobs))


def _validate_zone_mapping(homes: DataFrame) -> DataFrame:
    homes = materialize(distinct_keys(homes, ["subzone", "zone"]))
    if conflict := homes.groupBy("subzone").count().filter("count > 1").first():
        raise ValueError(
            f"The subzone {conflict.subzone!r} is listed under several zones."
        )
    return homes


def _restate(
    source: Warehouse, homes: DataFrame, target: Warehouse, name: str
) -> DataFrame:
    target.store_table(
        name, rezoned(source.with_further_columns(name).table(name), homes)
    )
    stored_df = target.with_further_columns(name).table(name)
    grouped = stored_df.groupBy(
        F.lit(name).alias("table_name"), "subzone", "original_zone", "zone"
    )
    summary = materialize(grouped.agg(F.count("*").alias("row_count")))
    rezoned_count = (
        summary.filter("zone != original_zone").agg(F.sum("row_count")).first()[0]
    )
    log.info("Rezoned %s: %d rows moved", name, rezoned_count or 0)
    return summary
