"""Outpatient pipeline: restate, map, validate, forecast, allocate, value and publish."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.domain import (
    AREA_KEYS,
    HISTORY_START,
    PLAN_KEYS,
    RUN_DATE,
    SERIES_AREA_KEYS,
)
from closecast.functions.numbers import total
from closecast.functions.periods import last_closed_period, period_of
from closecast.jobs.line import Line, ReportResults, RunContext
from closecast.jobs.sync import DailyFacts, MonthlyFacts
from closecast.operators.columns import union_by_name
from closecast.plans import outpatient
from closecast.plans.quality import check_multipliers, outpatient_findings
from closecast.runtime import run_concurrently, materialize
from closecast.sinks.store import ReportSpec
from closecast.sources.warehouse import Warehouse

AUTHS_STAGE = "outpatient"
OTHER_STAGE = "outpatient_other"

# Aggregate by source code so that code mapping changes also apply to pre-aggregated months.
AUTHS = DailyFacts(
    AUTHS_STAGE,
    lambda warehouse: warehouse.table("outpatient_auths"),
    keys=["src_category", "src_subcategory", *AREA_KEYS],
    measures=["qty"],
)
OTHER_SERVICES = MonthlyFacts(OTHER_STAGE, outpatient.other_services)

# Sheets that grow with the number of areas and are joined on the series and area keys.
LARGE_SHEETS = ["outpatient", "unit_price"]

DAILY = ReportSpec(
    "outpatient_daily",
    control="cum_projected",
    order_by=["category", "event_date", "subcategory"],
)
VARIANCE = ReportSpec(
    "outpatient_variance", "valued_gap", order_by=PLAN_KEYS, stored=True, keys=PLAN_KEYS
)
VALUATION = ReportSpec(
    "outpatient_valuation",
    "projected_value",
    order_by=PLAN_KEYS,
    stored=True,
    keys=PLAN_KEYS,
)
OTHER = ReportSpec("outpatient_other", control="qty", stored=True)


def sync(run: RunContext) -> None:
    """Refresh the authorisations staging table."""
    AUTHS.sync(run)


def backfill(run: RunContext, first_period: str, last_period: str) -> dict[str, int]:
    """Reload a range of periods and return the row count of each."""
    return AUTHS.backfill(run, first_period, last_period)


def with_bucketed_sheets(run: RunContext) -> Warehouse:
    """Return a warehouse with bucketed copies of targets and prices for shuffle-free joins."""

    def load_bucketed_sheet(name: str) -> DataFrame:
        return run.store.bucketed_sheet(name, SERIES_AREA_KEYS).of(
            run.warehouse.raw_sheet(name)
        )

    bucketed_dfs = run_concurrently(
        run.spark, (partial(load_bucketed_sheet, name) for name in LARGE_SHEETS)
    )
    return run.warehouse.replacing_sheets(**dict(zip(LARGE_SHEETS, bucketed_dfs)))


def _load(run: RunContext) -> None:
    run_concurrently(run.spark, [partial(sync, run), partial(OTHER_SERVICES.sync, run)])


def _get_staged_warehouse(run: RunContext) -> Warehouse:
    tasks = [partial(AUTHS.for_reports, run), partial(with_bucketed_sheets, run)]
    facts_df, warehouse = run_concurrently(run.spark, tasks)
    return warehouse.replacing(outpatient_auths=facts_df)


def _run_quality_checks(run: RunContext) -> DataFrame:
    return union_by_name(
        [outpatient_findings(run.warehouse), check_multipliers(run.warehouse)]
    )


def _build_projections(run: RunContext) -> ReportResults:
    warehouse, as_of = run.warehouse, run.as_of
    aggregated_df = outpatient.aggregate_facts(warehouse, as_of)
    yield DAILY, outpatient.build_daily_report(
        warehouse, outpatient.by_day(aggregated_df), as_of
    )

    allocation_df = outpatient.build_allocation(warehouse, aggregated_df, as_of)
    priced_df = materialize(outpatient.rates(warehouse).applied_to(allocation_df))
    yield VARIANCE, outpatient.build_variance_report(priced_df, as_of)
    yield VALUATION, outpatient.build_valuation_report(priced_df, as_of)


def _build_reports(run: RunContext) -> ReportResults:
    yield OTHER, run.store.stage(OTHER_STAGE).read()
    yield from _build_projections(run)


PROJECTIONS = [DAILY, VARIANCE, VALUATION]
LINE = Line(
    "outpatient",
    [*PROJECTIONS, OTHER],
    _load,
    _build_reports,
    _run_quality_checks,
    _get_staged_warehouse,
)

# Pipeline variant without the other services, for data directories with only the daily extract.
PROJECTION_LINE = Line(
    "outpatient_projections",
    PROJECTIONS,
    sync,
    _build_projections,
    _run_quality_checks,
    _get_staged_warehouse,
)


def outpatient_period_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the closed months and return the staged row count and volume of each.

    Closed months are leaving the restatement window, so this captures their remaining late rows.
    """
    run = RunContext.over(spark, data_dir, as_of, store_dir)
    row_counts = backfill(run, period_of(HISTORY_START), last_closed_period(as_of))
    staged_df = run.store.dated_stage(AUTHS_STAGE).booked_in(row_counts)
    return staged_df.groupBy("period").agg(
        F.count("*").alias("row_count"), total("qty").alias("qty")
    )


def stored_plan_valuation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the monetary value of every outpatient target from the store's bucketed sheets.

    Once the bucketed copies exist, neither targets nor prices are shuffled until a sheet changes.
    """
    run = RunContext.over(spark, data_dir, RUN_DATE, store_dir)
    return outpatient.build_plan_valuation(with_bucketed_sheets(run))
