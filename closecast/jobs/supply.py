"""Supply job: stage three extracts, classify spend, forecast the month and publish."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closecast.domain import RUN_DATE
from closecast.jobs.line import Line, ReportResults, RunContext
from closecast.jobs.sync import MonthlyFacts
from closecast.operators.columns import cast_to_double
from closecast.plans import supply
from closecast.runtime import run_concurrently, materialize
from closecast.sinks.store import ReportSpec

ORDERS_STAGE = "supply"
CURRENT_STAGE = "supply_current"
CREDIT_STAGE = "credit_notes"
ORDERS = MonthlyFacts(ORDERS_STAGE, supply.orders)
CREDITS = MonthlyFacts(CREDIT_STAGE, supply.credit_notes)

GENERAL = ReportSpec(
    "supply_general", control="projected_amount", order_by=["row_no"], stored=True
)
DAILY = ReportSpec(
    "supply_daily",
    control="cum_projected",
    order_by=["event_date", "origin"],
    snapshot_only=["projected_amount"],
    stored=True,
)
CREDIT_NOTES = ReportSpec("supply_credit_notes", control="credit_amount", stored=True)
DRUGSTORE = ReportSpec(
    "supply_drugstore", control="projected_amount", order_by=["period"]
)


def _load(run: RunContext) -> None:
    current_orders = supply.load_current_drugstore_orders(run.warehouse, run.as_of)
    sync_steps = [partial(facts.sync, run) for facts in (ORDERS, CREDITS)]
    run_concurrently(
        run.spark,
        [*sync_steps, partial(run.store.stage(CURRENT_STAGE).replace, current_orders)],
    )


def _build_reports(run: RunContext) -> ReportResults:
    orders, current_orders, credit_notes = (
        run.store.stage(name).read()
        for name in (ORDERS_STAGE, CURRENT_STAGE, CREDIT_STAGE)
    )
    warehouse = run.warehouse.replacing(supply_auths=orders, credit_notes=credit_notes)
    yield CREDIT_NOTES, cast_to_double(credit_notes, "credit_amount")

    daily = materialize(
        supply.build_daily_report(
            warehouse, supply.aggregate_daily_spend(current_orders), run.as_of
        )
    )
    yield DAILY, daily

    order_totals = supply.aggregate_orders(warehouse, run.as_of)
    spend = materialize(
        supply.compute_spend_by_target(warehouse, order_totals, daily, run.as_of)
    )
    yield GENERAL, supply.build_general_report(spend)
    yield DRUGSTORE, supply.drugstore(warehouse, spend)


LINE = Line("supply", [GENERAL, DAILY, CREDIT_NOTES, DRUGSTORE], _load, _build_reports)


def supply_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the supply job end to end and return the control totals of its output."""
    run = RunContext.over(spark, data_dir, as_of, store_dir)
    LINE.run(run)
    return LINE.control_totals(run.store)
