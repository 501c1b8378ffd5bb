"""Disability and prosthesis pipelines: each stages one extract and publishes a monthly report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecast.domain import AREA_KEYS, RUN_DATE
from closecast.jobs.line import Line, ReportResults, RunContext
from closecast.jobs.sync import MonthlyFacts
from closecast.plans import monthly
from closecast.sinks.store import ReportSpec

DISABILITY_STAGE = "disability"
PROSTHESIS_STAGE = "prosthesis"
DISABILITY_ORDERS = MonthlyFacts(DISABILITY_STAGE, monthly.disability_orders)
PROSTHESIS_ORDERS = MonthlyFacts(PROSTHESIS_STAGE, monthly.prosthesis_orders)

DISABILITY_KEYS = ["service_category", *AREA_KEYS, "period"]
PROSTHESIS_KEYS = [*AREA_KEYS, "period", "origin"]

DISABILITY = ReportSpec(
    "disability_monthly", "qty", order_by=DISABILITY_KEYS, keys=DISABILITY_KEYS
)
PROSTHESIS = ReportSpec(
    "prosthesis_monthly", "amount", order_by=PROSTHESIS_KEYS, keys=PROSTHESIS_KEYS
)


def _build_disability(run: RunContext) -> ReportResults:
    orders_df = run.store.stage(DISABILITY_STAGE).read()
    yield DISABILITY, monthly.disability(
        orders_df, run.warehouse.codes("service"), run.as_of
    )


def _build_prosthesis(run: RunContext) -> ReportResults:
    yield PROSTHESIS, monthly.prosthesis(
        run.store.stage(PROSTHESIS_STAGE).read(), run.as_of
    )


DISABILITY_PIPELINE = Line(
    "disability", [DISABILITY], DISABILITY_ORDERS.sync, _build_disability
)
PROSTHESIS_PIPELINE = Line(
    "prosthesis", [PROSTHESIS], PROSTHESIS_ORDERS.sync, _build_prosthesis
)


def disability_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the disability pipeline end to end and return the published snapshot."""
    run = RunContext.over(spark, data_dir, as_of, store_dir)
    DISABILITY_PIPELINE.run(run)
    return run.store.snapshots(DISABILITY.name).on(as_of).drop("load_date")


def prosthesis_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the prosthesis pipeline end to end and return the published snapshot."""
    run = RunContext.over(spark, data_dir, as_of, store_dir)
    PROSTHESIS_PIPELINE.run(run)
    return run.store.snapshots(PROSTHESIS.name).on(as_of).drop("load_date")
