"""Inpatient pipeline: publish stays and surgeries and append both to their history tables."""

from functools import partial

from closecast.jobs.line import Line, ReportResults, RunContext
from closecast.plans import inpatient
from closecast.runtime import run_concurrently
from closecast.sinks.store import APPEND_DESTINATIONS, ReportSpec

STAYS_STAGE = "inpatient_stays"
SURGERIES_STAGE = "inpatient_surgeries"

STAYS = ReportSpec("inpatient_stays", control="days", order_by=["period"], stored=True)
SURGERIES = ReportSpec(
    "inpatient_surgeries", control="valued_amount", order_by=["period"], stored=True
)
STAYS_HISTORY = ReportSpec(
    "inpatient_stays_history",
    control="days",
    destinations=APPEND_DESTINATIONS,
    stored=True,
)
SURGERIES_HISTORY = ReportSpec(
    "inpatient_surgeries_history",
    control="valued_amount",
    destinations=APPEND_DESTINATIONS,
    stored=True,
)


def _load(run: RunContext) -> None:
    extracts = {
        STAYS_STAGE: inpatient.build_stays_report(run.warehouse),
        SURGERIES_STAGE: inpatient.build_surgeries_report(run.warehouse),
    }
    write_tasks = (
        partial(run.store.stage(name).replace, df) for name, df in extracts.items()
    )
    run_concurrently(run.spark, write_tasks)


def _build_reports(run: RunContext) -> ReportResults:
    stays_df = run.store.stage(STAYS_STAGE).read()
    surgeries_df = run.store.stage(SURGERIES_STAGE).read()
    yield STAYS, stays_df
    yield SURGERIES, surgeries_df
    yield STAYS_HISTORY, stays_df
    yield SURGERIES_HISTORY, surgeries_df


PIPELINE = Line(
    "inpatient",
    [STAYS, SURGERIES, STAYS_HISTORY, SURGERIES_HISTORY],
    _load,
    _build_reports,
)
