"""Daily orchestration: run all pipelines independently against a shared store."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.jobs import inpatient, monthly, outpatient, pharmacy, supply
from closecast.jobs.line import Line, RunContext
from closecast.operators.columns import union_by_name
from closecast.runtime import run_concurrently
from closecast.sinks.folder import JournaledFolder
from closecast.sinks.store import Store

LINES = {
    pipeline.name: pipeline
    for pipeline in (
        outpatient.LINE,
        pharmacy.LINE,
        supply.LINE,
        monthly.DISABILITY_PIPELINE,
        monthly.PROSTHESIS_PIPELINE,
        inpatient.PIPELINE,
    )
}


def run_pipelines(
    run: RunContext,
    pipelines: Iterable[Line] = LINES.values(),
    step: Callable[[Line, RunContext], dict[str, int] | None] = Line.run,
    resume: bool = False,
) -> dict[str, Exception]:
    """Run ``step`` for each pipeline concurrently and return any errors by pipeline name.

    A failing pipeline does not stop the others. Each pipeline's status is persisted in the store.
    With ``resume``, pipelines whose latest attempt for this run date published are skipped.
    """

    def run_pipeline(pipeline: Line) -> tuple[str, Exception | None]:
        journal = JournaledFolder(
            run.spark, f"{run.store.root}/runs/{run.as_of}/{pipeline.name}"
        )
        last_commit, failure = journal.latest(), None
        if not (resume and last_commit.state.get("published")):
            start_commit = journal.commit(last_commit, {"started": True})
            try:
                outcome = {"published": step(pipeline, run)}
            except Exception as error:
                outcome, failure = {"error": str(error)}, error
            journal.commit(start_commit, outcome)
        return pipeline.name, failure

    results = run_concurrently(
        run.spark, (partial(run_pipeline, pipeline) for pipeline in pipelines)
    )
    return {name: failure for name, failure in results if failure}


def snapshot_counts(
    store: Store, as_of: date, pipelines: Iterable[Line] = LINES.values()
) -> DataFrame:
    """Return the row count of each report's snapshot for ``as_of``."""
    return union_by_name(
        store.snapshots(report.name)
        .on(as_of)
        .agg(
            F.lit(pipeline.name).alias("line"),
            F.lit(report.name).alias("report"),
            F.lit(as_of).alias("load_date"),
            F.count("*").alias("row_count"),
        )
        for pipeline in pipelines
        for report in pipeline.reports
    )
