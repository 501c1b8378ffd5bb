"""Entry points, logging and run summaries shared by the six pipelines.

Messages go to the ``closecast`` logger. Attach a handler to forward them to chat or a pager.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.numbers import as_double, total
from closecast.operators.columns import parse_numbers, union_by_name
from closecast.operators.mapping import rezoned
from closecast.plans.quality import log_findings
from closecast.runtime import run_concurrently, new_scratch_path
from closecast.sinks.store import ReportSpec, Store
from closecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ReportResults = Iterator[tuple[ReportSpec, DataFrame]]


@dataclass(frozen=True)
class RunContext:
    """Configuration for a daily run.

    ``complete_sync`` loads all history instead of the last six months, and ``skip`` lists
    destinations not to write to. With ``append_late``, a staged day or month partition that has
    only gained rows is appended to instead of rewritten.
    """

    warehouse: Warehouse
    store: Store
    as_of: date
    complete_sync: bool = False
    skip: Collection[str] = ()
    append_late: bool = False

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        as_of: date,
        store_dir: str | None = None,
    ) -> RunContext:
        """Create a context that writes to ``store_dir``, or to a new scratch store if omitted."""
        store = Store(spark, store_dir or new_scratch_path(spark, "store"))
        return cls(Warehouse(spark, data_dir), store, as_of)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def in_current_zones(self, df: DataFrame) -> DataFrame:
        """Apply the store's latest zone mapping, if any, to incoming rows."""
        zones = self.store.zones()
        return (
            rezoned(df, zones.read())
            if "subzone" in df.columns and zones.exists()
            else df
        )


@dataclass(frozen=True)
class Line:
    """Pipeline for one line of business: loads staging tables, builds reports and checks inputs.

    Every write overwrites a whole dataset or one daily partition, so all steps are idempotent.
    ``staged`` gives ``build`` and ``check`` a warehouse in which stored tables override the inputs.
    """

    name: str
    reports: Sequence[ReportSpec]
    load: Callable[[RunContext], None]
    build: Callable[[RunContext], ReportResults]
    check: Callable[[RunContext], DataFrame] | None = None
    staged: Callable[[RunContext], Warehouse] | None = None

    def run(self, run: RunContext) -> dict[str, int]:
        """Load the staging tables, then publish the reports."""
        self.stage(run)
        return self.publish(run)

    def stage(self, run: RunContext) -> None:
        """Refresh the pipeline's staging tables from the warehouse."""
        with self._reporting_failure("Staging", run):
            self.load(run)

    def publish(self, run: RunContext) -> dict[str, int]:
        """Publish all reports from the staging tables and return their row counts.

        Reports are published concurrently, each starting as soon as it is built.
        """
        row_counts = {}

        def publish_report(report: ReportSpec, df: DataFrame) -> None:
            row_counts[report.name] = run.store.publish(report, df, run.as_of, run.skip)

        def generate_tasks() -> Iterator[Callable[[], None]]:
            staged_run = (
                replace(run, warehouse=self.staged(run)) if self.staged else run
            )
            if self.check:
                yield lambda: log_findings(self.check(staged_run))
            for report, df in self.build(staged_run):
                yield partial(publish_report, report, df)

        with self._reporting_failure("Publishing", run):
            run_concurrently(run.spark, generate_tasks())
        summary = ", ".join(
            f"{name} {count} rows" for name, count in sorted(row_counts.items())
        )
        log.info("Published %s for %s: %s", self.name, run.as_of, summary)
        return row_counts

    def show(self, run: RunContext) -> None:
        """Set the exports and serving tables to the data published for the run date."""
        with self._reporting_failure("Showing", run):
            tasks = (
                partial(run.store.show, report, run.as_of, run.skip)
                for report in self.reports
            )
            run_concurrently(run.spark, tasks)

    def control_totals(self, store: Store) -> DataFrame:
        """Return the row count and control total of every report at each destination."""
        summary_dfs = []
        for report in self.reports:
            for destination in report.destinations:
                df = parse_numbers(store.read(destination, report.name), report.control)
                summary_dfs.append(
                    df.agg(
                        F.lit(report.name).alias("report"),
                        F.lit(destination).alias("destination"),
                        F.count("*").alias("row_count"),
                        as_double(total(report.control)).alias("control_total"),
                    )
                )
        return union_by_name(summary_dfs)

    @contextmanager
    def _reporting_failure(self, step: str, run: RunContext) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            log.error("%s %s for %s failed: %s", step, self.name, run.as_of, error)
            raise
