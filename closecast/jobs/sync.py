"""Load stages in full or incrementally over the last six months."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closecast.functions.periods import restatement_cutoff
from closecast.jobs.line import RunContext
from closecast.operators.filters import filter_date_range, lookback_start
from closecast.sinks.stage import DatedStage, MonthlyStage
from closecast.sinks.store import Store
from closecast.sinks.sums import MonthlyAggregates
from closecast.sources.warehouse import Warehouse

Extract = Callable[[Warehouse], DataFrame]


@dataclass(frozen=True)
class DailyFacts:
    """A stage of daily facts whose reports sum ``measures`` by period, day and ``keys``."""

    name: str
    extract: Extract
    keys: Sequence[str]
    measures: Sequence[str]

    def stage(self, store: Store) -> DatedStage:
        return store.dated_stage(self.name)

    def sync(self, run: RunContext) -> None:
        """Restate the stage's recent months, or all of it in a complete sync."""
        stage = self.stage(run.store)
        source_df = self.extract(run.warehouse)
        if run.complete_sync:
            stage.sync(run.in_current_zones(source_df))
        else:
            cutoff = restatement_cutoff(run.as_of)
            batch = run.in_current_zones(filter_date_range(source_df, since=cutoff))
            stage.restate(batch, cutoff, run.append_late)

    def backfill(
        self, run: RunContext, first_period: str, last_period: str
    ) -> dict[str, int]:
        """Reload a range of periods and return the row count per period."""
        source_df = run.in_current_zones(self.extract(run.warehouse))
        return self.stage(run.store).backfill(source_df, first_period, last_period)

    def sums(self, run: RunContext) -> MonthlyAggregates:
        return run.store.sums(self.name, self.keys, self.measures)

    def for_reports(self, run: RunContext) -> DataFrame:
        """Return staged rows for the forecast lookback window and aggregates for other months."""
        aggregates = self.sums(run)
        window_start = lookback_start(run.as_of)
        aggregates.refresh(window_start)
        return aggregates.facts(window_start)


@dataclass(frozen=True)
class MonthlyFacts:
    """A stage of facts partitioned by period and fully extracted from the warehouse on each run."""

    name: str
    extract: Extract

    def stage(self, store: Store) -> MonthlyStage:
        return store.monthly_stage(self.name)

    def sync(self, run: RunContext) -> None:
        """Sync the stage to match the full extract, writing only the months that have changed."""
        source_df = run.in_current_zones(self.extract(run.warehouse))
        self.stage(run.store).sync(source_df, run.append_late and not run.complete_sync)
