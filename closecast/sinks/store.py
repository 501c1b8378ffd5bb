"""The storage root shared by all lines for staging data and publishing reports."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.numbers import total
from closecast.runtime import materialize
from closecast.sinks import backup, retention
from closecast.sinks.bucketed import BucketedTable
from closecast.sinks.export import CsvExport
from closecast.sinks.folder import JournaledFolder
from closecast.sinks.serving import ServingTable
from closecast.sinks.snapshots import HistoryTable, Snapshots
from closecast.sinks.stage import DatedStage, MonthlyStage, Stage
from closecast.sinks.sums import MonthlyAggregates
from closecast.sinks.table import Table

log = logging.getLogger(__name__)

STAGE = "stage"
EXPORT = "export"
HISTORY = "history"
SNAPSHOT = "snapshot"
SERVING = "serving"
DESTINATIONS = (EXPORT, HISTORY, SNAPSHOT, SERVING)

# Destinations by write mode: each run either overwrites the report or appends to it.
OVERWRITE_DESTINATIONS = (EXPORT, SNAPSHOT, SERVING)
APPEND_DESTINATIONS = (HISTORY, SNAPSHOT)


@dataclass(frozen=True)
class ReportSpec:
    """Publishing configuration for a report.

    ``control`` is the column summed as a control total to reconcile destinations. ``stored`` means
    the rows come directly from a table, so rereading them per destination is cheap. Reports that
    grow with the business set ``keys``, which are used to partition the serving table.
    """

    name: str
    control: str
    destinations: Sequence[str] = OVERWRITE_DESTINATIONS
    order_by: Sequence[str] = ()
    snapshot_only: Sequence[str] = ()
    history_day: str = "load_date"
    stored: bool = False
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Store:
    """A collection of datasets laid out as ``<root>/<stage or destination>/<name>``.

    Fact stages reject loads that would lose more than the fraction ``max_loss`` of restated rows.
    """

    spark: SparkSession
    root: str
    max_loss: float = 1.0

    def stage(self, name: str) -> Stage:
        return Stage(self.spark, f"{self.root}/{STAGE}/{name}")

    def dated_stage(self, name: str) -> DatedStage:
        return DatedStage(self.spark, f"{self.root}/{STAGE}/{name}", self.max_loss)

    def monthly_stage(self, name: str) -> MonthlyStage:
        return MonthlyStage(self.spark, f"{self.root}/{STAGE}/{name}", self.max_loss)

    def sums(
        self, name: str, keys: Sequence[str], measures: Sequence[str]
    ) -> MonthlyAggregates:
        return MonthlyAggregates(
            self.dated_stage(name), f"{self.root}/sums/{name}", keys, measures
        )

    def bucketed_sheet(self, name: str, keys: Sequence[str]) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/sheets/{name}", keys)

    def zones(self) -> Table:
        """Return the table that maps each rezoned ``subzone`` to its current ``zone``."""
        return Table(self.spark, f"{self.root}/{backup.ZONES}")

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, f"{self.root}/{EXPORT}/{name}")

    def history(self, name: str, day_column: str = "load_date") -> HistoryTable:
        return HistoryTable(self.spark, f"{self.root}/{HISTORY}/{name}", day_column)

    def snapshots(self, name: str) -> Snapshots:
        return Snapshots(self.spark, f"{self.root}/{SNAPSHOT}/{name}")

    def serving(self, name: str) -> ServingTable:
        return ServingTable(self.spark, f"{self.root}/{SERVING}/{name}")

    def names(self, kind: str) -> list[str]:
        """List the datasets in a destination or the staging area."""
        return JournaledFolder(self.spark, self.root).children(kind)

    def read(self, destination: str, name: str) -> DataFrame:
        """Read all rows of a report from a destination."""
        return self._dataset(destination, name).read()

    def publish(
        self, report: ReportSpec, df: DataFrame, as_of: date, skip: Collection[str] = ()
    ) -> int:
        """Compute a report once, write it to its destinations and return its row count.

        The export and the serving table can be skipped. The serving table is written last, and a
        failure there only logs a warning because the snapshot is already committed.
        """
        name = report.name
        destinations = set(report.destinations) - set(skip)
        if len(destinations) > 1 and not report.stored:
            df = materialize(df)
        public_df = df.drop(*report.snapshot_only)
        if EXPORT in destinations:
            self.export(name).replace(public_df, report.order_by)
        if HISTORY in destinations:
            self.history(name, report.history_day).save(public_df, as_of)
        row_count = self.snapshots(name).save(df, as_of)
        if SERVING in destinations:
            self._serve(report, public_df)
        return row_count

    def show(self, report: ReportSpec, day: date, skip: Collection[str] = ()) -> None:
        """Republish a report's export and serving table from the given day's snapshot."""
        destinations = set(report.destinations) - set(skip)
        public_df = (
            self.snapshots(report.name).on(day).drop("load_date", *report.snapshot_only)
        )
        if EXPORT in destinations:
            self.export(report.name).replace(public_df, report.order_by)
        if SERVING in destinations:
            self._serve(report, public_df)

    def published_days(self, report: ReportSpec) -> set[date]:
        """Return the dates present in both a report's snapshots and its history, if it has one."""
        days = self.snapshots(report.name).days().keys()
        if HISTORY in report.destinations:
            days &= self.history(report.name, report.history_day).days().keys()
        return set(map(date.fromisoformat, days))

    def back_up(self, backup_root: str) -> Store:
        """Copy snapshots, histories and zones to a separate store, as they cannot be recomputed."""
        tables = [
            f"{kind}/{name}"
            for kind in APPEND_DESTINATIONS
            for name in self.names(kind)
        ]
        backup.back_up(self.spark, self.root, tables, backup_root)
        return Store(self.spark, backup_root)

    def restore(self, backup_root: str) -> list[date]:
        """Restore missing data from a backup and return the restored dates."""
        return backup.restore(self.spark, backup_root, self.root)

    def superseded(self, grace_period: timedelta = timedelta(0)) -> list[str]:
        """List the folders superseded at least ``grace_period`` ago, across all tables."""
        return [
            version.path
            for version in retention.find_superseded_versions(
                self.spark, self.root, grace_period
            )
        ]

    def expire(self, grace_period: timedelta) -> retention.Expiry:
        """Report versions superseded at least ``grace_period`` ago; delete this process's own."""
        return retention.expire(self.spark, self.root, grace_period)

    def usage(self, kind: str, name: str, control_column: str) -> DataFrame:
        """Return one row: the live row count and control total, and the row count of all files."""
        dataset = self._dataset(kind, name)
        summary_df = dataset.read().agg(
            F.lit(kind).alias("dataset"),
            F.count("*").alias("row_count"),
            total(control_column).alias("control_total"),
        )
        return summary_df.withColumn(
            "stored_rows", dataset.read_all_copies().agg(F.count("*")).scalar()
        )

    def _serve(self, report: ReportSpec, df: DataFrame) -> None:
        try:
            self.serving(report.name).publish(df, keys=report.keys)
        except Exception:
            log.warning(
                "The serving table %s keeps its old rows", report.name, exc_info=True
            )

    def _dataset(self, kind: str, name: str) -> Table | CsvExport:
        factories = {
            STAGE: self.stage,
            EXPORT: self.export,
            HISTORY: self.history,
            SNAPSHOT: self.snapshots,
            SERVING: self.serving,
        }
        return factories[kind](name)
