"""Snapshots of each run's published output, partitioned by run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.sinks.table import Table


class MissingColumnsError(ValueError):
    """Raised when a batch has columns that are missing from the history table."""


class Snapshots(Table):
    """A table with one partition per day, so date filters benefit from partition pruning.

    Supports schema evolution: new columns read as null on days written without them.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str = "load_date"):
        super().__init__(spark, path, day_column)
        self.day_column = day_column

    def days(self) -> dict[str, int]:
        """Return the row count of each saved day by ISO date, including empty days."""
        if row_counts := self.notes().get("days"):
            return row_counts
        return self._count_by_slice(self.read()) if self.slices() else {}

    def save(self, df: DataFrame, day: date) -> int:
        """Set the date column to ``day`` and overwrite that partition, even if ``df`` is empty."""
        snapshot_df = df.drop(self.day_column).select(
            F.lit(day).alias(self.day_column), "*"
        )
        partition = day.isoformat()
        row_counts = self.days()
        return self.replace_slices(
            [partition],
            snapshot_df,
            lambda count: {"days": row_counts | {partition: count}},
        )

    def on(self, day: date) -> DataFrame:
        """Read the snapshot for a single day."""
        return self.read([day.isoformat()])

    def between(self, start: date, end: date) -> DataFrame:
        """Read an inclusive date range without listing the files of other partitions."""
        return self.read(
            [day for day in self.slices() if str(start) <= day <= str(end)]
        )

    def copy_to(self, target: "Snapshots", overwrite: bool = True) -> list[str]:
        """Copy the days missing from ``target`` in a single commit, and return the copied days.

        With ``overwrite``, also copy days that have changed since they were last copied.
        """
        source_counts = self.days()
        folders = self.slices()
        target_counts = target.days()
        copied_folders = target.notes().get("copied", {})
        changed_days = (
            day
            for day in source_counts
            if overwrite and folders.get(day) != copied_folders.get(day)
        )
        if days := sorted(
            {*changed_days, *(source_counts.keys() - target_counts.keys())}
        ):
            metadata = {
                "days": target_counts | {day: source_counts[day] for day in days},
                "copied": copied_folders | {day: folders.get(day) for day in days},
            }
            target.replace_slices(days, self.read(days), metadata)
        return days


class HistoryTable(Snapshots):
    """Snapshots with a fixed schema, for consumers that depend on it."""

    def save(self, df: DataFrame, day: date) -> int:
        """Save a snapshot, rejecting new columns once the table contains data."""
        if self.slices():
            existing_columns = self.read([]).columns
            missing = [name for name in df.columns if name not in existing_columns]
            if missing:
                raise MissingColumnsError(
                    f"The history at {self.folder.path} lacks {missing}."
                )
        return super().save(df, day)
