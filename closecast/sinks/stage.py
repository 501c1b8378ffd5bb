"""Staging tables: persisted copies of warehouse reports, used to build downstream reports."""

from __future__ import annotations

import heapq
import json
import logging
import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closecast.functions.cells import strip
from closecast.functions.periods import period_range
from closecast.operators.aggregates import (
    DIGEST_MODULUS,
    combine_digest_parts,
    aggregate_digest_parts,
    hash_row,
)
from closecast.operators.changes import diff_rows
from closecast.operators.columns import fill_zero, parse_dates, union_by_name
from closecast.operators.joins import with_group_values
from closecast.runtime import scanning_in_many_tasks
from closecast.sinks.folder import NotWrittenError
from closecast.sinks.retention import total_size
from closecast.sinks.table import (
    MAX_FOLDERS,
    NULL_PARTITION,
    CommitMetadata,
    Table,
    by_period,
)

log = logging.getLogger(__name__)

# Approximate row limit per write task, since each task sorts its output in memory. Larger
# partitions are split across multiple files and tasks.
ROWS_PER_FILE = 1_000_000

# Skip corrupt or missing files instead of failing the scan.
TOLERANT_READ_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}


class NotStagedError(NotWrittenError):
    """The stage has never been loaded, or has never had a full sync."""


class UnstableInputError(RuntimeError):
    """The input changed during a load. The stage is left unchanged."""


class ExcessiveRowLossError(RuntimeError):
    """A load would remove too many rows, suggesting a truncated extract. Nothing was written."""


@dataclass(frozen=True)
class PartitionStats:
    """A partition's row counts per period and its digest, available without a file scan."""

    periods: Mapping[str, int] = field(default_factory=dict)
    digest: int = 0

    @property
    def rows(self) -> int:
        return sum(self.periods.values())

    def __add__(self, other: PartitionStats) -> PartitionStats:
        periods = Counter(self.periods) + Counter(other.periods)
        return PartitionStats(
            dict(periods), (self.digest + other.digest) % DIGEST_MODULUS
        )


StatsByPartition = dict[str, PartitionStats]


@dataclass(frozen=True)
class LoadResult:
    """Metrics for a single load.

    ``removed`` counts the rows replaced by the input, and ``staged`` the total after the load.
    ``written`` counts the rows physically written, and ``changed_slices`` the changed partitions.
    """

    removed: int
    staged: int
    changed_slices: int
    written: int


class Stage(Table):
    """A staging table that raises an actionable error if read before its first load."""

    def _state(self) -> dict:
        try:
            return super()._state()
        except NotWrittenError:
            message = (
                f"Nothing is staged at {self.folder.path}. Run a complete sync first."
            )
            raise NotStagedError(message) from None


class IncrementalStage(Stage):
    """A stage that rewrites only the daily or monthly partitions whose rows have changed.

    A load first aggregates its input by partition and compares the result with the committed
    ``PartitionStats``, so it needs no in-memory state from earlier runs. It reads the input again
    to write it, and commits only if the written rows match the digest from the first pass.

    A load is rejected if the restated partitions would lose more than the fraction ``max_loss`` of
    their rows. Gains in one partition do not offset losses in another. The null-date partition,
    which every daily sync drops, is excluded from this check.
    """

    # Partition granularity, and the name and type of the column that determines a row's partition.
    unit: str
    slice_column: tuple[str, str]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | str,
        max_loss: float,
    ):
        super().__init__(spark, path, partition_by)
        self.max_loss = max_loss

    def tallies(self) -> StatsByPartition:
        """Return the committed stats, keyed by partition name."""
        state = self.folder.latest().state
        if state and self._key not in state["notes"]:
            message = f"{self.folder.path} is not kept by {self.unit}. Run a complete sync first."
            raise NotStagedError(message)
        return self._recorded(state)

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to all staged rows without querying the warehouse."""
        self._load_all(transform(self.read()), self.notes())

    def last_changes(self) -> DataFrame:
        """Summarize the latest load for each partition that existed before or after it.

        The columns are ``rows_before``, ``rows_after``, ``changed`` and ``written_rows``. The last
        is counted from the files that the load added.
        """
        state = self._state()
        latest = self.folder.latest()
        previous = self.folder.entry(latest.number - 1)
        before = self._recorded(previous.state)
        after = self._recorded(state)
        comparison_df = self._compared(
            before, after, "rows_before", "rows_after", "changed"
        )
        added_df = self._scan(state, latest.paths - previous.paths)
        counts_df = added_df.groupBy(self._named(self.slice_by)).agg(
            F.count("*").alias("written_rows")
        )
        return fill_zero(
            with_group_values(comparison_df, counts_df, comparison_df.columns[:1]),
            "written_rows",
        )

    def drift(self, source_df: DataFrame) -> DataFrame:
        """Return ``staged_rows``, ``warehouse_rows`` and a ``stale`` flag for each partition.

        A partition is stale if a full sync of ``source_df`` would change it. This read-only check
        scans the source once and reads no staged files.
        """
        columns = "staged_rows", "warehouse_rows", "stale"
        return self._compared(
            self.tallies(), self._tallied(self._typed(source_df)), *columns
        )

    def drifted_rows(self, source_df: DataFrame) -> DataFrame:
        """The rows that a complete sync would add or withdraw, with how often as ``change``.

        Only the stale slices are opened and compared.
        """
        df = self._typed(source_df)
        stale = _find_changed_partitions(self.tallies(), self._tallied(df))
        return diff_rows(self.read(stale), df.filter(self.slice_by.isin(sorted(stale))))

    def gather(self, min_folders: int = 2) -> list[str]:
        """Compact partitions fragmented across at least ``min_folders`` folders; return their names.

        Rows and digests are unchanged, so stored aggregates stay valid. If the files no longer
        match the recorded stats, nothing is committed and the stage must be repaired first.
        """
        folders = self.slices()
        partition_stats = self.tallies()
        fragmented = {
            n: stats
            for n, stats in partition_stats.items()
            if len(folders[n]) >= max(min_folders, 2)
        }
        if fragmented:
            df = self.read(fragmented)
            with self._reading_in_shares(fragmented):
                self.replace_slices(
                    fragmented, *self._guarded(df, fragmented, self.notes())
                )
            log.info(
                "Gathered %d %s of %s", len(fragmented), self._key, self.folder.path
            )
        return sorted(fragmented)

    def audit(self) -> DataFrame:
        """Return ``recorded_rows``, ``readable_rows`` and a ``damaged`` flag for each partition.

        Loads rely on recorded stats, so only an audit detects files that were lost, truncated,
        modified or added externally. This read-only check scans the whole stage once.
        """
        columns = "recorded_rows", "readable_rows", "damaged"
        return self._compared(self.tallies(), self._readable(), *columns)

    def repair(self, source_df: DataFrame) -> list[str]:
        """Reload damaged partitions from a full extract and return their names.

        Repaired partitions get the current source rows. All other partitions keep their files.
        """
        if damaged := sorted(
            _find_changed_partitions(self.tallies(), self._readable())
        ):
            metadata = self.notes() | {"repairs": self.repairs() + Counter(damaged)}
            df = self._typed(source_df).filter(self.slice_by.isin(damaged))
            self._load(df, damaged, metadata, distrusted=damaged)
            log.warning("Repaired %s: %s", self.folder.path, ", ".join(damaged))
        return damaged

    def repairs(self) -> Counter[str]:
        """Return repair counts per partition. Data derived before a repair may be incomplete."""
        return Counter(self.notes().get("repairs", {}))

    @property
    def _key(self) -> str:
        return f"{self.unit}s"

    def _typed(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def _named(self, partition_name: Column) -> Column:
        name, data_type = self.slice_column
        return partition_name.try_cast(data_type).alias(name)

    def _recorded(self, state: Mapping) -> StatsByPartition:
        recorded = state.get("notes", {}).get(self._key, {})
        return {name: PartitionStats(**stats) for name, stats in recorded.items()}

    def _readable(self) -> StatsByPartition:
        state = self._state()
        paths = self.folder.existing(self.folder.latest().paths)
        return self._tallied(self._scan(state, paths, **TOLERANT_READ_OPTIONS))

    def _tallied(self, df: DataFrame) -> StatsByPartition:
        return self._summed_up(df, F.lit(False))[0]

    def _compared(
        self, left: StatsByPartition, right: StatsByPartition, *columns: str
    ) -> DataFrame:
        """Return each partition's row count on both sides and whether its stats differ."""
        pairs = {
            n: (left.get(n, PartitionStats()), right.get(n, PartitionStats()))
            for n in left | right
        }
        rows = [
            (name, lhs.rows, rhs.rows, lhs != rhs) for name, (lhs, rhs) in pairs.items()
        ]
        schema = "slice string, {} long, {} long, {} boolean".format(*columns)
        comparison_df = self.spark.createDataFrame(rows, schema)
        return comparison_df.select(self._named(F.col("slice")), *columns)

    def _load_all(
        self, df: DataFrame, metadata: Mapping, append_late: bool = False
    ) -> LoadResult:
        """Replace the stage's contents with ``df``, rewriting everything if the schema differs."""
        is_compatible = self._key in self.notes() and self.read([]).dtypes == df.dtypes
        return self._load(
            df, self.slices() if is_compatible else None, metadata, append_late
        )

    def _load(
        self,
        df: DataFrame,
        to_replace: Collection[str] | None,
        metadata: Mapping,
        append_late: bool = False,
        distrusted: Collection[str] = (),
    ) -> LoadResult:
        """Replace the ``to_replace`` partitions with ``df``, or overwrite the stage if None."""
        watermark = metadata.get("loaded_through", "")
        is_late = _loaded_at(df) > F.lit(watermark if append_late else None).try_cast(
            "timestamp_ntz"
        )
        incoming, late, loaded_through = self._summed_up(df, is_late)
        before = {} if to_replace is None else self.tallies()
        dropped = before.keys() & set(to_replace or ())
        after = {name: stats for name, stats in before.items() if name not in dropped}
        after |= {
            name: after.get(name, PartitionStats()) + stats
            for name, stats in incoming.items()
        }
        self._check_loss(to_replace, after)
        changed = _find_changed_partitions(before, after) | set(distrusted)
        metadata = {
            "repairs": self.repairs(),
            **metadata,
            self._key: {name: vars(stats) for name, stats in sorted(after.items())},
            "loaded_through": max(watermark, loaded_through),
        }

        folders = self.slices()
        to_append = {
            name
            for name in dropped & late.keys()
            if before[name] + late[name] == after[name]
            and len(folders[name]) < MAX_FOLDERS
        }
        to_write_in_full = (changed & incoming.keys()) - to_append
        write_stats = {
            name: (late if name in to_append else incoming)[name]
            for name in to_write_in_full | to_append
        }
        if to_replace is None or not self.exists():
            with self._reading_in_shares(after):
                self.replace(*self._guarded(df, write_stats, metadata))
        elif write_stats:
            df = df.filter(
                self._is_among(to_write_in_full) | (self._is_among(to_append) & is_late)
            )
            with self._reading_in_shares(after):
                self.replace_slices(
                    (changed & dropped) - to_append,
                    *self._guarded(df, write_stats, metadata),
                )
        else:
            self.drop_slices(changed, metadata)

        result = LoadResult(
            removed=sum(before[name].rows for name in dropped),
            staged=sum(stats.rows for stats in after.values()),
            changed_slices=len(changed),
            written=sum(stats.rows for stats in write_stats.values()),
        )
        log.info(
            f"Loaded %s: %d rows removed, %d rows now staged; %d {self._key} changed, "
            "%d rows written; replaced copies still hold %d bytes",
            *(
                self.folder.path,
                *vars(result).values(),
                total_size(self.folder.replaced()),
            ),
        )
        return result

    def _check_loss(
        self, to_replace: Collection[str] | None, after: StatsByPartition
    ) -> None:
        before = self._recorded(self.folder.latest().state)
        restated = (
            before.keys() if to_replace is None else before.keys() & to_replace
        ) - {NULL_PARTITION}
        previous_counts = Counter(
            {name: before[name].rows for name in sorted(restated)}
        )
        lost_counts = previous_counts - Counter(
            {name: stats.rows for name, stats in after.items()}
        )
        if lost_counts.total() > self.max_loss * previous_counts.total():
            top_losses = ", ".join(
                f"{name} ({count})" for name, count in lost_counts.most_common(5)
            )
            raise ExcessiveRowLossError(
                f"{self.folder.path} would lose {lost_counts.total()} of {previous_counts.total()} restated rows, "
                f"most of them in {top_losses}. Check the extract, or allow a greater loss."
            )

    def _summed_up(
        self, df: DataFrame, is_late: Column
    ) -> tuple[StatsByPartition, StatsByPartition, str]:
        """Return partition stats for all rows and for late rows, plus the maximum ``loaded_at``.

        Runs in one pass, with each task shuffling one or two rows per partition and period.
        Partition naming and period validation then run once per aggregate instead of once per row.
        """
        all_stats, late_stats, loaded_through = {}, {}, ""
        keys = sorted({self.slice_column[0], "period"})
        partial_df = df.groupBy(*keys, is_late.alias("late")).agg(
            F.count("*").alias("size"),
            aggregate_digest_parts(df).alias("parts"),
            F.max(_loaded_at(df)).alias("latest"),
        )
        stats_df = partial_df.groupBy(self.slice_by, by_period(), "late").agg(
            F.sum("size"),
            F.expr("array(sum(parts[0]), sum(parts[1]))"),
            F.max("latest").cast("string"),
        )
        for name, period, late, row_count, parts, max_loaded_at in stats_df.collect():
            for stats in [all_stats, late_stats] if late else [all_stats]:
                stats[name] = stats.get(name, PartitionStats()) + PartitionStats(
                    {period: row_count}, combine_digest_parts(parts)
                )
            loaded_through = max(loaded_through, max_loaded_at or "")
        return all_stats, late_stats, loaded_through

    def _reading_in_shares(
        self, scan_stats: StatsByPartition
    ) -> AbstractContextManager[None]:
        """Return a context manager that splits scans into tasks of about ``ROWS_PER_FILE`` rows.

        A task that shuffles to hundreds of writers buffers all its rows in memory, and an input
        split of the default byte size can hold many millions. The rows to write may be clustered
        in a source as large as the stage, so loads size the scan by the whole stage.
        """
        row_count = sum(stats.rows for stats in scan_stats.values())
        return scanning_in_many_tasks(self.spark, math.ceil(row_count / ROWS_PER_FILE))

    def _guarded(
        self, df: DataFrame, write_stats: StatsByPartition, metadata: Mapping
    ) -> tuple[DataFrame, CommitMetadata]:
        """Return the rows to write and a metadata callback that validates their count and digest."""
        observation = Observation()
        expected = sum(write_stats.values(), PartitionStats())

        def get_validated_metadata(row_count: int) -> Mapping:
            if (row_count, combine_digest_parts(observation.get["parts"])) != (
                expected.rows,
                expected.digest,
            ):
                raise UnstableInputError(
                    f"The rows for {self.folder.path} changed. Load them again."
                )
            return metadata

        repartitioned_df = self._dealt(
            df, {name: stats.rows for name, stats in write_stats.items()}
        )
        return (
            repartitioned_df.observe(
                observation, aggregate_digest_parts(df).alias("parts")
            ),
            get_validated_metadata,
        )

    def _dealt(self, df: DataFrame, row_counts: Mapping[str, int]) -> DataFrame:
        """Repartition ``df`` into balanced write tasks, minimizing files per table partition.

        Duplicate rows share a hash, so the input Spark partition ID is added as a salt. File
        assignment does not depend on row order, which keeps task retries deterministic.
        """
        num_tasks, assignments = _writers(
            row_counts, self.spark.sparkContext.defaultParallelism
        )
        assignment_map = F.from_json(
            F.lit(json.dumps(assignments)), "map<string, array<int>>"
        )
        plan_df = self.spark.range(0, 1, 1, 1).select(
            F.explode(assignment_map).alias("_slice", "_writers")
        )
        joined_df = df.join(F.broadcast(plan_df), self._is_in(F.col("_slice")), "left")
        num_files = F.size("_writers")
        salted_hash = F.pmod(hash_row(df), num_files) + F.spark_partition_id()
        file_index = (
            F.when(num_files > 1, salted_hash % num_files).otherwise(0).cast("int")
        )
        assigned_df = joined_df.withColumn(
            "_writer", F.get("_writers", file_index)
        ).drop(*plan_df.columns)
        return assigned_df.repartitionById(num_tasks, "_writer").drop("_writer")

    def _is_in(self, partition_name: Column) -> Column:
        """Build a predicate for rows in the named partition. Days are compared as dates for speed."""
        if self.partition_column:
            return F.col(self.partition_column).eqNullSafe(
                partition_name.try_cast("date")
            )
        return self.slice_by == partition_name

    def _is_among(self, partitions: Collection[str]) -> Column:
        """Build a predicate for rows in any of the given partitions."""
        if not self.partition_column:
            return self.slice_by.isin(sorted(partitions))
        date_literals = ", ".join(
            f"DATE '{name}'" for name in sorted(partitions) if name != NULL_PARTITION
        )
        predicate = F.expr(
            f"{self.partition_column} IN ({date_literals})"
            if date_literals
            else "false"
        )
        return (
            predicate | F.col(self.partition_column).isNull()
            if NULL_PARTITION in partitions
            else predicate
        )


class MonthlyStage(IncrementalStage):
    """A stage for a daily full extract from the warehouse, partitioned by ``period``.

    Padding around a period is ignored. Null and malformed periods go to the ``other`` partition.
    """

    unit, slice_column = "month", ("period", "string")

    def __init__(self, spark: SparkSession, path: str, max_loss: float = 1.0):
        super().__init__(spark, path, by_period(strip("period")), max_loss)

    def sync(self, source_df: DataFrame, append_late: bool = False) -> LoadResult:
        """Sync the stage to a full extract, writing only the months that changed.

        With ``append_late``, an otherwise unchanged month keeps its files, and rows whose
        ``loaded_at`` is past the stage's high watermark are appended in a new file.
        """
        return self._load_all(
            source_df, self.notes() if append_late else {}, append_late
        )


def _log_backfill_counts(row_counts: dict[str, int]) -> None:
    for period, count in row_counts.items():
        log.info("Backfilled %s: %d rows", period, count)


class DatedStage(IncrementalStage):
    """A stage of daily facts, partitioned by ISO date. Null dates go to ``NULL_PARTITION``."""

    unit, slice_column = "day", ("event_date", "date")

    def __init__(self, spark: SparkSession, path: str, max_loss: float = 1.0):
        super().__init__(spark, path, "event_date", max_loss)

    def sync(self, source_df: DataFrame) -> int:
        """Sync the stage to a full extract, including undated rows, and return the row count."""
        return self._load_all(parse_dates(source_df), {"complete": True}).staged

    def restate(
        self, batch_df: DataFrame, cutoff: date, append_late: bool = False
    ) -> LoadResult:
        """Keep the rows dated before ``cutoff`` and replace the rest with all of ``batch_df``.

        No staged files are read. If the batch starts at the cutoff, this is idempotent and a rerun
        writes no data. A prior full sync is required, since reports would otherwise compute their
        shares from incomplete history.

        In a large warehouse, most recent days get a few late-arriving rows each night. With
        ``append_late``, an otherwise unchanged day keeps its files, and rows whose ``loaded_at``
        is past the stage's high watermark are appended in a new file.
        """
        metadata = self.notes()
        if not metadata.get("complete"):
            raise NotStagedError(
                f"{self.folder.path} lacks its history. Run a complete sync first."
            )
        to_replace = [
            day
            for day in self.tallies()
            if day == NULL_PARTITION or day >= cutoff.isoformat()
        ]
        return self._load(parse_dates(batch_df), to_replace, metadata, append_late)

    def backfill(
        self,
        source_df: DataFrame,
        first_period: str,
        last_period: str,
        months_per_write: int = 12,
        on_stored: Callable[[dict[str, int]], None] = _log_backfill_counts,
    ) -> dict[str, int]:
        """Replace the rows booked in a range of periods and return each period's row count.

        Only partitions containing those periods are read. Progress is committed with the data, so
        an interrupted backfill resumes after its last commit. ``on_stored`` is called with the row
        counts of each write.
        """
        periods = period_range(first_period, last_period)
        metadata = self.notes()
        pending = (
            metadata["pending"] if metadata.get("backfill") == periods else periods
        )
        while pending:
            months = pending[:months_per_write]
            pending = pending[months_per_write:]
            in_batch = F.col("period").isin(months)
            df = parse_dates(source_df.filter(in_batch))
            if affected_days := self.days_holding(months):
                df = union_by_name(
                    [self.read(affected_days).filter(~in_batch.eqNullSafe(True)), df]
                )
            progress = {"backfill": periods if pending else None, "pending": pending}
            self._load(df, affected_days, metadata | progress)
            on_stored(self.row_counts(months))
        return self.row_counts(periods)

    def days_holding(self, periods: Collection[str]) -> list[str]:
        """List the partitions containing rows booked in any of the given periods."""
        return [
            name
            for name, stats in self.tallies().items()
            if stats.periods.keys() & set(periods)
        ]

    def booked_in(self, periods: Collection[str]) -> DataFrame:
        """Read rows booked in ``periods`` regardless of date, scanning only matching partitions."""
        return self.read(self.days_holding(periods)).filter(
            F.col("period").isin(list(periods))
        )

    def row_counts(self, periods: Collection[str]) -> dict[str, int]:
        """Return the staged row count for each given period, using metadata only."""
        staged_counts = sum(self.tallies().values(), PartitionStats()).periods
        return {period: staged_counts.get(period, 0) for period in periods}

    def _typed(self, source_df: DataFrame) -> DataFrame:
        return parse_dates(source_df)


def _writers(
    row_counts: Mapping[str, int], cores: int
) -> tuple[int, dict[str, list[int]]]:
    """Return the number of write tasks and, per partition, the task assigned to each file.

    Files are assigned greedily, largest first, to the task with the fewest rows so far.
    """
    file_counts = {
        name: math.ceil(count / ROWS_PER_FILE)
        for name, count in row_counts.items()
        if count
    }
    min_tasks = math.ceil(sum(row_counts.values()) / ROWS_PER_FILE)
    num_tasks = max(min_tasks, min(sum(file_counts.values()), cores), 1)
    task_heap = [(0.0, task) for task in range(num_tasks)]
    assignments = {name: [] for name in file_counts}
    for file_rows, name in sorted(
        ((row_counts[name] / file_counts[name], name) for name in file_counts),
        reverse=True,
    ):
        for _ in range(file_counts[name]):
            task_rows, task = task_heap[0]
            heapq.heapreplace(task_heap, (task_rows + file_rows, task))
            assignments[name].append(task)
    return num_tasks, assignments


def _loaded_at(df: DataFrame) -> Column:
    return F.expr("loaded_at" if "loaded_at" in df.columns else "NULL").cast(
        "timestamp_ntz"
    )


def _find_changed_partitions(
    left: StatsByPartition, right: StatsByPartition
) -> set[str]:
    return {name for name in left | right if left.get(name) != right.get(name)}
