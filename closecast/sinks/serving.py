"""Serving tables that expose the latest results to dashboards with stable column types."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from closecast.operators.changes import DELETED, INSERTED, UNCHANGED, UPDATED, diff_keys
from closecast.operators.columns import quoted, union_by_name
from closecast.operators.joins import lookup, prefilter_by_keys
from closecast.sinks.table import Table

log = logging.getLogger(__name__)

MERGE_POLICIES = ("replace", "add", "update", "upsert")

# Outcome for a new or changed key that the merge policy skips.
IGNORED = "ignored"

# Target rows per partition for a keyed table, and the bounds on its partition count.
PARTITION_ROWS = 1_000_000
MIN_PARTITIONS, MAX_PARTITIONS = 8, 4096


def cast_to_serving_types(df: DataFrame) -> DataFrame:
    """Cast ``period`` to string and other numeric columns to double to keep metric types stable."""
    target_types = {
        field.name: "double"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    if "period" in df.columns:
        target_types["period"] = "string"
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in target_types.items()}
    )


def merge_batch(
    target_df: DataFrame, batch_df: DataFrame, policy: str, keys: Sequence[str]
) -> DataFrame:
    """Merge a batch under a keyed policy, matching keys null-safely. Values are replaced, not summed."""

    def filter_by_keys(df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        return lookup(df, other_df.select(*keys), keys, how, nulls_match=True)

    if policy == "add":
        return union_by_name(
            [target_df, filter_by_keys(batch_df, target_df, "left_anti")]
        )
    accepted_df = (
        filter_by_keys(batch_df, target_df, "left_semi")
        if policy == "update"
        else batch_df
    )
    return union_by_name(
        [filter_by_keys(target_df, batch_df, "left_anti"), accepted_df]
    )


def classify_merge_outcomes(
    target_df: DataFrame,
    batch_df: DataFrame,
    policy: str,
    keys: Sequence[str],
    outcome_col: str = "outcome",
) -> DataFrame:
    """Classify each batch key as inserted, updated, unchanged or ignored under a merge policy.

    With ``replace``, target keys missing from the batch are also included, marked as deleted.
    """
    if policy == "replace":
        return diff_keys(target_df, batch_df, keys, outcome_col)
    changes_df = diff_keys(
        prefilter_by_keys(target_df, batch_df, keys), batch_df, keys, outcome_col
    )
    is_ignored = F.col(outcome_col) == F.lit(
        {"add": UPDATED, "update": INSERTED}.get(policy)
    )
    outcome = F.when(is_ignored, IGNORED).otherwise(F.col(outcome_col))
    return changes_df.filter(F.col(outcome_col) != DELETED).withColumn(
        outcome_col, outcome
    )


def merge(
    table: Table, batch_df: DataFrame, policy: str, keys: Sequence[str] = ()
) -> None:
    """Idempotently merge a batch with one row per key into a table.

    ``replace`` overwrites the table, ``add`` inserts new keys, ``update`` overwrites existing
    keys, and ``upsert`` both inserts and updates. The keyed policies rewrite only the slices
    affected by the batch, so the table must be sliced by its keys. They also read the batch
    several times.
    """
    _validate_policy(policy, keys)
    if policy == "replace":
        table.replace(batch_df)
    elif not table.exists():
        table.replace(
            table.clustered(batch_df.limit(0) if policy == "update" else batch_df)
        )
    else:
        batch_partitions = table.slices_of(batch_df)
        merged_df = merge_batch(table.read(batch_partitions), batch_df, policy, keys)
        table.replace_slices(batch_partitions, table.clustered(merged_df))


class ServingTable(Table):
    """A table that casts incoming rows to serving types and writes them under a merge policy.

    Once keys are provided, the table is hash-partitioned on them, and merges and lookups read only
    the matching partitions. The layout is stored with the data. The table is repartitioned as part
    of a merge's write when the keys change or its partitions have doubled in size.
    Otherwise a merge rewrites only the partitions with inserted or updated keys, so replaying a
    batch writes nothing.
    """

    def publish(
        self, df: DataFrame, policy: str = "replace", keys: Sequence[str] = ()
    ) -> None:
        """Write ``df`` with ``merge`` semantics. With ``replace``, keys only set the partitioning."""
        _validate_policy(policy, keys)
        batch_df = cast_to_serving_types(df)
        keys = sorted(keys)
        if policy == "replace":
            self._lay_out(batch_df, keys)
        elif not self.exists():
            self._lay_out(batch_df.limit(0) if policy == "update" else batch_df, keys)
        elif not self._merge_in_place(batch_df, policy, keys):
            self._lay_out(merge_batch(self.read(), batch_df, policy, keys), keys)

    def preview(self, df: DataFrame, policy: str, keys: Sequence[str]) -> DataFrame:
        """Dry-run ``publish``, returning the per-key outcomes from ``classify_merge_outcomes``."""
        _validate_policy(policy, keys)
        batch_df = cast_to_serving_types(df)
        can_prune = policy != "replace" and self.notes().get("keys") == sorted(keys)
        partitions = self._partitions_of(batch_df) if can_prune else None
        target_df = self.read(partitions) if self.exists() else batch_df.limit(0)
        return classify_merge_outcomes(target_df, batch_df, policy, keys)

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df`` on all its columns, using null-safe equality."""
        lookup_df = cast_to_serving_types(lookup_df)
        keys = self.notes().get("keys")
        can_prune = keys and set(keys) <= set(lookup_df.columns)
        df = self.read(self._partitions_of(lookup_df) if can_prune else None)
        return lookup(df, lookup_df, lookup_df.columns, "left_semi", nulls_match=True)

    def _merge_in_place(
        self, batch_df: DataFrame, policy: str, keys: list[str]
    ) -> bool:
        """Rewrite only the changed partitions, or return False if the table needs repartitioning."""
        layout = self.notes()
        if layout.get("keys") != keys:
            return False
        if batch_partitions := self._partitions_of(batch_df):
            target_df = self.read(batch_partitions)
            if (
                _choose_partition_count(
                    target_df.count() * layout["count"] / len(batch_partitions) / 2
                )
                > layout["count"]
            ):
                return False
            schema_changed = not set(batch_df.dtypes) <= set(target_df.dtypes)
            if changed_partitions := (
                batch_partitions
                if schema_changed
                else self._changed_by(target_df, batch_df, policy, keys)
            ):
                batch_df = batch_df.filter(
                    self.slice_by.isin(list(map(int, changed_partitions)))
                )
                merged_df = self.clustered(
                    merge_batch(self.read(changed_partitions), batch_df, policy, keys)
                )
                self.replace_slices(changed_partitions, merged_df, layout)
        return True

    def _changed_by(
        self, target_df: DataFrame, batch_df: DataFrame, policy: str, keys: list[str]
    ) -> list[str]:
        """Return the partitions in which a merge would insert or update a key."""
        grouped = classify_merge_outcomes(
            target_df, batch_df, policy, keys, "_outcome"
        ).groupBy(self.slice_by, "_outcome")
        counts, changed_partitions = Counter(), set()
        for partition, outcome, row_count in grouped.count().collect():
            counts[outcome] += row_count
            if outcome in (INSERTED, UPDATED):
                changed_partitions.add(str(partition))
        summary = ", ".join(
            f"{counts[label]} {label}"
            for label in (INSERTED, UPDATED, UNCHANGED, IGNORED)
        )
        log.info(
            "Merging into %d partitions of %s: %s",
            len(changed_partitions),
            self.folder.path,
            summary,
        )
        return sorted(changed_partitions)

    def _lay_out(self, df: DataFrame, keys: list[str]) -> None:
        layout = (
            {"keys": keys, "count": _choose_partition_count(df.count())} if keys else {}
        )
        self._slice(**layout)
        self.replace(self.clustered(df) if keys else df, layout)

    def _partitions_of(self, df: DataFrame) -> list[str]:
        self._slice(**self.notes())
        return self.slices_of(df)

    def _slice(self, keys: Sequence[str] = (), count: int = 1) -> None:
        self.slice_by = (
            F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(count)) if keys else None
        )


def _choose_partition_count(row_count: float) -> int:
    count = MIN_PARTITIONS
    while count * PARTITION_ROWS < row_count and count < MAX_PARTITIONS:
        count *= 2
    return count


def _validate_policy(policy: str, keys: Sequence[str]) -> None:
    if policy not in MERGE_POLICIES:
        raise ValueError(f"The policy must be one of {MERGE_POLICIES}, not {policy!r}.")
    if policy != "replace" and not keys:
        raise ValueError(f"The policy {policy!r} needs keys.")
