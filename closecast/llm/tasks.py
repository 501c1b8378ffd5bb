"""Helpers for running NumPy code in Spark tasks with bounded memory."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.llm.arrays import (
    mix,
    lengths_to_offsets,
    run_starts,
    segment_sums,
    hash_to_bucket,
    to_lists,
)

Columns = Mapping[str, np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]
Emitter = Callable[[Batches], Iterator[Columns]]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23

# Vectorized code needs roughly ten times as much memory as its input text.
SLICE_SIZE = 1 << 21

# Above this many buffered counts, a task merges them and flushes if the result is still large.
MAX_HELD_COUNTS = 1 << 21


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless a limit is already configured.

    The JVM and Python each hold several copies of a batch, which matters on small executors.
    Operators never modify the session config, so call this when creating the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, then release the worker's unused memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, about every ``size`` bytes or list items of ``column``."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(offsets // size)), len(values)]
        ):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each slice, passing through any ``schema`` columns it does not return."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.type for field in to_arrow_schema(schema)}
    names = rows.columns

    def process_partition(batches: Batches) -> Batches:
        for batch in slices(
            (batch.rename_columns(names) for batch in batches), column, size
        ):
            result = {
                name: pa.array(values, types[name])
                for name, values in func(batch).items()
            }
            yield pa.record_batch(
                {name: (result if name in result else batch)[name] for name in types}
            )

    # Use positional names, because Spark parses a dot in a column name as struct field access.
    return map_batches(
        rows.toDF(*(f"_{index}" for index in range(len(names)))),
        process_partition,
        schema,
    )


def count_keys(
    texts: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each integer ``key`` in the texts, using map-side aggregation."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(batches: Batches) -> Batches:
        buffer: list[pa.Table] = []
        for batch in slices(batches):
            buffer.append(
                pa.table(
                    np.unique(key_func(batch), return_counts=True), ["key", "count"]
                )
            )
            if sum(map(len, buffer)) > MAX_HELD_COUNTS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > MAX_HELD_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_batches(texts, count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Exchange:
    """Shuffles many small entries per text, packed into one row of arrays per mapper and shard.

    One row per entry would take several times the size of the texts. A mapper returns the entry
    columns, with the types given in ``entry``, and a ``route`` hash that determines the shard.
    It must pre-aggregate the entries of a hot key. A reducer receives one whole shard.

    Each step emits at most ``fan_out`` packed rows at a time, so they stay large at any scale.
    With more shards than that, the shuffle takes multiple stages: entries go to an intermediate
    shard in a range containing their destination, and each stage narrows that range.
    """

    shards: int
    fan_out: int = 512

    def scatter(self, texts: DataFrame, emitter: Emitter, **entry: str) -> DataFrame:
        """Apply ``emitter`` to each partition's text slices and pack its entries by shard."""
        width = self._first_width()

        def pack_partition(batches: Batches) -> Batches:
            for entries in emitter(slices(batches, size=SLICE_SIZE)):
                yield pa.record_batch(
                    self._pack(self._addressed(entries), entry, width)
                )

        return self._passed_on(
            map_batches(texts, pack_partition, _packed_schema(entry, width)),
            entry,
            width,
        )

    def relay(
        self, packed_df: DataFrame, func: Callable[..., Columns], **entry: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and pack the resulting entries for another shuffle."""
        return self._repack(
            packed_df, lambda **columns: self._addressed(func(**columns)), entry
        )

    def gather(
        self, packed_df: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard to build rows. Binary entries are passed as Arrow arrays."""
        names = packed_df.drop("shard").columns

        def process_shard(shard: pa.Table) -> pa.Table:
            return pa.table(func(**{name: _entries(shard[name]) for name in names}))

        shuffle_partitions = int(
            packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = packed_df.repartitionById(
            min(self.shards, shuffle_partitions), "shard"
        )
        return partitioned_df.groupBy("shard").applyInArrow(process_shard, schema)

    def _first_width(self) -> int:
        """Return the number of destination shards each packed row covers in the first stage."""
        width = 1
        while width * self.fan_out < self.shards:
            width *= self.fan_out
        return width

    def _addressed(self, entries: Columns) -> Columns:
        return {
            **entries,
            "address": hash_to_bucket(entries["route"], self.shards).astype(np.int32),
        }

    def _passed_on(
        self, packed_df: DataFrame, entry: Mapping[str, str], width: int
    ) -> DataFrame:
        return (
            packed_df
            if width == 1
            else self._repack(packed_df, dict, entry, width // self.fan_out)
        )

    def _repack(
        self,
        packed_df: DataFrame,
        func: Callable[..., Columns],
        entry: Mapping[str, str],
        width: int | None = None,
    ) -> DataFrame:
        width = width or self._first_width()

        def pack_shard(**columns: np.ndarray) -> Columns:
            return self._pack(func(**columns), entry, width)

        return self._passed_on(
            self.gather(packed_df, pack_shard, _packed_schema(entry, width)),
            entry,
            width,
        )

    def _pack(self, columns: Columns, entry: Mapping[str, str], width: int) -> Columns:
        destinations = columns["address"]
        range_ids = (destinations // width).astype(
            np.min_scalar_type(self.shards // width)
        )
        order = np.argsort(range_ids, kind="stable")
        starts = np.flatnonzero(run_starts(range_ids[order]))
        offsets = np.append(starts, len(order))
        base_shards = destinations[order[starts]] // width * width
        salt = (
            mix(segment_sums(destinations[order], offsets))
            if width > 1
            else np.uint64(0)
        )
        shard_ids = base_shards + hash_to_bucket(
            salt, np.minimum(self.shards - base_shards, width)
        )
        list_columns = {
            n: to_lists(columns[n].take(order), offsets)
            for n in _shuffle_fields(entry, width)
        }
        return {"shard": shard_ids.astype(np.int32), **list_columns}


def _shuffle_fields(entry: Mapping[str, str], width: int) -> Mapping[str, str]:
    return {**entry, "address": "int"} if width > 1 else entry


def _packed_schema(entry: Mapping[str, str], width: int) -> str:
    fields = (
        f"{name} array<{dtype}>"
        for name, dtype in _shuffle_fields(entry, width).items()
    )
    return ", ".join(["shard int", *fields])


def _entries(list_column: pa.ChunkedArray) -> np.ndarray | pa.Array:
    values = pc.list_flatten(list_column)
    return (
        values.combine_chunks()
        if pa.types.is_binary(values.type)
        else np.asarray(values)
    )


def _release_memory() -> None:
    """Release unused memory, since workers are reused and allocators retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
