"""Near-duplicate clustering using an exact Jaccard self-join on word shingles."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions.windows import running
from closecast.llm.arrays import (
    hash_isin,
    from_binary,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    is_duplicated,
    run_starts,
    segment_sums,
    to_binary,
)
from closecast.llm.overlaps import BLOCK_SETS, similar_groups
from closecast.llm.partenum import PartEnum
from closecast.llm.tables import ROW_KEY, keyed_rows, keyed_texts
from closecast.llm.tasks import Columns, Exchange, map_slices
from closecast.llm.texts import TextBuffer
from closecast.operators.joins import lookup, prefilter_by_keys, pair_up
from closecast.operators.ranking import top_n_per_group
from closecast.runtime import materialize

SHINGLES_PER_SHARD = 2_000_000

# Key of the empty set. That set has no shingles, so its key is also the "multiple sets" sentinel.
NO_SET = 0

# (set keys, flattened shingle hashes, offsets)
ShingleSets = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have Jaccard similarity of at least ``percent`` percent.

    Each document becomes a set of ``shingle_words``-word n-grams after ASCII lowercasing. A
    shorter document is a single shingle. Null texts and texts without words produce the empty
    set and match nothing. Texts are never truncated. The result is exact except for collisions
    in the 64-bit hashes that identify shingles and sets.

    Identical sets are deduplicated, and sets with too many shingles found in no other set are
    pruned. PartEnum signatures generate candidates from the rest, which are then verified exactly.
    """

    shingle_words: int = 5
    percent: int = 75
    block_sets: int = BLOCK_SETS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie between 1 and 100."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_members`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its
        own, and ``n_members`` is the component's row count. Duplicate rows count as separate
        documents. Rows with a null ``doc_id`` match normally but never supply the component id.
        Other columns are ignored, and empty input returns an empty result.
        """
        return self._grouped(docs).select(
            "doc_id", "n_shingles", "component_id", "n_members"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        If several rows have the same ``doc_id`` and text, only one is kept.
        """
        representatives = self._grouped(docs).filter(
            "doc_id <=> component_id AND text_key = leading_text"
        )
        return _deduplicate_by_row_key(keyed_rows(docs), representatives).select(
            "row.*"
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        texts = keyed_texts(docs)
        summary_schema = "doc_id long, text_key long, set_key long, size long"
        rows = materialize(map_slices(texts, self._describe, summary_schema))
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
        distinct_sets = materialize(
            rows.filter("size > 0")
            .groupBy("set_key")
            .agg(
                F.max("size").alias("size"),
                F.min(sort_key).alias("leader"),
                F.count("*").alias("copies"),
            )
        )

        sets = materialize(self._linkable_sets(texts, distinct_sets))
        groups = similar_groups(
            sets, self._buckets(sets), self.percent, self.block_sets
        )

        grouped = pair_up(distinct_sets, groups, ["set_key"])
        grouped = grouped.withColumn("group_key", F.coalesce("group_key", "set_key"))
        representatives = grouped.groupBy("group_key").agg(
            F.min("leader").alias("leader"), F.sum("copies").alias("n_members")
        )
        set_components = lookup(
            grouped.select("set_key", "group_key"), representatives, ["group_key"]
        )
        representative = F.coalesce("leader", sort_key)
        return lookup(rows, set_components, ["set_key"]).select(
            *ROW_KEY,
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            representative["text_key"].alias("leading_text"),
            F.coalesce("n_members", F.lit(1)).alias("n_members"),
        )

    def _shingles(self, batch: pa.RecordBatch) -> ShingleSets:
        texts = TextBuffer(pc.ascii_lower(batch["text"]))
        widths = np.minimum(texts.word_counts, self.shingle_words)
        counts = np.where(widths > 0, texts.word_counts - widths + 1, 0)
        hashes = texts.hash_runs(
            concat_ranges(texts.word_offsets[:-1], counts), np.repeat(widths, counts)
        )
        doc_offsets = lengths_to_offsets(counts)
        for doc_hashes in np.split(hashes, doc_offsets[1:-1]):
            doc_hashes.sort()
        is_first = run_starts(hashes, segment_ids(doc_offsets))
        shingles = hashes[is_first]
        offsets = lengths_to_offsets(segment_sums(is_first, doc_offsets))
        return (
            mix(segment_sums(shingles, offsets, np.uint64)).view(np.int64),
            shingles,
            offsets,
        )

    def _describe(self, batch: pa.RecordBatch) -> Columns:
        keys, _, offsets = self._shingles(batch)
        return {"set_key": keys, "size": np.diff(offsets)}

    def _linkable_sets(self, texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return the sets whose overlap with the union of all other sets could allow a match."""
        total_shingles = distinct_sets.agg(F.sum("size")).first()[0] or 1
        exchange = Exchange(math.ceil(total_shingles / SHINGLES_PER_SHARD))

        def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _shingle_entries(map(self._shingles, batches))

        def serialize_sets(batch: pa.RecordBatch) -> Columns:
            keys, shingles, offsets = self._shingles(batch)
            elements = to_binary(shingles, offsets)
            return {"set_key": keys, "size": np.diff(offsets), "elements": elements}

        shingles = exchange.scatter(
            texts, emit_shingles, fingerprint="int", set_key="long", known="int"
        )
        partial_counts = exchange.relay(
            shingles, _count_shared, set_key="long", shared="long"
        )
        shared_counts = exchange.gather(
            partial_counts, _sum_shared, "set_key long, shared long"
        )
        meets_threshold = 100 * F.col("shared") >= self.percent * F.col("size")
        candidate_sets = pair_up(
            distinct_sets, shared_counts, ["set_key"], "inner"
        ).filter(meets_threshold)
        row_keys = materialize(
            candidate_sets.select("leader.doc_id", "leader.text_key")
        )
        candidate_texts = _deduplicate_by_row_key(
            prefilter_by_keys(texts, row_keys, ROW_KEY), row_keys
        ).select("text")
        return map_slices(
            candidate_texts, serialize_sets, "set_key long, size long, elements binary"
        )

    def _buckets(self, sets: DataFrame) -> DataFrame:
        """Assign each ``set_key`` to every ``bucket`` needed to find its candidate matches.

        Signatures that occur in exactly the same sets form one bucket. Similar sets share at
        least ``needed`` signatures, so each can drop its ``needed - 1`` most frequent ones and
        still collide on the rarest shared one. This stops boilerplate from linking unrelated sets.
        """
        scheme = PartEnum(self.percent)

        def compute_signatures(batch: pa.RecordBatch) -> Columns:
            columns = scheme.sign(*from_binary(batch["elements"], np.uint64))
            keys = batch["set_key"].take(columns.pop("owner"))
            return columns | {
                "set_key": keys,
                "signature": columns["signature"].view(np.int64),
            }

        schema = "set_key long, band int, needed int, signature long"
        signatures = map_slices(sets, compute_signatures, schema, "elements")
        buckets = signatures.groupBy("signature").agg(
            F.count("*").alias("holders"), F.bit_xor("set_key").alias("bucket")
        )
        memberships = lookup(
            signatures, buckets.filter("holders > 1"), ["signature"], "inner"
        )
        memberships = memberships.groupBy(
            "set_key", "band", "needed", "holders", "bucket"
        ).count()
        running_count = F.sum("count").over(
            running(["set_key", "band"], F.desc("holders"), "bucket")
        )
        selected = memberships.withColumn("passed", running_count).filter(
            "passed >= needed"
        )
        return materialize(selected.select("set_key", "bucket"))


def _deduplicate_by_row_key(rows: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Keep one row per requested ``ROW_KEY``. A struct key lets window and join share a shuffle."""
    key = F.struct(*ROW_KEY).cast("struct<doc_id: long, text_key: long>").alias("key")
    deduplicated = top_n_per_group(rows.select("*", key), ["key"], ["key"], 1)
    return pair_up(deduplicated, row_keys.select(key).distinct(), ["key"], "inner")


def _shingle_entries(slices: Iterable[ShingleSets]) -> Iterator[Columns]:
    """Yield a task's shuffle records: each distinct shingle of a slice with its set key.

    A shingle found in multiple sets is emitted under ``NO_SET``, and each set reports its count
    of such shingles in ``known``. Hot shingles and sets that are duplicated in consecutive
    slices are not emitted again.
    """
    hot_sets = np.zeros(0, np.int64)
    hot_shingles = np.zeros(0, np.uint64)
    for keys, shingles, offsets in slices:
        keys, rows, counts = np.unique(keys, return_index=True, return_counts=True)
        is_new = ~hash_isin(keys, hot_sets)
        hot_sets = keys[counts > 1]
        keys = keys[is_new]
        sizes = np.diff(offsets)[rows[is_new]]
        shingles = shingles[concat_ranges(offsets[rows[is_new]], sizes)]

        is_shared = is_duplicated(shingles)
        shared_shingles = np.unique(shingles[is_shared])
        new_shared = shared_shingles[~hash_isin(shared_shingles, hot_shingles)]
        hot_shingles = shared_shingles
        shared_counts = segment_sums(is_shared, lengths_to_offsets(sizes), np.int32)
        overlap_keys = keys[shared_counts > 0]

        hashes = np.concatenate(
            [shingles[~is_shared], new_shared, overlap_keys.view(np.uint64)]
        )
        set_keys = [
            np.repeat(keys, sizes)[~is_shared],
            np.full(len(new_shared), NO_SET),
            overlap_keys,
        ]
        yield {
            "route": hashes,
            "fingerprint": hashes.astype(np.int32),
            "set_key": np.concatenate(set_keys),
            "known": np.pad(
                shared_counts[shared_counts > 0], (len(hashes) - len(overlap_keys), 0)
            ),
        }


def _count_shared(
    fingerprint: np.ndarray, set_key: np.ndarray, known: np.ndarray
) -> Columns:
    """Compute an upper bound on each set's number of shared shingles within a shard.

    Fingerprint collisions and duplicates across slices can only overcount, so no match is lost.
    """
    order = np.argsort(fingerprint)
    fingerprint = fingerprint[order]
    set_key = set_key[order]
    known = known[order]
    starts = np.flatnonzero(run_starts(fingerprint))
    in_multiple_sets = np.minimum.reduceat(set_key, starts) != np.maximum.reduceat(
        set_key, starts
    )
    shared = np.maximum(
        known, np.repeat(in_multiple_sets, np.diff(starts, append=len(order)))
    )
    mask = (shared > 0) & (set_key != NO_SET)
    sums = _sum_shared(set_key[mask], shared[mask])
    return sums | {"route": sums["set_key"].view(np.uint64)}


def _sum_shared(set_key: np.ndarray, shared: np.ndarray) -> dict[str, np.ndarray]:
    keys, key_indices = np.unique(set_key, return_inverse=True)
    return {
        "set_key": keys,
        "shared": np.bincount(key_indices, shared).astype(np.int64),
    }
