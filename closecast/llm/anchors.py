"""Partition a corpus into bounded blocks so that identical byte strings share a block.

A *window* is a fixed-length substring of a text. Its *anchor* is its minimizer (Roberts et al.,
2004): the substring of about half that length with the smallest hash. Identical windows therefore
have identical anchors. Each window is routed by ``home``, a partition key derived from its anchor's
first occurrence in the corpus. The windows of a duplicated passage are thus shuffled together as
one *span* and co-located with the original.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    from_binary,
    sliding_integers,
    mix,
    is_duplicated,
    run_starts,
    segment_sums,
    to_lists,
)
from closecast.llm.tasks import Columns, Exchange, count_keys

RUNS_PER_SHARD = 1_000_000

# Hash texts in chunks of this size so that each chunk fits in the CPU cache.
STEP_BYTES = 1 << 14

# Each partition key receives about 2**20 bytes: the more copies there are, the shorter the
# range of the original that it covers.
ROUTE_BITS = 20
MAX_SPAN_BITS = 16

# Broadcast at most this many of the hottest anchors, at 16 bytes each. The rest are not salted.
MAX_HOT_ANCHORS = 1 << 20

RUN_FIELDS = {
    "doc_id": "long",
    "text_key": "int",
    "start": "int",
    "windows": "short",
    "split": "boolean",
}
CANDIDATE_SPANS_SCHEMA = """
    doc_id long, text_key int,
    start array<int>, windows array<int>, home array<int>, split array<boolean>"""


@dataclass(frozen=True)
class AnchorSpanFinder:
    """Finds candidate duplicate spans for windows of ``length`` bytes.

    To limit skew, an anchor shared by more than ``crowd`` texts is salted into buckets of about
    that many texts, each with its own partition key.
    """

    length: int
    crowd: int

    def stretches(self, texts: DataFrame) -> DataFrame:
        """Return each span's ``start``, ``windows`` and ``home`` per ``doc_id`` and ``text_key``.

        A window is omitted only if no other document contains its anchor. Identical windows have
        the same ``home`` unless their spans were salted, which ``split`` indicates.
        """
        total_length = texts.agg(F.sum(F.length("text"))).first()[0] or 1
        runs = 2 * total_length / (self.length - self._anchor_bytes + 2)
        exchange = Exchange(math.ceil(runs / RUNS_PER_SHARD))
        hot_anchors = texts.sparkSession.sparkContext.broadcast(self._crowds(texts))

        def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (self._entries(batch, *hot_anchors.value) for batch in batches)

        runs = exchange.scatter(texts, emit_runs, anchor="int", **RUN_FIELDS)
        return exchange.gather(
            exchange.relay(runs, _route_shared_runs, home="int", **RUN_FIELDS),
            _joined,
            CANDIDATE_SPANS_SCHEMA,
        )

    @property
    def _anchor_bytes(self) -> int:
        return min(self.length, 8 * max(self.length // 16, 1))

    def _crowds(self, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hot anchors and the number of salt buckets for each.

        An anchor is only counted in slices where it occurs more than once.
        """

        def find_repeated_anchors(batch: pa.RecordBatch) -> np.ndarray:
            anchor, text_idx, _, _ = self._runs(batch["text"])
            is_repeated = is_duplicated(anchor)
            _, unique_idx = np.unique(
                anchor[is_repeated] + mix(text_idx[is_repeated]), return_index=True
            )
            return anchor[is_repeated][unique_idx].view(np.int64)

        counts = count_keys(texts.select("text"), find_repeated_anchors).filter(
            F.col("count") > self.crowd
        )
        top_anchors = (
            counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_ANCHORS).toArrow()
        )
        anchors, text_counts = (
            column.to_numpy() for column in top_anchors.sort_by("key").columns
        )
        # Power-of-two bucket counts keep salting consistent across a passage's adjacent anchors.
        return anchors, (2 ** np.ceil(np.log2(text_counts / self.crowd))).astype(
            np.uint64
        )

    def _entries(
        self, batch: pa.RecordBatch, hot_anchors: np.ndarray, bucket_counts: np.ndarray
    ) -> Columns:
        anchor, text_idx, start, windows = self._runs(batch["text"])
        doc_id, text_key = (
            batch[name].to_numpy()[text_idx] for name in ("doc_id", "text_key")
        )
        hot_idx = hot_anchors.searchsorted(anchor.view(np.int64))
        is_hot = hot_idx < hot_anchors.searchsorted(anchor.view(np.int64), "right")
        anchor[is_hot] = mix(
            anchor[is_hot] + mix(doc_id[is_hot]) % bucket_counts[hot_idx[is_hot]]
        )
        return {
            "route": anchor,
            "anchor": anchor.astype(np.int32),
            "doc_id": doc_id,
            "text_key": text_key,
            "start": start.astype(np.int32),
            "windows": windows.astype(np.int16),
            "split": is_hot,
        }

    def _runs(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return hash, text index, start and window count per run of windows sharing an anchor."""
        data, offsets = from_binary(texts)
        data = np.append(data, np.zeros(self.length, np.uint8))
        hashes, starts = [], []
        for chunk_start in range(0, offsets[-1] + 1, STEP_BYTES):
            min_hashes = self._least_hashes(
                data[chunk_start : chunk_start + STEP_BYTES + self.length - 1]
            )
            change_idx = np.flatnonzero(run_starts(min_hashes))
            hashes.append(min_hashes[change_idx])
            starts.append(chunk_start + change_idx)
        hashes, starts = np.concatenate(hashes), np.concatenate(starts)

        # Also start a run at each text, and end it before a window would cross the text boundary.
        insert_idx = starts.searchsorted(offsets[:-1], "right")
        hashes, starts = np.insert(
            hashes, insert_idx, hashes[insert_idx - 1]
        ), np.insert(starts, insert_idx, offsets[:-1])
        text_idx = offsets[:-1].searchsorted(starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[text_idx + 1] - self.length + 1
        )
        runs = mix(hashes), text_idx, starts - offsets[text_idx], ends - starts
        return tuple(column[ends > starts] for column in runs)

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the minimum hash over each window's anchor-length substrings."""
        anchor_bytes = self._anchor_bytes
        num_hashes = len(data) - anchor_bytes + 1
        hashes_per_window = self.length - anchor_bytes + 1
        word_hashes = (
            sliding_integers(data, "<u8") & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
        ) * GOLDEN_RATIO_64
        word_hashes ^= word_hashes >> 32
        hashes = np.zeros(num_hashes, np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes += word_hashes[offset : offset + num_hashes]
            hashes *= GOLDEN_RATIO_64
        width = 1
        while step := min(width, hashes_per_window - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def _route_shared_runs(anchor: np.ndarray, **runs: np.ndarray) -> Columns:
    """Keep a shard's runs whose anchor may occur in another document and assign their ``home``."""
    row_idx = np.flatnonzero(is_duplicated(anchor) | runs["split"])
    row_idx = row_idx[
        np.lexsort([runs["start"][row_idx], runs["doc_id"][row_idx], anchor[row_idx]])
    ]
    offsets = np.append(np.flatnonzero(run_starts(anchor[row_idx])), len(row_idx))
    first = row_idx[offsets[:-1]]
    last = row_idx[offsets[1:] - 1]
    group_sizes = np.diff(offsets)

    span_bits = np.clip(
        ROUTE_BITS - 4 * np.ceil(np.log2(group_sizes) / 4), 0, MAX_SPAN_BITS
    ).astype(int)
    group_keys = mix(
        mix(runs["doc_id"][first])
        + mix(runs["start"][first] >> span_bits << 8 | span_bits)
    )
    is_candidate = (
        np.repeat(runs["doc_id"][first] != runs["doc_id"][last], group_sizes)
        | runs["split"][row_idx]
    )
    candidate_runs = {
        name: column[row_idx[is_candidate]] for name, column in runs.items()
    }
    partition_keys = np.repeat(group_keys.astype(np.int32), group_sizes)[is_candidate]
    return candidate_runs | {
        "home": partition_keys,
        "route": mix(candidate_runs["doc_id"]),
    }


def _joined(**runs: np.ndarray) -> Columns:
    """Merge adjacent runs with the same ``home`` into spans and return one row per text."""
    sort_keys = [(name, "ascending") for name in ("doc_id", "text_key", "start")]
    order = pc.sort_indices(pa.table(runs), sort_keys).to_numpy()
    names = "doc_id", "text_key", "start", "windows", "home", "split"
    doc_id, text_key, start, windows, partition_key, is_salted = (
        runs[name][order] for name in names
    )
    is_span_start = run_starts(
        doc_id, text_key, partition_key, is_salted, start >> MAX_SPAN_BITS
    )
    is_span_start[1:] |= start[1:] != (start + windows)[:-1]
    span_starts = np.flatnonzero(is_span_start)
    spans = {
        "start": start[span_starts],
        "windows": segment_sums(windows, np.append(span_starts, len(order)), np.int32),
        "home": partition_key[span_starts],
        "split": is_salted[span_starts],
    }
    text_starts = np.flatnonzero(run_starts(doc_id[span_starts], text_key[span_starts]))
    list_columns = {
        name: to_lists(column, np.append(text_starts, len(span_starts)))
        for name, column in spans.items()
    }
    return {
        "doc_id": doc_id[span_starts[text_starts]],
        "text_key": text_key[span_starts[text_starts]],
        **list_columns,
    }
