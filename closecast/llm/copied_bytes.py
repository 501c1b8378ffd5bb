"""Exact substring deduplication across documents using suffix arrays.

A suffix array of the whole corpus would not fit on one machine. Texts are therefore partitioned
into blocks that co-locate equal substrings (see ``anchors``), and each task builds the suffix
array of one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.anchors import AnchorSpanFinder
from closecast.llm.arrays import (
    from_binary,
    from_lists,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
    to_binary,
    to_lists,
)
from closecast.llm.suffix_array import common_prefix_lengths, suffix_array
from closecast.llm.tables import ROW_KEY
from closecast.llm.tasks import Columns, Exchange, map_slices
from closecast.llm.texts import hash_spans
from closecast.operators.joins import lookup
from closecast.runtime import materialize

POSITION_FIELDS = {"doc_id": "long", "text_key": "int", "start": "int"}
SPANS_SCHEMA = "doc_id long, text_key int, start array<int>, end array<int>"
RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Substrings are compared as UTF-8 bytes, never by hash, and never span two texts. Matching uses
    the original input, so an occurrence counts even if it is itself removed. Substrings repeated
    only within one document are kept.

    The other settings affect partitioning, not the result. Each suffix array covers about
    ``block_bytes`` bytes and needs roughly 60 times that in memory. To handle skew, a passage found
    in more than ``crowd`` texts is split across shards, and each shard's earliest occurrences are
    compared in a second round.
    """

    min_bytes: int = 50
    block_bytes: int = 1 << 21
    crowd: int = 4096

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.block_bytes, self.crowd) < 1:
            raise ValueError("All settings must be positive.")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the ``kept`` bytes and ``removed`` spans for each row.

        ``removed`` lists maximal spans as 0-based byte offsets: ``start`` and exclusive ``end``. A
        span boundary may fall inside a multibyte character, which is why ``kept`` is binary.

        A null text is treated as empty, and texts are never truncated. Rows with the same
        ``doc_id`` are not deduplicated against each other, and duplicate rows get the same result.
        Rows with a null ``doc_id`` are left intact and do not affect other rows. Other columns are
        ignored. Empty input returns no rows.
        """
        text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.hash(text).alias("text_key"),
            text.alias("text"),
        )
        texts_with_spans = lookup(texts, self._spans(texts), ROW_KEY, nulls_match=True)
        return map_slices(texts_with_spans, _cut, RESULT_SCHEMA)

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return the duplicate spans, with one row per text that has any."""
        span_finder = AnchorSpanFinder(self.min_bytes, self.crowd)
        anchor_spans = materialize(
            span_finder.stretches(texts.filter("doc_id IS NOT NULL"))
        )
        total_bytes, n_sharded_windows = (
            anchor_spans.select(F.inline(F.arrays_zip("windows", "split")))
            .selectExpr(
                f"sum(windows + {self.min_bytes - 1})", "sum(if(split, windows, 0))"
            )
            .first()
        )
        # Few windows of a sharded passage survive the first round, mostly those at its edges.
        exchange = Exchange(
            math.ceil(
                ((total_bytes or 1) + 4 * (n_sharded_windows or 0)) / self.block_bytes
            )
        )

        candidates = lookup(texts, anchor_spans, ROW_KEY, "inner", nulls_match=True)
        chunks = exchange.scatter(
            candidates, self._pieces, text="binary", split="boolean", **POSITION_FIELDS
        )
        spans = exchange.relay(
            chunks, self._first_round, text="binary", end="int", **POSITION_FIELDS
        )
        if n_sharded_windows:
            spans = exchange.relay(
                spans, self._second_round, end="int", **POSITION_FIELDS
            )
        return exchange.gather(spans.drop("text"), _merge_spans, SPANS_SCHEMA)

    def _pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the bytes of each anchor span, with its hashed ``home`` as the shuffle key."""
        for batch in batches:
            data, offsets = from_binary(batch["text"])
            start, bounds = from_lists(batch["start"])
            n_windows, shuffle_key, is_sharded = (
                from_lists(batch[n])[0] for n in ("windows", "home", "split")
            )
            row_idx = segment_ids(bounds)
            byte_start = offsets[row_idx] + start
            yield {name: batch[name].to_numpy()[row_idx] for name in ROW_KEY} | {
                "route": mix(shuffle_key),
                "text": _extract_substrings(
                    data, byte_start, byte_start + n_windows + self.min_bytes - 1
                ),
                "start": start,
                "split": is_sharded,
            }

    def _first_round(
        self, text: pa.Array, split: np.ndarray, **positions: np.ndarray
    ) -> Columns:
        """Return a block's duplicate spans, plus the ``text`` of sharded windows to recheck."""
        chunk_idx, window_offset, is_duplicate = self._judge(text, positions["doc_id"])
        spans = self._covered(
            positions, chunk_idx[is_duplicate], window_offset[is_duplicate]
        )
        spans["text"] = pa.nulls(len(spans["start"]), pa.binary())

        unresolved = np.flatnonzero(split[chunk_idx] & ~is_duplicate)
        chunk_idx = chunk_idx[unresolved]
        window_offset = window_offset[unresolved]
        data, offsets = from_binary(text)
        byte_start = offsets[chunk_idx] + window_offset
        candidates = self._located(
            positions, chunk_idx, window_offset, window_offset
        ) | {
            "route": hash_spans(data, byte_start, byte_start + self.min_bytes),
            "text": _extract_substrings(data, byte_start, byte_start + self.min_bytes),
        }
        return {name: _concat_arrays(spans[name], candidates[name]) for name in spans}

    def _second_round(
        self, text: pa.Array, end: np.ndarray, **positions: np.ndarray
    ) -> Columns:
        """Find duplicate spans across shards and combine them with the first-round spans."""
        chunk_idx, window_offset, is_duplicate = self._judge(
            text.fill_null(b""), positions["doc_id"]
        )
        spans = self._covered(
            positions, chunk_idx[is_duplicate], window_offset[is_duplicate]
        )
        is_resolved = np.asarray(text.is_null())
        first_round = positions | {"end": end, "route": mix(positions["doc_id"])}
        return {
            name: np.append(spans[name], first_round[name][is_resolved])
            for name in spans
        }

    def _judge(self, chunks: pa.Array, doc_id: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each window's chunk index, offset and whether a smaller ``doc_id`` contains it."""
        encoded = chunks.dictionary_encode()
        (data, offsets), codes = (
            from_binary(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        min_doc_ids = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_id)
        earliest = find_earliest_docs(data, offsets, min_doc_ids, self.min_bytes)

        n_windows = np.maximum(np.diff(offsets) - self.min_bytes + 1, 0)[codes]
        chunk_idx = segment_ids(lengths_to_offsets(n_windows))
        window_offset = concat_ranges(0, n_windows)
        return (
            chunk_idx,
            window_offset,
            earliest[offsets[codes][chunk_idx] + window_offset] < doc_id[chunk_idx],
        )

    def _covered(
        self, positions: Columns, chunk_idx: np.ndarray, window_offset: np.ndarray
    ) -> dict:
        """Merge each run of consecutive windows into one span."""
        bounds = np.flatnonzero(
            np.append(
                run_starts(chunk_idx, window_offset - np.arange(len(window_offset))),
                True,
            )
        )
        first, last = bounds[:-1], bounds[1:] - 1
        spans = self._located(
            positions, chunk_idx[first], window_offset[first], window_offset[last]
        )
        return spans | {"route": mix(spans["doc_id"])}

    def _located(
        self,
        positions: Columns,
        chunk_idx: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> dict:
        """Convert chunk-relative window offsets ``first`` to ``last`` into source text spans."""
        start = positions["start"][chunk_idx]
        return {name: positions[name][chunk_idx] for name in ROW_KEY} | {
            "start": (start + first).astype(np.int32),
            "end": (start + last + self.min_bytes).astype(np.int32),
        }


def find_earliest_docs(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the smallest document ID containing each ``length``-byte window within a segment.

    The result is indexed by window start. Equal windows are adjacent in the suffix array and share
    a common prefix of that length.
    """
    segment_idx = segment_ids(offsets)
    suffixes = suffix_array(data, length)
    suffixes = suffixes[suffixes + length <= offsets[segment_idx[suffixes] + 1]]
    group_starts = np.flatnonzero(
        common_prefix_lengths(data, suffixes, length) < length
    )
    earliest = doc_ids[segment_idx]
    min_doc_ids = np.minimum.reduceat(earliest[suffixes], group_starts)
    earliest[suffixes] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(suffixes))
    )
    return earliest


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return to_binary(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def _concat_arrays(
    left: np.ndarray | pa.Array, right: np.ndarray | pa.Array
) -> np.ndarray | pa.Array:
    return (pa.concat_arrays if isinstance(left, pa.Array) else np.concatenate)(
        [left, right]
    )


def _merge_spans(
    doc_id: np.ndarray, text_key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    """Merge adjacent or overlapping spans and return one row per text."""
    order = np.lexsort([start, text_key, doc_id])
    text_base = np.cumsum(run_starts(doc_id[order], text_key[order])) << 32
    max_end = np.maximum.accumulate(text_base + end[order])
    bounds = np.flatnonzero(
        np.append(text_base + start[order] > np.append(0, max_end[:-1]), True)
    )
    first, last = bounds[:-1], bounds[1:] - 1
    row_offsets = np.flatnonzero(np.append(run_starts(text_base[first]), True))
    return {
        "doc_id": doc_id[order[first[row_offsets[:-1]]]],
        "text_key": text_key[order[first[row_offsets[:-1]]]],
        "start": to_lists(start[order[first]], row_offsets),
        "end": to_lists((max_end - text_base)[last].astype(np.int32), row_offsets),
    }


def _cut(batch: pa.RecordBatch) -> Columns:
    data, offsets = from_binary(batch["text"])
    (start, bounds), (end, _) = from_lists(batch["start"]), from_lists(batch["end"])
    base = offsets[segment_ids(bounds)]
    cut_points = np.column_stack([base + start, base + end]).ravel()
    lengths = np.diff(cut_points, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    spans = pa.StructArray.from_arrays(
        [start.astype(int), end.astype(int)], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "kept": to_binary(
            data[keep_mask],
            offsets - lengths_to_offsets(segment_sums(end - start, bounds)),
        ),
        "removed": to_lists(spans, bounds),
    }
