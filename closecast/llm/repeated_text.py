"""Corpus-wide deduplication of lines and long passages, keeping the first occurrence of each."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    hash_isin,
    from_lists,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    is_duplicated,
    run_starts,
    to_binary,
    to_lists,
)
from closecast.llm.tables import ROW_KEY, keyed_rows, keyed_texts
from closecast.llm.tasks import Columns, Exchange, Emitter, slices
from closecast.llm.texts import TextBuffer
from closecast.operators.columns import union_by_name
from closecast.operators.joins import lookup, prefilter_by_keys
from closecast.runtime import materialize

UNITS_PER_SHARD = 1_000_000
TYPICAL_WORD_BYTES, SHORT_LINE_BYTES = 6, 50

PLACE = dict.fromkeys([*ROW_KEY, "span"], "long")
SPANS_SCHEMA = "doc_id long, text_key long, spans array<long>"
CUT_SCHEMA = "text string, removed array<struct<start: long, end: long>>"

# The index of the first word and the word count of each unit.
Runs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TextDeduplicator:
    """Deduplicates units of text by hash, keeping the first occurrence of each digest.

    Units are compared by their lowercased words, ignoring differences in whitespace. Occurrences
    are ordered by ``doc_id``, then by position, so duplicates within a document are also removed.

    There are two unit types. *Line hashing* covers every line of at least ``min_line_words``
    words, but misses passages embedded within a line. *Passage hashing* adds every sliding window
    of ``passage_words`` words, so such passages are removed at their exact boundaries. Set
    ``passage_words=None`` to deduplicate lines only.
    """

    min_line_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.min_line_words < 1 or (
            self.passage_words is not None and self.passage_words < 1
        ):
            raise ValueError("Lines and passages need at least one word.")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from each row's ``text`` and list them in ``removed``.

        A span has a zero-based ``start`` and exclusive ``end``, in code points of the original
        text, and includes the whitespace on one side. A fully duplicated text becomes empty.
        Null and empty texts, and rows with a null ``doc_id``, are unchanged. Texts are never
        truncated. Rows with the same ``doc_id`` and text count as one occurrence and get the same
        result; different texts with the same ``doc_id`` are ordered by hash. Other columns pass
        through, but an existing ``removed`` is overwritten. Empty input produces an empty result.
        """
        duplicate_spans = materialize(self._repeats(keyed_texts(docs).dropna()))
        has_spans = F.col("spans").isNotNull()
        deduped = F.arrow_udf(_remove_spans, CUT_SCHEMA)(
            F.when(has_spans, F.col("row.text")), "spans"
        )
        joined = lookup(keyed_rows(docs), duplicate_spans, ROW_KEY).withColumn(
            "cut", deduped
        )
        text = F.when(has_spans, F.col("cut.text")).otherwise(F.col("row.text"))
        updated = (
            F.col("row")
            .withField("text", text)
            .withField("removed", F.col("cut.removed"))
        )
        return joined.select(updated.alias("row")).select("row.*")

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the spans of all occurrences after the first, with one row per document."""
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        sources = [(texts, self._lines)]
        estimated_units = total_bytes / SHORT_LINE_BYTES
        if self.passage_words:
            candidates = materialize(self._suspects(texts, total_bytes))
            candidate_texts = lookup(
                prefilter_by_keys(texts, candidates, ROW_KEY),
                candidates,
                ROW_KEY,
                "inner",
            )
            sources.append((candidate_texts, self._passages))
            estimated_units += (
                candidates.agg(F.sum(F.size("spans"))).first()[0] or 0
            ) * self._words_per_core

        exchange = Exchange(math.ceil(estimated_units / UNITS_PER_SHARD))
        units = union_by_name(
            exchange.scatter(
                df, _make_emitter(find_units), digest="long", lost="boolean", **PLACE
            )
            for df, find_units in sources
        )
        return exchange.gather(
            exchange.relay(units, _find_duplicate_units, **PLACE),
            _group_by_document,
            SPANS_SCHEMA,
        )

    def _suspects(self, texts: DataFrame, size: int) -> DataFrame:
        """Return the spans of minimizers that occur more than once, with one row per document."""
        estimated_minimizers = size / TYPICAL_WORD_BYTES / self._words_per_core
        exchange = Exchange(math.ceil(estimated_minimizers / UNITS_PER_SHARD))
        units = exchange.scatter(
            texts, _make_emitter(self._cores), digest="long", met="boolean", **PLACE
        )
        return exchange.gather(
            exchange.relay(units, _find_shared_units, **PLACE),
            _group_by_document,
            SPANS_SCHEMA,
        )

    @property
    def _slack(self) -> int:
        return self.passage_words // 4

    @property
    def _words_per_core(self) -> float:
        return (self._slack + 2) / 2

    def _lines(self, texts: TextBuffer, _: pa.RecordBatch) -> Runs:
        lengths = np.diff(texts.line_words)
        long_enough = lengths >= self.min_line_words
        return texts.line_words[:-1][long_enough], lengths[long_enough]

    def _cores(self, texts: TextBuffer, _: pa.RecordBatch) -> Runs:
        """Return each passage's minimizer (*core*): the sub-window with the smallest digest.

        Identical passages have the same minimizer, so passages with a unique one skip the shuffle.
        Adjacent passages usually share a minimizer, which leaves far fewer units to compare.
        """
        width = self.passage_words - self._slack
        starts, offsets = texts.windows(width)
        minimizer_idx = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self._slack, 0)
        )
        if len(minimizer_idx):
            hash_windows = sliding_window_view(
                texts.hash_runs(starts, width), self._slack + 1
            )
            minimizer_idx += hash_windows.argmin(axis=1)[minimizer_idx]
        starts = starts[minimizer_idx[run_starts(minimizer_idx)]]
        return starts, np.full(len(starts), width)

    def _passages(self, texts: TextBuffer, batch: pa.RecordBatch) -> Runs:
        """Return every passage that contains one of the minimizers in ``spans``."""
        spans, offsets = from_lists(batch["spans"])
        is_minimizer = np.zeros(len(texts.word_starts), bool)
        is_minimizer[texts.word_offsets[segment_ids(offsets)] + (spans >> 32)] = True
        prefix_counts, (starts, _) = lengths_to_offsets(is_minimizer), texts.windows(
            self.passage_words
        )
        starts = starts[prefix_counts[starts + self._slack + 1] > prefix_counts[starts]]
        return starts, np.full(len(starts), self.passage_words)


def _make_emitter(find_units: Callable[[TextBuffer, pa.RecordBatch], Runs]) -> Emitter:
    """Build an emitter that outputs each unit's digest, document key and ``span``.

    ``span`` packs the index of the first word into the high 32 bits and the length into the low 32.
    """

    def extract_units(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        keys, rows = np.unique(
            np.stack([batch[key] for key in ROW_KEY]), axis=1, return_index=True
        )
        batch = batch.take(rows)
        texts = TextBuffer(pc.utf8_lower(batch["text"]))
        starts, lengths = find_units(texts, batch)
        text_idx = np.searchsorted(texts.word_offsets, starts, "right") - 1
        return {
            "digest": texts.hash_runs(starts, lengths).view(np.int64),
            "doc_id": keys[0][text_idx],
            "text_key": keys[1][text_idx],
            "span": (starts - texts.word_offsets[text_idx]) << 32 | lengths,
        }

    return lambda batches: _route_to_shards(map(extract_units, batches))


def _is_later_occurrence(
    digest: np.ndarray, doc_id: np.ndarray, text_key: np.ndarray, span: np.ndarray
) -> np.ndarray:
    """Return a mask of the units whose digest has an earlier occurrence."""
    dup_idx = np.flatnonzero(is_duplicated(digest))
    dup_idx = dup_idx[
        np.lexsort([key[dup_idx] for key in (span, text_key, doc_id, digest)])
    ]
    is_first = run_starts(digest[dup_idx])
    first_idx = dup_idx[is_first][np.cumsum(is_first) - 1]
    is_later = np.zeros(len(digest), bool)
    for key in (doc_id, text_key, span):
        is_later[dup_idx] |= key[dup_idx] != key[first_idx]
    return is_later


def _route_to_shards(unit_slices: Iterable[dict[str, np.ndarray]]) -> Iterator[Columns]:
    """Route units by digest, or by document if already flagged as map-side duplicates (``lost``).

    Each unit is compared with its own slice and with the first occurrences of the previous slice's
    duplicated digests. This limits skew: each task sends about one occurrence of a hot digest to
    that digest's shard, with ``met`` set to show that it has duplicates.
    """
    carryover: dict[str, np.ndarray] = {}
    for units in unit_slices:
        combined = {
            name: np.append(col, carryover.get(name, col[:0]))
            for name, col in units.items()
        }
        is_later = _is_later_occurrence(**combined)
        has_duplicates = hash_isin(combined["digest"], combined["digest"][is_later])
        carryover = {
            name: col[has_duplicates & ~is_later] for name, col in combined.items()
        }
        is_later, has_duplicates = (
            mask[: len(units["digest"])] for mask in (is_later, has_duplicates)
        )
        route = np.where(
            is_later, mix(units["doc_id"]), units["digest"].view(np.uint64)
        )
        yield units | {"lost": is_later, "met": has_duplicates, "route": route}


def _find_shared_units(met: np.ndarray, **units: np.ndarray) -> Columns:
    return _route_by_document(units, met | is_duplicated(units["digest"]))


def _find_duplicate_units(lost: np.ndarray, **units: np.ndarray) -> Columns:
    return _route_by_document(units, lost | _is_later_occurrence(**units))


def _route_by_document(units: Columns, chosen: np.ndarray) -> Columns:
    units = {name: col[chosen] for name, col in units.items()}
    return units | {"route": mix(units["doc_id"])}


def _group_by_document(
    doc_id: np.ndarray, text_key: np.ndarray, span: np.ndarray
) -> Columns:
    order = np.lexsort([text_key, doc_id])
    starts = np.flatnonzero(run_starts(doc_id[order], text_key[order]))
    spans = to_lists(span[order], np.append(starts, len(order)))
    return {
        "doc_id": doc_id[order[starts]],
        "text_key": text_key[order[starts]],
        "spans": spans,
    }


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": text, "spans": spans})
    return pa.concat_arrays(
        [_cut(TextBuffer(chunk["text"]), chunk["spans"]) for chunk in slices([batch])]
    )


def _cut(texts: TextBuffer, spans: pa.Array) -> pa.Array:
    """Remove the words in ``spans`` and return the new texts and the removed code point ranges."""
    text_idx, start, end = _byte_spans(texts, spans)
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(start, end - start)] = False
    keep_mask[texts.offsets[1:] - 1] = False
    text = to_binary(
        texts.data[keep_mask], lengths_to_offsets(keep_mask)[texts.offsets]
    ).view(pa.string())

    char_offsets = lengths_to_offsets(texts.starts_character)
    bounds = [
        char_offsets[pos] - char_offsets[texts.offsets[text_idx]]
        for pos in (start, end)
    ]
    removed = to_lists(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.searchsorted(text_idx, np.arange(len(texts.offsets))),
    )
    return pa.StructArray.from_arrays([text, removed], ["text", "removed"])


def _byte_spans(
    texts: TextBuffer, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start byte and end byte of each run of words covered by ``spans``.

    A run includes its trailing whitespace. It includes the leading whitespace instead if it ends
    the text, or if it starts mid-line and stops at the end of a line.
    """
    packed, offsets = from_lists(spans)
    first = texts.word_offsets[segment_ids(offsets)] + (packed >> 32)
    size = len(texts.word_starts) + 1
    deltas = np.bincount(first, minlength=size)
    deltas -= np.bincount(first + (packed & 0xFFFFFFFF), minlength=size)
    covered = np.cumsum(deltas)[:-1] > 0
    word_to_text = segment_ids(texts.word_offsets)
    runs = np.append(np.flatnonzero(run_starts(covered, word_to_text)), len(covered))
    first = runs[:-1][covered[runs[:-1]]]
    stop = runs[1:][covered[runs[:-1]]]

    text_idx = word_to_text[first]
    starts_text = first == texts.word_offsets[text_idx]
    ends_text = stop == texts.word_offsets[text_idx + 1]
    trim_left = ends_text | (
        np.isin(stop, texts.line_words) & ~np.isin(first, texts.line_words)
    )
    start = np.where(trim_left, texts.word_ends[first - 1], texts.word_starts[first])
    end = np.where(
        trim_left, texts.word_ends[stop - 1], texts.word_starts.take(stop, mode="clip")
    )
    return (
        text_idx,
        np.where(starts_text, texts.offsets[text_idx], start),
        np.where(ends_text, texts.offsets[text_idx + 1] - 1, end),
    )
