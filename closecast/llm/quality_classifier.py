"""Document quality scoring from per-line predictions of a conditional random field (CRF)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    from_binary,
    mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    is_duplicated,
    run_starts,
    segment_sums,
    to_binary,
    to_lists,
)
from closecast.llm.crf import ChainCrf
from closecast.llm.tables import keyed_texts
from closecast.llm.tasks import Columns, map_slices
from closecast.llm.texts import TextBuffer

# ASCII byte classes. Two extra classes cover the remaining ASCII bytes and all non-ASCII bytes.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
]
BYTE_CLASS_COUNT = len(BYTE_CLASSES) + 2
BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES)
                if chr(byte) in chars
            ),
            default,
        )
        for byte, default in enumerate(
            [BYTE_CLASS_COUNT - 2] * 128 + [BYTE_CLASS_COUNT - 1] * 128
        )
    ]
)
SENTENCE_ENDS = list(b".?!")
SHORT_WORD_BYTES = 3
LINE_FEATURES = 2 * (BYTE_CLASS_COUNT + 4) + 4

# For training, documents are split into runs of lines, which are shuffled and grouped into chains.
RUN_LINES = 4
RUNS_PER_CHAIN = 3

SLICE_BYTES = 1 << 19

# Lines per feature block. Scoring immediately reduces each block to three values per line.
BLOCK_LINES = 1 << 14


@dataclass(frozen=True)
class QualityClassifier:
    """Classifies each non-blank line as good or bad from its own and its neighbours' features."""

    centre: np.ndarray
    scale: np.ndarray
    field: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 150_000,
        penalty: float = 3.0,
    ) -> QualityClassifier:
        """Train on a sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

        Sampling is hash-based and capped at ``max_documents`` documents and ``max_lines`` lines.
        Each line inherits its document's label. Runs of lines from different documents are
        concatenated into chains, so the CRF also sees label transitions within a sequence.

        Null labels and null ids are skipped, and conflicting labels resolve to 0. Without
        training data, every non-blank text scores 0.5.
        """
        valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
        valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("label"))
        sampled_labels = valid_labels.join(
            docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
        )
        sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
        sample = keyed_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        sample = sample.select(
            F.xxhash64("doc_id", "text_key").alias("lot"), "label", "text"
        )

        def extract_line_features(batch: pa.RecordBatch) -> Columns:
            lines = _Lines(batch["text"])
            features = np.concatenate(list(lines.features()))
            offsets = lines.offsets
            feature_offsets = np.arange(len(features) + 1) * LINE_FEATURES
            return {
                name: batch[name].take(segment_ids(offsets))
                for name in ("lot", "label")
            } | {
                "line": concat_ranges(0, np.diff(offsets)),
                "features": to_binary(features.ravel(), feature_offsets),
            }

        schema = "lot long, line long, label int, features binary"
        lines = map_slices(sample.distinct(), extract_line_features, schema)
        lines = lines.orderBy("lot", "line").limit(max_lines).toArrow()
        if not len(lines):
            untrained_crf = ChainCrf(np.zeros(3 * LINE_FEATURES + 1), 0.0)
            return cls(np.zeros(LINE_FEATURES), np.ones(LINE_FEATURES), untrained_crf)

        features = from_binary(lines["features"], np.float32)[0].reshape(
            -1, LINE_FEATURES
        )
        centre = features.mean(axis=0, dtype=float)
        scale = features.std(axis=0, dtype=float) + 0.01
        run_ids = np.cumsum(lines["line"].to_numpy() % RUN_LINES == 0)
        order = np.argsort(mix(run_ids), kind="stable")
        offsets = np.append(
            np.flatnonzero(run_starts(run_ids[order]))[::RUNS_PER_CHAIN], len(lines)
        )
        design_matrix = _add_neighbour_features(
            (features[order] - centre) / scale, offsets
        )
        crf = ChainCrf.fit(
            design_matrix, lines["label"].to_numpy()[order], offsets, penalty
        )
        return cls(centre, scale, crf)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's ``text`` and return ``doc_id``, ``score`` and ``line_scores``.

        ``line_scores`` holds the probability that each non-blank line is good, with no limit on
        line count. ``score`` is their mean weighted by line size in bytes, or 0 for null or blank
        text. A null ``doc_id`` stays null, duplicate rows get the same result, and other columns
        are ignored. Empty input produces an empty result.
        """
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        schema = "doc_id long, score double, line_scores array<double>"
        return map_slices(texts, self._score, schema, size=SLICE_BYTES)

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns."""

        def filter_by_score(batch: pa.RecordBatch) -> Columns:
            filtered = batch.filter(self._score(batch)["score"] >= min_score)
            return dict(zip(filtered.column_names, filtered.columns))

        docs = docs.withColumn("text", F.col("text").cast("string"))
        return map_slices(docs, filter_by_score, docs.schema, size=SLICE_BYTES)

    def _score(self, batch: pa.RecordBatch) -> Columns:
        lines, (bias, *weights) = _Lines(batch["text"]), self.field.weights
        sizes = lines.sizes
        offsets = lines.offsets
        coefs = np.reshape(weights, (3, LINE_FEATURES))
        scaled = ((block - self.centre) / self.scale for block in lines.features())
        line_term, prev_term, next_term = np.hstack(
            [np.einsum("kj,ij->ki", coefs, x) for x in scaled]
        )
        prev_idx, next_idx = _neighbour_indices(offsets)
        probs = self.field.weigh(
            bias + line_term + prev_term[prev_idx] + next_term[next_idx], offsets
        )
        total_bytes = np.maximum(segment_sums(sizes, offsets), 1)
        score = np.minimum(
            segment_sums(probs * sizes, offsets, np.float64) / total_bytes, 1
        )
        return {"score": score, "line_scores": to_lists(probs, offsets)}


class _Lines:
    """The non-blank lines of a text column, with their byte ``sizes`` and per-text ``offsets``."""

    def __init__(self, column: pa.Array) -> None:
        self._texts = texts = TextBuffer(column)
        has_words = np.diff(texts.line_words) > 0
        self._filled = np.flatnonzero(has_words)
        self.sizes = np.diff(texts.line_bounds)[self._filled]
        self.offsets = lengths_to_offsets(segment_sums(has_words, texts.line_offsets))
        self._in_repeat = texts.in_repeated_window(3)
        self._is_repeat = texts.repeats_earlier_line()

    def features(self) -> Iterator[np.ndarray]:
        """Yield the feature matrix in blocks, with one row per line."""
        yield np.zeros((0, LINE_FEATURES), np.float32)
        for start in range(0, len(self._filled), BLOCK_LINES):
            yield self._features(self._filled[start : start + BLOCK_LINES])

    def _features(self, lines: np.ndarray) -> np.ndarray:
        texts = self._texts
        starts = self._texts.line_bounds[lines]
        sizes = texts.line_bounds[lines + 1] - starts
        bins = np.repeat(np.arange(len(lines)) * BYTE_CLASS_COUNT, sizes)
        bins += BYTE_TO_CLASS.take(texts.data[concat_ranges(starts, sizes)])
        class_counts = np.bincount(
            bins, minlength=len(lines) * BYTE_CLASS_COUNT
        ).reshape(-1, BYTE_CLASS_COUNT)

        bounds = texts.line_words[np.append(lines, lines[-1] + 1)]
        words, bounds = slice(bounds[0], bounds[-1]), bounds - bounds[0]
        ends = texts.word_ends[words]
        hashes = texts.word_hashes[words]
        line_ids = segment_ids(bounds)
        word_lengths = ends - texts.word_starts[words]

        def mean_per_line(values: np.ndarray) -> np.ndarray:
            return segment_sums(values, bounds) / np.diff(bounds)

        ratios = [
            *(class_counts / sizes[:, None]).T,
            mean_per_line(word_lengths <= SHORT_WORD_BYTES),
            mean_per_line(~run_starts(hashes, line_ids)),
            mean_per_line(is_duplicated(hashes + mix(line_ids))),
            mean_per_line(self._in_repeat[words]),
        ]
        columns = [
            *ratios,
            *np.sqrt(ratios),
            np.log(np.diff(bounds)),
            np.log(mean_per_line(word_lengths)),
            np.isin(texts.data[ends[bounds[1:] - 1] - 1], SENTENCE_ENDS),
            self._is_repeat[lines],
        ]
        return np.column_stack(columns).astype(np.float32)


def _neighbour_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's previous and next line indices, clamped to the bounds of its chain."""
    line = np.arange(offsets[-1])
    chain = segment_ids(offsets)
    return np.maximum(line - 1, offsets[chain]), np.minimum(
        line + 1, offsets[chain + 1] - 1
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the design matrix: a bias column plus the features of each line and its neighbours."""
    prev_idx, next_idx = _neighbour_indices(offsets)
    return np.column_stack(
        [np.ones(len(features)), features, features[prev_idx], features[next_idx]]
    )
