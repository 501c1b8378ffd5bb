"""Language identification with bit-sliced Bloom filters of n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm.arrays import from_binary, segment_ids
from closecast.llm.tasks import Columns, count_keys, map_slices
from closecast.llm.texts import byte_ngrams, add_boundary_markers
from closecast.runtime import materialize

UNDETERMINED = "und"

NGRAM_BYTES = 4
BLANK_NGRAM = int.from_bytes(b" " * NGRAM_BYTES)

# Maps non-letter ASCII bytes to spaces before n-gram extraction.
BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)

# Each filter has 2**20 slots, so the filters use at most 128 MB in total.
SLOT_BITS = 20
MAX_LANGUAGES = 1024

# Odd multipliers for the two Bloom filter hash functions.
HASH_MULTIPLIERS = np.uint32([0x9E3779B1, 0x85EBCA6B])

# Maps each byte value to its bits, least significant first.
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """One Bloom filter of characteristic n-grams per language, all using the same hash functions.

    ``masks[i, slot]`` packs that slot's bits for languages 8i to 8i + 7, so the bitwise AND of an
    n-gram's slots identifies every language whose filter matches it.
    """

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_frequency: float = 5e-6,
        min_frequency_ratio: float = 0.25,
    ) -> LanguageBloomFilters:
        """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

        An n-gram is added to a language's filter if its relative frequency in that language is at
        least ``min_frequency``, which bounds the filter's load for any corpus. It must also reach
        ``min_frequency_ratio`` times its highest frequency in any language; otherwise quoted
        foreign text would add it to every filter.
        """
        labeled = docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        labeled = labeled.filter(F.col("lang").isNotNull())
        language_counts = (
            labeled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")

        def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
            grams, text_idx = _extract_ngrams(batch["text"])
            lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            return (lang_ids.astype(np.int64) << 32)[text_idx] | grams

        counts = count_keys(labeled, extract_keys)
        counts = materialize(counts.selectExpr("key >> 32 AS language", "key", "count"))
        totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
        frequencies = counts.join(F.broadcast(totals), "language").selectExpr(
            "language", f"key & {0xFFFFFFFF} AS gram", "count / total AS share"
        )
        frequent = frequencies.filter(F.col("share") >= min_frequency)
        frequent = frequent.withColumn(
            "most", F.max("share").over(Window.partitionBy("gram"))
        )
        selected = frequent.filter(
            F.col("share") >= min_frequency_ratio * F.col("most")
        )

        def build_filter(grams: pa.Table) -> pa.Table:
            bits = np.zeros(1 << SLOT_BITS, bool)
            for slots in _hash_to_slots(grams["gram"].to_numpy()):
                bits[slots] = True
            return pa.table(
                {"language": grams["language"][:1], "bits": [bytes(np.packbits(bits))]}
            )

        masks = np.zeros(((len(languages) + 7) // 8, 1 << SLOT_BITS), np.uint8)
        filters = selected.groupBy("language").applyInArrow(
            build_filter, "language long, bits binary"
        )
        for lang_id, bits in filters.collect():
            masks[lang_id // 8] |= (
                np.unpackbits(np.frombuffer(bits, np.uint8)) << lang_id % 8
            )
        return cls(languages, masks)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ BYTE_TO_BITS for plane in self.masks
        ]
        return (np.ravel(set_bits)[: len(self.languages)] / (1 << SLOT_BITS)) ** len(
            HASH_MULTIPLIERS
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from ``text``.

        The score is the fraction of the full text's n-grams that match the language's filter,
        corrected for false positives. Ties are broken by most training rows, then by language
        name ascending. Null texts and texts without letters get "und" with score 0, as do all
        texts if the model has no languages. A null ``doc_id`` is preserved, duplicate rows get
        the same result, and other columns are ignored. Empty input gives an empty result.
        """
        masks_bc = docs.sparkSession.sparkContext.broadcast(self.masks)
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            num_rows = len(batch)
            grams, text_idx = _extract_ngrams(batch["text"])
            slots = list(_hash_to_slots(grams))
            bin_offsets = text_idx * 256
            hits = np.zeros((num_rows, 8 * len(masks_bc.value)))
            for i, plane in enumerate(masks_bc.value):
                matches = reduce(np.bitwise_and, map(plane.take, slots))
                histogram = np.bincount(
                    bin_offsets + matches, minlength=num_rows * 256
                ).reshape(num_rows, 256)
                hits[:, 8 * i : 8 * i + 8] = histogram @ BYTE_TO_BITS
            gram_counts = np.maximum(np.bincount(text_idx, minlength=num_rows), 1)
            scores = np.zeros((num_rows, len(labels)))
            hit_rates = hits[:, : len(fp_rates)] / gram_counts[:, None]
            scores[:, :-1] = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
            best_idx = np.where(
                batch["has_letter"], scores.argmax(axis=1), len(labels) - 1
            )
            return {
                "lang_pred": labels.take(best_idx),
                "score": scores[np.arange(num_rows), best_idx],
            }

        texts = docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        texts = texts.withColumn(
            "has_letter", F.col("text").rlike(r"\p{L}").eqNullSafe(True)
        )
        return map_slices(
            texts, predict_batch, "doc_id long, lang_pred string, score double"
        )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-blank n-grams of the lowercased texts and each n-gram's text index."""
    padding = b" " * (NGRAM_BYTES // 2)
    data, offsets = from_binary(
        add_boundary_markers(pc.utf8_lower(texts), padding, padding)
    )
    grams, offsets = byte_ngrams(
        BYTE_NORMALIZATION_TABLE.take(data), offsets, NGRAM_BYTES
    )
    non_blank = grams != BLANK_NGRAM
    return grams[non_blank], segment_ids(offsets)[non_blank]


def _hash_to_slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    hashes = grams.astype(np.uint32)
    for multiplier in HASH_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 15)) * multiplier
        yield hashes >> 32 - SLOT_BITS
