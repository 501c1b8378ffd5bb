"""Rule-based quality filters for short documents, repetitive documents and perplexity outliers."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import segment_sums
from closecast.llm.kneser_ney import KneserNey
from closecast.llm.tasks import Columns, map_slices
from closecast.llm.texts import TextBuffer
from closecast.operators.joins import lookup
from closecast.runtime import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Symbols that are rare in prose.
SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

REPEAT_WINDOW = 3

# Matches any character that is not a letter, combining mark or whitespace, in any script.
NON_LETTER_PATTERN = r"[^\pL\pM\pZ\s]"

# Histogram bin widths for the quartiles of log perplexity and of the non-letter ratio.
BIN_WIDTH = 0.002
NON_LETTER_BIN_WIDTH = 0.0001

Counts = Column | np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Applies count-based rules, then a per-language perplexity range.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated trigrams.

    Perplexity comes from a Kneser-Ney model: unusually low values indicate boilerplate and
    unusually high values indicate noise. A model trained on the whole corpus would treat its
    low-quality text as normal, so training uses only likely clean texts: those that are not
    repetitive and whose non-letter ratio is not an outlier. This selection rejects no documents.

    Outlier thresholds lie ``fence`` interquartile ranges beyond the quartiles of the distinct texts
    that pass the base rules, so a clean corpus does not lose a fixed fraction of its documents.
    Each language's range is computed this way from the log perplexity of its likely clean texts,
    with a multiplicative margin of at least ``min_margin``. Languages with fewer than
    ``min_band_texts`` such texts fall back to the range pooled across all languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    fence: float = 3.0
    min_margin: float = 1.15
    min_band_texts: int = 20

    def judge(self, docs: DataFrame, model: KneserNey | None = None) -> DataFrame:
        """Return ``doc_id``, measures, ``base_failed``, ``kept`` and perplexities for each row.

        ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``,
        ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words``
        words in repeated trigrams. ``min_perplexity`` and ``max_perplexity`` are the inclusive
        bounds for ``perplexity``. If ``model`` is given, no model is trained on the corpus.

        Texts are never truncated. Null or empty texts have measures of 0 and are rejected. A null
        ``lang`` is treated as its own language, and a null ``doc_id`` stays null. Duplicate rows
        get the same result. Other columns are ignored. Empty input produces an empty result.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.col("lang").cast("string"),
            F.col("text").cast("string"),
            F.xxhash64("text").alias("text_key"),
        )
        measure_fields = ", ".join(f"{name} long" for name in MEASURES)
        schema = f"doc_id long, lang string, text_key long, sign_share double, {measure_fields}"
        measures = materialize(map_slices(texts, _compute_measures, schema))
        base_failed = self._fails(F.col("n_words"), F.col("n_repeat_words"))

        passing = (
            measures.filter(~base_failed).select("text_key", "sign_share").distinct()
        )
        q1, q3 = _quartiles(F.col("sign_share"), NON_LETTER_BIN_WIDTH)
        upper_fence = q3 + self.fence * (q3 - q1) + NON_LETTER_BIN_WIDTH
        max_non_letter_ratio = passing.agg(upper_fence).first()[0] or 1.0
        training_filter = partial(self._likely_clean, most_signs=max_non_letter_ratio)
        model = model or KneserNey.fit(texts, self.order, chosen=training_filter)

        scored = materialize(lookup(measures, model.perplexities(texts), ["text_key"]))
        clean = scored.filter(
            ~base_failed & (F.col("sign_share") <= max_non_letter_ratio)
        )
        in_range = F.expr("perplexity BETWEEN min_perplexity AND max_perplexity")
        return self._with_bands(scored, clean).select(
            "doc_id",
            *MEASURES,
            base_failed.alias("base_failed"),
            (~base_failed & in_range).alias("kept"),
            "perplexity",
            "min_perplexity",
            "max_perplexity",
        )

    def _fails(self, n_words: Counts, n_repeat_words: Counts) -> Counts:
        return (n_words < max(self.min_words, 1)) | self._repetitive(
            n_words, n_repeat_words
        )

    def _repetitive(self, n_words: Counts, n_repeat_words: Counts) -> Counts:
        return 100 * n_repeat_words > self.max_repeat_percent * n_words

    def _likely_clean(self, column: pa.Array, most_signs: float) -> np.ndarray:
        """Flag likely clean texts. Recomputing this during training is cheaper than a join."""
        texts = TextBuffer(column)
        is_repetitive = self._repetitive(
            texts.word_counts, _count_repeated_words(texts)
        )
        return ~is_repetitive & (_non_letter_ratios(column) <= most_signs)

    def _with_bands(self, scored: DataFrame, clean: DataFrame) -> DataFrame:
        q1, q3 = _quartiles(F.log("perplexity"), BIN_WIDTH)
        margin = F.greatest(self.fence * (q3 - q1), F.log(F.lit(self.min_margin)))
        bound_cols = [
            F.exp(q1 - margin).alias("min_perplexity"),
            F.exp(q3 + margin).alias("max_perplexity"),
        ]
        distinct_texts = clean.select("lang", "text_key", "perplexity").distinct()
        metadata_cols = F.grouping("lang").alias("pooled"), F.count("*").alias("texts")
        bounds = materialize(
            distinct_texts.rollup("lang").agg(*metadata_cols, *bound_cols)
        )
        lang_bounds = bounds.filter(
            (F.col("pooled") == 0) & (F.col("texts") >= self.min_band_texts)
        )
        joined = lookup(scored, lang_bounds, ["lang"], nulls_match=True)
        pooled = (
            bounds.filter("pooled = 1")
            .select("min_perplexity", "max_perplexity")
            .first()
        )
        return joined.fillna(pooled.asDict()) if pooled else joined


def _quartiles(value: Column, bin_width: float) -> tuple[Column, Column]:
    """Return Q1 and Q3 aggregates. Binning limits the distinct values each task has to count."""
    quartile_bins = F.percentile(F.round(value / bin_width), [0.25, 0.75])
    return quartile_bins[0] * bin_width, quartile_bins[1] * bin_width


def _non_letter_ratios(texts: pa.Array) -> np.ndarray:
    non_letters = pc.count_substring_regex(texts, NON_LETTER_PATTERN)
    length = pc.utf8_length(texts)
    return non_letters.fill_null(0).to_numpy() / np.maximum(
        length.fill_null(0).to_numpy(), 1
    )


def _count_repeated_words(texts: TextBuffer) -> np.ndarray:
    return segment_sums(texts.in_repeated_window(REPEAT_WINDOW), texts.word_offsets)


def _compute_measures(batch: pa.RecordBatch) -> Columns:
    texts = TextBuffer(batch["text"])
    return {
        "n_words": texts.word_counts,
        "word_chars": segment_sums(
            texts.in_word & texts.starts_character, texts.offsets
        ),
        "n_symbols": segment_sums(IS_SYMBOL.take(texts.data), texts.offsets),
        "n_dup_lines": segment_sums(texts.repeats_earlier_line(), texts.line_offsets),
        "n_repeat_words": _count_repeated_words(texts),
        "sign_share": _non_letter_ratios(batch["text"]),
    }
