import math
import random
import string
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from closecast.llm import kneser_ney
from closecast.llm.kneser_ney import KneserNey
from closecast.llm.quality_rules import MEASURES, QualityRules
from closecast.llm.queries import evaluate_quality_rules
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, values


def measures(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    non_blank_lines = [line for line in lines if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(non_blank_lines) - len(set(non_blank_lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def extract_ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney(texts, order, min_count):
    """Return a dict-based interpolated modified Kneser-Ney probability function."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounted = {}
    totals = defaultdict(float)
    backoff_mass = defaultdict(float)
    for n, ngram_counts in counts.items():
        t = Counter(ngram_counts.values())
        discounts = [0.5, 1.0, 1.5]
        if all(t[k] for k in (1, 2, 3, 4)):
            y = t[1] / (t[1] + 2 * t[2])
            fitted = [
                1 - 2 * y * t[2] / t[1],
                2 - 3 * y * t[3] / t[2],
                3 - 4 * y * t[4] / t[3],
            ]
            discounts = fitted if min(fitted) > 0 else discounts
        for ngram, count in ngram_counts.items():
            is_pruned = n > 2 and count < min_count
            discount = count if is_pruned else discounts[min(count, 3) - 1]
            discounted[ngram] = count - discount
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context = ngram[:-1]
        backoff_prob = probability(ngram[1:])
        if context not in totals:
            return backoff_prob
        return (
            discounted.get(ngram, 0) + backoff_mass[context] * backoff_prob
        ) / totals[context]

    return probability


@pytest.mark.parametrize("order, min_count, size", [(5, 1, 10**6), (4, 2, 500)])
def test_perplexities_match_reference_regardless_of_sharding(
    spark, sample_dir, monkeypatch, order, min_count, size
):
    monkeypatch.setattr(kneser_ney, "SHARD_GRAMS", size)
    texts = [text for (text,) in sample(spark, sample_dir).select("text").take(60)]
    train_texts = [*texts[:40], None]
    eval_texts = [*texts[30:], *EDGE_CASE_TEXTS]
    probability = reference_kneser_ney(train_texts, order, min_count)
    context = b" the"[1 - order :]
    assert sum(
        probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    model = KneserNey.fit(documents(spark, train_texts), order, min_count)
    eval_df = documents(spark, eval_texts).withColumnRenamed("doc_id", "text_key")
    actual = [perplexity for _, perplexity in values(model.perplexities(eval_df, size))]
    log_probs = [
        [math.log(probability(ngram)) for ngram in extract_ngrams(text, order)]
        for text in eval_texts
    ]
    assert actual == pytest.approx(
        [math.exp(-sum(row) / len(row)) for row in log_probs], rel=1e-5
    )


def test_sample_metrics_match_reference_and_high_quality_documents_pass(
    spark, sample_dir
):
    result_df = evaluate_quality_rules(spark, sample_dir)
    texts = values(sample(spark, sample_dir), "doc_id", "text")
    expected = [(doc_id, *measures(text)) for doc_id, text in texts]
    assert values(result_df, "doc_id", *MEASURES, "base_failed") == expected
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()

    labelled_df = result_df.join(sample(spark, sample_dir, "labels"), "doc_id").filter(
        "n_words >= 50"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05


def test_perplexity_bounds_and_filter_results_match_reference(spark, sample_dir):
    def compute_iqr_bounds(numbers, bin_width, min_margin=0):
        q1, q3 = np.percentile(
            [round(value / bin_width) * bin_width for value in numbers], [25, 75]
        )
        margin = max(3 * (q3 - q1), min_margin)
        return q1 - margin, q3 + margin

    def symbol_ratio(text):
        return sum(not (c.isalpha() or c.isspace()) for c in text) / len(text)

    docs_df = sample(spark, sample_dir).filter("doc_id < 150")
    rows = values(docs_df, "doc_id", "lang", "text")
    passing = {(lang, text) for _, lang, text in rows if not measures(text)[-1]}
    max_ratio = (
        compute_iqr_bounds(map(symbol_ratio, {text for _, text in passing}), 1e-4)[1]
        + 1e-4
    )
    non_repetitive = [
        text for *_, text in rows if 2 * measures(text)[4] <= measures(text)[0]
    ]
    probability = cache(
        reference_kneser_ney(
            [text for text in non_repetitive if symbol_ratio(text) <= max_ratio], 5, 2
        )
    )
    cross_entropy = {
        t: -np.mean(np.log(list(map(probability, extract_ngrams(t, 5)))))
        for *_, t in rows
    }

    baseline = [
        (lang, cross_entropy[text])
        for lang, text in passing
        if symbol_ratio(text) <= max_ratio
    ]
    lang_counts = Counter(lang for lang, _ in baseline)
    result_df = QualityRules().judge(docs_df)
    assert min(lang_counts.values()) < 20 <= max(lang_counts.values())
    for (_, lang, text), row in zip(
        rows, result_df.orderBy("doc_id").collect(), strict=True
    ):
        entropies = [
            value
            for other, value in baseline
            if other == lang or lang_counts[lang] < 20
        ]
        low, high = compute_iqr_bounds(entropies, 0.002, math.log(1.15))
        assert row[-3:] == pytest.approx(
            tuple(np.exp([cross_entropy[text], low, high])), rel=1e-4
        )
        assert row.kept == (
            (lang, text) in passing and low <= cross_entropy[text] <= high
        )


def test_rejects_noise_with_unlisted_symbols_or_unseen_language(spark, sample_dir):
    # Deliberately corrupt the data: swap the noise symbols and add random text in a new language.
    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(80)
    )
    swapped = F.translate("text", "#*$%&|<>", "~^@+={}_")
    docs_df = sample(spark, sample_dir).withColumn("text", swapped)
    result_df = QualityRules().judge(
        docs_df.union(create_df(spark, DOCUMENT_SCHEMA, [(-1, noise, "pt", "", 0)]))
    )
    assert values(result_df.filter("doc_id = -1"), "base_failed", "kept") == [
        (False, False)
    ]

    labelled_df = result_df.join(sample(spark, sample_dir, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05


def test_rejects_high_and_low_perplexity_and_handles_edge_cases(spark, sample_dir):
    rng = random.Random(0)
    noise = " ".join("".join(rng.choices(string.ascii_letters, k=7)) for _ in range(80))
    repetitive = " ".join("z" * length for length in range(40, 120))
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b c\n \na b c\n \na b c ",
        " ".join(prose(0, 30_000)),
    ]
    rows = [
        (-1, noise, "en"),
        (-2, repetitive, "en"),
        (None, repetitive, "en"),
        (-2, repetitive, "en"),
    ]
    rows += [(-10 - i, text, None) for i, text in enumerate(edge_cases)]
    extra_df = create_df(spark, DOCUMENT_SCHEMA, [(*row, None, None) for row in rows])
    result_df = QualityRules().judge(
        with_conflicting_columns(sample(spark, sample_dir).union(extra_df))
    )
    actual = result_df.filter("doc_id < 0 OR doc_id IS NULL").collect()

    expected = [(doc_id, *measures(text)) for doc_id, text, _ in rows]
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert all(row.kept is False for row in actual if row.n_words < 30_000)
    by_id = {row.doc_id: row for row in actual}
    assert not by_id[-1].base_failed and by_id[-1].perplexity > by_id[-1].max_perplexity
    assert not by_id[-2].base_failed and by_id[-2].perplexity < by_id[-2].min_perplexity


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    result_df = QualityRules().judge(documents(spark, texts))
    assert values(result_df, "n_words", "base_failed", "kept") == [
        (0, True, False)
    ] * len(texts)


def test_batched_shard_lookups_match_local_perplexities(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("closecast.llm.kneser_ney.SHARD_GRAMS", 20_000)
    monkeypatch.setattr("closecast.llm.kneser_ney.TILE_REQUESTS", 50_000)
    texts_df = sample(spark, sample_dir, "documents").selectExpr(
        "doc_id AS text_key", "text"
    )
    model = KneserNey.fit(texts_df)
    local, sharded = (
        dict(model.perplexities(texts_df, limit).collect()) for limit in (10**7, 0)
    )
    assert model.shard_count > 2 and len(sharded) == texts_df.count()
    assert sharded == pytest.approx(local, rel=1e-9)
