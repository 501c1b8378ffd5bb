import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from closecast.llm.language_id import MAX_LANGUAGES, SLOT_BITS, LanguageBloomFilters
from closecast.llm.queries import predicted_languages
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    create_documents,
    sample,
    with_conflicting_columns,
)
from tests.support import create_df, values


def generate_random_text(alphabet, seed, words=200):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(words))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels_df = sample(spark, sample_dir).select("doc_id", "lang")
    rows = predicted_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.97


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    # Only document 5 is held out: the CRC-32 of "5" has remainder 2, and that of "0" does not.
    rows = [
        (0, generate_random_text("abc", 0), "seen", "web", 0),
        (5, generate_random_text("xyz", 1), "unseen", "web", 0),
    ]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = values(
        predicted_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert predictions == [(0, False, "seen"), (5, True, "seen")]


def test_handles_more_than_eight_languages_and_edge_case_rows(spark):
    alphabets = [string.ascii_lowercase[i : i + 2] for i in range(0, 20, 2)] + ["αβγ"]
    train_rows = [
        (0, generate_random_text(alphabet, 0), alphabet, None, None)
        for alphabet in alphabets
    ]
    train_rows += [
        (1, None, "ab", None, None),
        (None, generate_random_text("cd", 2), None, None, None),
    ]
    filters = LanguageBloomFilters.fit(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, train_rows * 2))
    )

    texts = [
        generate_random_text(alphabet.upper(), 1, words=5) for alphabet in alphabets
    ]
    texts += [
        None,
        "",
        "12 + 3 🙂",
        "日本語",
        generate_random_text("st", 3, words=50_000),
    ]
    rows = [*enumerate(texts), (99, "cdcd"), (99, "cdcd"), (None, "efef")]
    predictions = values(
        filters.predict(with_conflicting_columns(create_documents(spark, rows)))
    )
    expected = [*alphabets, "und", "und", "und", "ab", "st", "cd", "cd", "ef"]
    assert [language for _, language, _ in predictions] == expected
    assert [score for _, _, score in predictions[11:15]] == [0, 0, 0, 0]


def test_score_corrects_for_false_positives_in_saturated_filter(spark):
    saturated_bits = np.random.default_rng(0).random((1, 1 << SLOT_BITS)) < 0.7
    filters = LanguageBloomFilters(["crowded"], saturated_bits.astype(np.uint8))
    assert filters.false_positive_rates() == pytest.approx([0.49], abs=0.01)
    docs_df = documents(
        spark, [generate_random_text(string.ascii_lowercase, 0, words=5000)]
    )
    assert filters.predict(docs_df).first().score < 0.03


def test_empty_training_set_predicts_undetermined(spark):
    filters = LanguageBloomFilters.fit(documents(spark, []))
    assert values(filters.predict(documents(spark, ["some words"]))) == [
        (0, "und", 0.0)
    ]
    assert filters.predict(documents(spark, [])).collect() == []


def extract_ngrams(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f"  {text.lower()}  ".encode())
    return [
        ngram
        for i in range(len(normalized) - 3)
        if (ngram := normalized[i : i + 4]).strip()
    ]


def hash_to_slots(ngram):
    value = int.from_bytes(ngram)
    for multiplier in (0x9E3779B1, 0x85EBCA6B):
        value = (value ^ value >> 15) * multiplier % 2**32
        yield value >> 32 - SLOT_BITS


def test_predictions_match_reference_bloom_filter_per_language(spark, sample_dir):
    docs_df = sample(spark, sample_dir).filter("doc_id < 120")
    rows = values(docs_df, "doc_id", "lang", "text")
    counts = defaultdict(Counter)
    for _, lang, text in rows[:80]:
        counts[lang].update(extract_ngrams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    filters = {
        lang: {
            slot
            for ngram, count in lang_counts.items()
            if count / totals[lang]
            >= max(5e-6, *(counts[x][ngram] / totals[x] / 4 for x in totals))
            for slot in hash_to_slots(ngram)
        }
        for lang, lang_counts in counts.items()
    }

    def compute_score(lang, ngrams):
        hit_rate = np.mean(
            [filters[lang].issuperset(hash_to_slots(ngram)) for ngram in ngrams]
        )
        false_positive_rate = (len(filters[lang]) / 2**SLOT_BITS) ** 2
        return max((hit_rate - false_positive_rate) / (1 - false_positive_rate), 0)

    predictions = values(
        LanguageBloomFilters.fit(docs_df.filter("doc_id < 80")).predict(docs_df)
    )
    for (_, _, text), (_, predicted_lang, best_score) in zip(
        rows, predictions, strict=True
    ):
        scores = {lang: compute_score(lang, extract_ngrams(text)) for lang in filters}
        assert (
            best_score == pytest.approx(max(scores.values())) == scores[predicted_lang]
        )


def test_fit_rejects_more_than_max_languages(spark):
    docs_df = spark.range(MAX_LANGUAGES + 1).selectExpr(
        "string(id) AS lang", "'text' AS text"
    )
    with pytest.raises(ValueError, match="more than 1024"):
        LanguageBloomFilters.fit(docs_df)
