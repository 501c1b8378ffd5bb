import math
import string
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closecast.llm.crf import ChainCrf
from closecast.llm.quality_classifier import QualityClassifier
from closecast.llm.queries import quality_scores, train_quality_classifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents,
    sample,
    with_conflicting_columns,
)
from tests.support import create_df, values

FEATURES = np.random.default_rng(0).normal(size=(10, 3))
LABELS = np.array([1, 0, 0, 1, 1, 0, 1, 1, 1, 0])
OFFSETS = np.array([0, 3, 4, 10])
CRF = ChainCrf(np.array([0.7, -1.1, 0.3]), coupling=0.9)


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    return train_quality_classifier(
        sample(spark, sample_dir), sample(spark, sample_dir, "labels")
    )


def reference_features(text):
    """Yield the byte length and feature vector of each non-blank line."""
    lines = [
        line + b"\n" for line in (text or "").encode().split(b"\n") if line.split()
    ]
    all_words = b"".join(lines).split()
    trigrams = list(zip(all_words, all_words[1:], all_words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ]
    char_classes, word_offset = [*char_classes, ".,;:'\"()-", "!?"], 0
    for line_index, line in enumerate(lines):
        words, class_counts = line.split(), [
            sum(chr(byte) in chars for byte in line) for chars in char_classes
        ]
        non_ascii = sum(byte > 127 for byte in line)
        ratios = [
            count / len(line)
            for count in (
                *class_counts,
                len(line) - sum(class_counts) - non_ascii,
                non_ascii,
            )
        ]
        ratios += [
            sum(len(word) <= 3 for word in words) / len(words),
            sum(left == right for left, right in pairwise(words)) / len(words),
            sum(words.count(word) > 1 for word in words) / len(words),
            len(repeated.intersection(range(word_offset, word_offset + len(words))))
            / len(words),
        ]
        word_offset += len(words)
        log_sizes = math.log(len(words)), math.log(sum(map(len, words)) / len(words))
        flags = words[-1][-1] in b".?!", line in lines[:line_index]
        yield len(line), [*ratios, *map(math.sqrt, ratios), *log_sizes, *flags]


def reference_score(classifier, text):
    """Score a document with a line-by-line forward-backward pass over 2x2 potentials."""
    if not (lines := list(reference_features(text))):
        return 0
    rows = [(np.array(row) - classifier.centre) / classifier.scale for _, row in lines]
    padded = [rows[0], *rows, rows[-1]]
    crf = classifier.field
    scores = [
        np.array([0, np.r_[1, row, prev_row, next_row] @ crf.weights])
        for prev_row, row, next_row in zip(padded, rows, padded[2:])
    ]

    def compute_messages(unary_scores):
        messages = [np.zeros(2)]
        for score in unary_scores[:-1]:
            messages.append(
                np.logaddexp.reduce(messages[-1] + score + crf.coupling * np.eye(2), 1)
            )
        return messages

    log_joint = (
        np.array(scores)
        + compute_messages(scores)
        + compute_messages(scores[::-1])[::-1]
    )
    marginals = np.exp(log_joint[:, 1] - np.logaddexp(*log_joint.T))
    return np.average(marginals, weights=[size for size, _ in lines])


def test_scores_match_reference_implementation(spark, sample_dir, classifier):
    texts = [text for (text,) in sample(spark, sample_dir).select("text").take(150)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(texts[:40]).replace(". ", ".\n")]
    actual = [
        score for _, score, _ in values(classifier.score(documents(spark, texts)))
    ]
    assert actual == pytest.approx(
        [reference_score(classifier, text) for text in texts], abs=1e-5
    )


def test_scores_million_line_document_in_bounded_memory(classifier):
    block = "So.\nAnd\n#$\nto 1.\n"
    batch = pa.record_batch({"text": [block * 250_000]})
    tracemalloc.start()
    try:
        [score], (_, peak) = (
            classifier._score(batch)["score"],
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak < 250e6 and score == pytest.approx(
        reference_score(classifier, block * 500), abs=2e-3
    )


@pytest.mark.parametrize("block_items", [1, 2, 256])
def test_marginals_and_likelihood_match_exhaustive_enumeration(
    monkeypatch, block_items
):
    monkeypatch.setattr("closecast.llm.crf.BLOCK_ITEMS", block_items)
    marginals, loss = [], 0
    for start, end in pairwise(OFFSETS):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        scores = labellings @ FEATURES[start:end] @ CRF.weights
        probabilities = np.exp(
            scores + CRF.coupling * (np.diff(labellings) == 0).sum(axis=1)
        )
        probabilities /= probabilities.sum()
        marginals += list(probabilities @ labellings)
        loss -= np.log(probabilities[(labellings == LABELS[start:end]).all(axis=1)][0])
    assert CRF.marginals(FEATURES, OFFSETS) == pytest.approx(marginals)
    assert CRF.loss(FEATURES, LABELS, OFFSETS)[0] == pytest.approx(loss)


def test_fit_converges_to_local_minimum():
    def objective(params):
        loss, _ = ChainCrf(params[:-1], params[-1]).loss(FEATURES, LABELS, OFFSETS)
        return loss + params @ params / 2

    model = ChainCrf.fit(FEATURES, LABELS, OFFSETS, penalty=1)
    optimum = np.append(model.weights, model.coupling)
    steps = np.vstack([np.eye(4), -np.eye(4)]) / 100
    assert all(objective(optimum + step) > objective(optimum) for step in steps)


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert (
        scores_df.filter("score BETWEEN 0 AND 1").count()
        == sample(spark, sample_dir).count()
    )
    rows = (
        scores_df.filter("held_out")
        .join(sample(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, classifier):
    flipped = F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)")
    labels_df = sample(spark, sample_dir, "labels").withColumn("quality", flipped)
    retrained = train_quality_classifier(
        sample(spark, sample_dir).repartition(3), labels_df
    )
    assert retrained.field.weights == pytest.approx(classifier.field.weights)


def test_document_score_is_length_weighted_mean_of_line_scores(
    spark, sample_dir, classifier
):
    labelled_df = sample(spark, sample_dir).join(
        sample(spark, sample_dir, "labels"), "doc_id"
    )
    texts = (text for (text,) in values(labelled_df.filter("quality = 1"), "text"))
    clean_line = next(
        line for text in texts for line in text.split("\n") if 400 < len(line) < 800
    )
    # Deliberately corrupted for the test.
    corrupted_line = clean_line.replace(" ", "### ")
    row = classifier.score(
        documents(spark, [f"{clean_line}\n\n{corrupted_line}"])
    ).first()
    assert row.line_scores[0] > 0.5 > row.line_scores[1]
    sizes = [len(line.encode()) + 1 for line in (clean_line, corrupted_line)]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=sizes))


def test_scores_edge_cases_and_filters_without_modifying_rows(
    spark, sample_dir, classifier
):
    sample_rows = [
        (20 + n, row.text) for n, row in enumerate(sample(spark, sample_dir).take(10))
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *sample_rows * 2, (None, "A line.\n" * 20_000)]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    scores = values(classifier.score(docs_df), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[:3] == [(0, 0), (1, 0), (2, 0)] and len(set(scores)) == len(set(rows))

    passing_ids = {doc_id for doc_id, score in scores if score >= 0.3}
    expected = [row for row in docs_df.collect() if row.doc_id in passing_ids]
    assert expected and Counter(classifier.keep(docs_df, 0.3).collect()) == Counter(
        expected
    )
    assert classifier.score(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([(0, None), (None, 1), (9, 0)], 0.5, 0.5),
        ([(0, 1)], 0.51, 1),
        ([(0, 1), (0, 0)], 0, 0.49),
    ],
)
def test_fit_handles_missing_single_class_and_conflicting_labels(
    spark, labels, low, high
):
    docs_df = documents(spark, ["Some words.\nSome more."])
    model = QualityClassifier.fit(
        docs_df, create_df(spark, "doc_id long, quality int", labels)
    )
    assert low <= model.score(docs_df).first().score <= high
