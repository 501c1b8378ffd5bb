import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closecast.llm import queries, suffix_array
from closecast.llm.anchors import AnchorSpanFinder
from closecast.llm.copied_bytes import SubstringDeduplicator
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents,
    prose,
    sample,
    with_conflicting_columns,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 2, 97, 255]), max_size=120).map(
    bytes
)


def reference_remove_copies(rows, min_bytes=50):
    """Return ``(doc_id, size, kept bytes, removed spans)`` per row by indexing all byte n-grams."""
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[offset : offset + min_bytes], doc_id)
    results = []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_ids[data[offset : offset + min_bytes]] < doc_id:
                removal_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans, offset = [], 0
        for is_removed, run in groupby(removal_mask):
            start, offset = offset, offset + len(list(run))
            spans += [(start, offset)] * is_removed
        kept_bytes = bytes(
            byte for byte, is_masked in zip(data, removal_mask) if not is_masked
        )
        results.append((doc_id, len(data), kept_bytes, spans))
    return sorted(results, key=repr)


def collect_removal_results(deduplicator, docs_df):
    rows = deduplicator.remove(docs_df).collect()
    return sorted(
        ((*r[:2], bytes(r.kept), list(map(tuple, r.removed))) for r in rows), key=repr
    )


@settings(deadline=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 130))
def test_suffixes_are_sorted_to_requested_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array.suffix_array(data, depth)
    prefixes = [text[offset : offset + depth] for offset in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert list(suffix_array.common_prefix_lengths(data, order, depth)) == expected_lcp


def test_only_s_type_suffixes_are_sorted_directly(monkeypatch):
    def spy_sort(data, starts, depth):
        recorded_starts.extend(starts)
        return original_sort(data, starts, depth)

    text = b"mississippi  mississippii"
    recorded_starts = []
    original_sort = suffix_array._sort_directly
    monkeypatch.setattr(suffix_array, "_sort_directly", spy_sort)
    order = suffix_array.suffix_array(np.frombuffer(text, np.uint8), len(text))
    assert list(order) == sorted(range(len(text)), key=lambda i: text[i:])
    assert recorded_starts == [i for i in range(len(text)) if text[i:] < text[i + 1 :]]


def test_removes_50_byte_match_but_not_49_bytes_or_match_spanning_documents(spark):
    passage = " ".join(prose(1, 30))
    texts = [
        passage[:60],
        passage[60:],
        f"<{passage[5:54]}>",
        f"[{passage[5:55]}]",
        passage[30:90],
    ]
    spans = [
        removed
        for *_, removed in collect_removal_results(
            SubstringDeduplicator(), documents(spark, texts).coalesce(1)
        )
    ]
    assert spans == [[], [], [], [(1, 51)], []]


@pytest.mark.parametrize(
    "remover",
    [
        SubstringDeduplicator(),
        SubstringDeduplicator(50, 3000, 4),
        SubstringDeduplicator(17, 9000, 16),
        SubstringDeduplicator(5, 50_000, 8),
    ],
    ids=["plain", "crowded", "short", "shorter than an anchor"],
)
def test_overlapping_and_frequent_duplicates_match_brute_force(spark, remover):
    rng = random.Random(5)
    base_texts = [" ".join(prose(seed, 40, 50)) for seed in range(4)] + [
        "ab" * 90,
        "-" * 170,
        "é日" * 40,
    ]

    def generate_fragment():
        text = rng.choice(base_texts)
        return text[rng.randrange(60) : rng.randrange(60, 200)] + rng.choice(
            ["", "\0", "#7"]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(5)))
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 190), texts + [base_texts[0]] * 40))
    assert collect_removal_results(
        remover, create_documents(spark, rows)
    ) == reference_remove_copies(rows, remover.min_bytes)


def test_edge_case_rows_and_long_texts_match_brute_force(spark):
    passage = " ".join(prose(2, 20))
    long_text = " ".join(prose(3, 40_000)) + "z" * 90_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, passage),
        (30, passage),
        (30, passage * 2),
    ]
    rows += [
        (None, passage),
        (None, None),
        (31, passage),
        (31, passage),
        (40, long_text),
    ]
    rows += [(41, long_text[7:200_000] + "!" + long_text[200_000:])]
    docs_df = with_conflicting_columns(create_documents(spark, rows)).withColumn(
        "kept", F.lit(1)
    )
    assert collect_removal_results(
        SubstringDeduplicator(), docs_df
    ) == reference_remove_copies(rows)


@pytest.mark.parametrize("texts", [[], [None, ""], ["nothing here comes twice, " * 5]])
def test_corpus_without_cross_document_duplicates_is_unchanged(spark, texts):
    assert collect_removal_results(
        SubstringDeduplicator(), documents(spark, texts)
    ) == reference_remove_copies(enumerate(texts))


def test_passage_in_every_document_is_spread_across_partition_keys(spark):
    passage = " ".join(prose(4, 30))
    texts_df = spark.range(0, 3000, 1, 3).selectExpr("id AS doc_id", "0 AS text_key")
    texts_df = texts_df.withColumn("text", F.lit(passage.encode()))
    keys_df = (
        AnchorSpanFinder(50, crowd=100)
        .stretches(texts_df)
        .select(F.explode(F.array_distinct("home")))
    )
    assert keys_df.groupBy("col").count().agg(F.max("count")).first()[0] < 150


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = reference_remove_copies(
        sample(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, queries.copied_byte_counts(spark, sample_dir).collect())
    ) == sorted(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, spans in expected
    )
