from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import ceil

import pytest
from pyspark.sql import functions as F

from closecast.llm.mixing import SourceMixer, assign_cyclic_weights
from closecast.llm.queries import source_mix
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, plan_of, recorded_writes, values


def create_corpus(spark, doc_sizes_by_source):
    doc_specs = [
        (source, size)
        for source, sizes in doc_sizes_by_source.items()
        for size in sizes
    ]
    rows = [
        (n, "word " * size, None, source, None)
        for n, (source, size) in enumerate(doc_specs)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = create_corpus(
        spark, dict.fromkeys(["b", None, "B", "", "🙂", "￮", "a"], [1])
    )
    weights = dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect())
    assert weights == {"": 5, "B": 2, "a": 1, "b": 5, "￮": 2, "🙂": 1, None: 5}


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of 1,000 words, a is capped at 30, raising b to 242.5, above its 210 cap. The rest splits 1:5.
    docs_df = create_corpus(
        spark, {"a": [10], "b": [35] * 2, "c": [1] * 520, None: [4] * 100}
    )
    plan_df = SourceMixer().plan(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]))
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.expr("sum(copies * size)")
    )
    assert values(totals_df) == [
        ("a", 10, 30, 30),
        ("b", 70, 210, 210),
        ("c", 520, pytest.approx(760 / 6), pytest.approx(760 / 6, abs=1)),
        (None, 400, pytest.approx(3800 / 6), pytest.approx(3800 / 6, abs=4)),
    ]


def test_each_source_in_sample_corpus_is_within_one_document_of_target(
    spark, sample_dir
):
    with recorded_writes() as written_dfs:
        mix_df = source_mix(spark, sample_dir)
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in map(plan_of, [*written_dfs, mix_df])
    )

    texts = dict(sample(spark, sample_dir).select("doc_id", "text").collect())
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        assert (
            row.size == len(split_words(texts.pop(row.doc_id)))
            and row.taken <= 3 * row.size
        )
        assert abs(row.copies - row.target / row.source_size) < 1
        rows_by_source[row.source].append(row)
    assert not texts
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(r.source_size for r in first_rows)
    )
    for rows in rows_by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_corpus(spark, {"a": [3] * 300, "b": [3, 5] * 100})
    weights_df = create_df(spark, "source string, weight int", [("a", 1), ("b", 2)])
    baseline, repartitioned, reseeded = (
        values(
            SourceMixer(seed=seed).plan(
                docs_df.repartition(num_partitions), weights_df
            ),
            "doc_id",
            "copies",
        )
        for seed, num_partitions in [(0, 1), (0, 7), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_mix_upsamples_edge_case_rows_and_preserves_all_columns(spark):
    rows = [
        (n, text, None, "odd", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 50_000])
    ]
    rows += [rows[3], (None, "no id", None, "odd", 5), (50, None, None, "silent", None)]
    rows += [(51, "not wanted", None, "unweighted", None)]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows)
    ).withColumn("copies", F.lit(7))
    weights_df = create_df(
        spark, "source string, weight int", [("odd", 1), ("silent", 1)]
    )
    mixed_df = SourceMixer(share=10).mix(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(
        docs_df.filter("source = 'odd'").collect() * 3
    )

    empty_df = docs_df.limit(0)
    assert (
        SourceMixer().plan(empty_df, assign_cyclic_weights(empty_df, [1])).collect()
        == []
    )


def test_copies_match_sequential_systematic_sampler(spark, sample_dir):
    doc_hash_col = F.xxhash64(F.lit(0), "doc_id", "source", "text")
    offset_col = F.xxhash64(F.lit(0), "source")
    docs_df = sample(spark, sample_dir).select(
        "doc_id", "source", "text", doc_hash_col, offset_col
    )
    docs_by_source, offsets = defaultdict(list), {}
    for doc_id, source, text, doc_hash, offset in docs_df.collect():
        docs_by_source[source].append((len(split_words(text)), doc_hash, doc_id))
        offsets[source] = Fraction(offset % 10**9, 10**9)
    sizes = {
        source: sum(size for size, *_ in source_docs)
        for source, source_docs in docs_by_source.items()
    }
    weights, capped = dict(zip(sorted(sizes), cycle([5, 2, 1]))), set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        words_per_weight = Fraction(
            remaining_budget, sum(weights[source] for source in sizes.keys() - capped)
        )
        if capped == (
            capped := {
                name
                for name in sizes
                if words_per_weight * weights[name] >= 3 * sizes[name]
            }
        ):
            break

    expected = []
    for source, source_docs in docs_by_source.items():
        rate = min(words_per_weight * weights[source] / sizes[source], 3)
        position = offsets[source]
        # The n documents of a given size are ordered by hash modulo ceil(sqrt(n)), then by hash.
        num_buckets = {
            size: ceil(n**0.5)
            for size, n in Counter(size for size, *_ in source_docs).items()
        }
        for size, _, doc_id in sorted(
            source_docs, key=lambda d: (d[0], d[1] % num_buckets[d[0]], d[1])
        ):
            expected.append((doc_id, size * (int(position + rate) - int(position))))
            position += rate
    assert values(source_mix(spark, sample_dir), "doc_id", "taken") == sorted(expected)
