import random
import string
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import near_duplicates, overlaps, tasks
from closecast.llm.arrays import mix, lengths_to_offsets
from closecast.llm.components import connected_components
from closecast.llm.near_duplicates import JaccardJoin
from closecast.llm.partenum import PartEnum
from closecast.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents,
    prose,
    sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, values

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find(left), find(right)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def reference_clusters(texts, shingle_size=5, threshold_percent=75):
    sets = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts:
        words = split_words((text or "").translate(LOWER))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles = sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
        for other, overlap in Counter(
            other for s in shingles for other in inverted_index[s]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(sets[other]) - overlap
            ):
                edges.append((doc_id, other))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = find_component_roots(sets, edges)
    cluster_sizes = Counter(roots.values())
    return sorted(
        (key, len(sets[key]), roots[key], cluster_sizes[roots[key]]) for key in sets
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(4)}"
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.integers(),
)
def test_sets_at_threshold_share_required_signatures(overlap, split, percent, seed):
    num_unshared = overlap * 100 // percent - overlap
    elements = mix(np.arange(overlap + num_unshared) + seed % 10**12)
    split_index = int(num_unshared * split)
    left = elements[: split_index + overlap]
    right = elements[split_index:]
    offsets = lengths_to_offsets(np.array([len(left), len(right)]))
    signatures = PartEnum(percent).sign(np.concatenate([left, right]), offsets)

    def has_enough_matches(band):
        masks = [
            (signatures["band"] == band) & (signatures["owner"] == owner)
            for owner in (0, 1)
        ]
        shared = np.intersect1d(*(signatures["signature"][mask] for mask in masks))
        return (
            len(shared) >= signatures["needed"][signatures["band"] == band].max() >= 1
        )

    assert any(map(has_enough_matches, set(signatures["band"])))


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_of_path_star_and_isolated_edges(spark, links_per_task):
    rng = random.Random(1)
    path = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (7, 7),
        (200, 201),
    ]
    result_df = connected_components(
        create_df(spark, "a long, b long", edges * 2), links_per_task
    )
    assert dict(result_df.collect()) == find_component_roots(
        {node for edge in edges for node in edge}, edges
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = sample(spark, sample_dir).select("doc_id", "text").collect()
    assert values(near_duplicate_components(spark, sample_dir)) == reference_clusters(
        texts
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_SHARD", 30_000)
    monkeypatch.setattr(tasks, "SLICE_SIZE", 10_000)
    rng, base, passage, chain, long_doc = random.Random(2), *map(
        prose, range(4), (90, 60, 400, 40000)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base, rng.randrange(5), rng) for _ in range(150)),
        *(" ".join(passage + prose(100 + n, n)) for n in range(60)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 12)),
        " ".join(long_doc),
        apply_random_edits(long_doc, 900, rng),
        # A Jaccard similarity of 3/4 exactly meets the threshold; 2/3 falls below it.
        *("a b c d e f g", "A B C D E F G H", "p q r s t u", "p q r s t u v"),
        *("É b", "é b", "b  É", "one two", "one two three"),
    ]
    result_df = JaccardJoin(block_sets=8).components(
        with_conflicting_columns(documents(spark, texts))
    )
    assert values(result_df) == reference_clusters(enumerate(texts))


@pytest.mark.parametrize("shape", ["chain", "crowd"])
def test_large_cluster_verification_has_bounded_shuffle_volume(spark, shape):
    num_sets = 400
    if shape == "chain":
        spans = [range(10 * key, 10 * key + 100) for key in range(num_sets)]
        buckets = [(key, key + step) for key in range(num_sets) for step in (0, 1)]
    else:
        spans = [range(key % 3, 100 if key > 2 else 40) for key in range(num_sets)]
        buckets = [(key, bucket) for key in range(num_sets) for bucket in range(50)]
    rows = [
        (key, len(span), mix(np.array(span)).tobytes())
        for key, span in enumerate(spans)
    ]
    sets_df = create_df(spark, "set_key long, size long, elements binary", rows)
    buckets = create_df(spark, "set_key long, bucket long", buckets)

    with patch.object(overlaps, "_links", wraps=overlaps._links) as links_spy:
        groups = dict(
            overlaps.similar_groups(sets_df, buckets, 75, block_sets=8).collect()
        )
    assert groups == {
        key: 3 * (shape == "crowd" and key > 2) for key in range(num_sets)
    }
    assert sum(call.args[1].count() for call in links_spy.call_args_list) < 7 * num_sets


def test_dense_cluster_with_bucket_collisions_is_not_shuffled_per_bucket(spark):
    cluster, pairs = range(60), range(60, 660)
    spans = [range(key, key + 100) for key in cluster]
    spans += [
        range(1000 * (key // 2), 1000 * (key // 2) + 100 + key % 2) for key in pairs
    ]
    buckets = [(key, -n) for key in cluster for n in range(1, 101) if (key + n) % 7]
    buckets += [(key, 100 * (key // 2) + n) for key in pairs for n in range(20)]
    buckets += [
        (endpoint, 10**6 + key) for key in pairs[::2] for endpoint in (key - 1, key)
    ]
    keys = mix(np.arange(1, len(spans) + 1)).view(np.int64).tolist()
    rows = [
        (key, len(span), mix(np.array(span)).tobytes())
        for key, span in zip(keys, spans)
    ]
    sets_df = create_df(spark, "set_key long, size long, elements binary", rows)
    buckets = create_df(
        spark, "set_key long, bucket long", [(keys[n], bucket) for n, bucket in buckets]
    )

    with patch.object(overlaps, "_links", wraps=overlaps._links) as links_spy:
        groups = dict(
            overlaps.similar_groups(sets_df, buckets, 75, block_sets=8).collect()
        )
    expected = [keys[: len(cluster)], *(keys[n : n + 2] for n in pairs[::2])]
    assert groups == {key: min(group) for group in expected for key in group}
    assert sum(call.args[1].count() for call in links_spy.call_args_list) < 7 * len(
        spans
    )


def test_inverted_index_counts_exact_overlaps_without_postings_for_frequent_elements():
    rng = random.Random(3)
    sets = [
        {*rng.sample(range(150), 120), *rng.sample(range(150, 4000), 20)}
        for _ in range(300)
    ]
    elements = mix(np.array([element for members in sets for element in members]))
    index = overlaps._InvertedIndex(
        elements, lengths_to_offsets(np.array([len(members) for members in sets]))
    )
    for row in range(0, len(sets), 7):
        assert index.common_with(row).tolist() == [
            len(sets[row] & other) for other in sets
        ]
    assert 1 < index.listed.max() <= len(sets) // 64


def test_custom_shingle_size_and_threshold_match_brute_force(spark):
    texts = [" ".join(prose(seed, 2 + seed % 9, vocabulary=4)) for seed in range(150)]
    result_df = JaccardJoin(shingle_words=2, percent=60).components(
        documents(spark, texts)
    )
    assert values(result_df) == reference_clusters(enumerate(texts), 2, 60)


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    first, second, third = (" ".join(prose(seed, 40)) for seed in range(3))
    rows = [(5, first), (5, first), (9, first + " more"), (None, first), (5, second)]
    rows += [(None, third), (1, None), (2, None), (3, "")]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, first), (5, second), (None, third), (1, None), (2, None), (3, "")]
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
