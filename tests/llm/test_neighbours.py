import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from closecast.llm.cross_polytope import CrossPolytopeHash, hadamard
from closecast.llm.neighbours import NeighbourSearch
from closecast.llm.queries import nearest_neighbours
from closecast.llm.short_codes import QuantizedVectors, encode
from tests.llm.support import sample, with_conflicting_columns
from tests.support import create_df, values

SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(result_df, vectors, query_stride=20):
    """Validate result ordering and scores, and return recall against the exact top 20."""
    vectors = np.array(vectors, np.float64)
    rows = values(result_df)
    hits = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :20
        ]
        matches = [row for row in rows if row[0] == query_id]
        assert [rank for _, rank, _, _ in matches] == list(
            range(1, len(expected_ids) + 1)
        )
        assert matches == sorted(matches, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in matches] == pytest.approx(
            scores[[row[2] for row in matches]], rel=1e-12
        )
        hits += [row[2] in expected_ids for row in matches]
    assert len(hits) == len(rows)
    return np.mean(hits)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    columns = np.random.default_rng(0).normal(size=(8, 3))
    assert hadamard(columns) == pytest.approx(matrix @ columns / math.sqrt(8))


def test_minimal_probe_includes_query_bucket_and_full_probe_covers_all_buckets():
    lsh = CrossPolytopeHash(dimensions=6, bits=10, tables=2, seed=0)
    directions = np.random.default_rng(0).normal(size=(50, 6))
    for direction, query_buckets in zip(directions[:, None], lsh.buckets(directions)):
        [probes] = lsh.probes(direction, 1, math.inf)
        scores = lsh.nearness(
            direction.repeat(len(probes), 0), np.column_stack([probes, probes])
        )
        assert query_buckets[1] in probes and len(set(scores[:, 1])) == 1
    assert (np.array([*lsh.probes(directions, 0, -math.inf)]) == np.arange(1024)).all()


@pytest.mark.parametrize("cells", [1, 4, 16, 64, 1024])
def test_per_cell_probes_match_buckets_meeting_threshold(cells):
    lsh = CrossPolytopeHash(dimensions=6, bits=10, tables=1, seed=0)
    threshold = 2.0
    for direction in np.random.default_rng(0).normal(size=(5, 1, 6)):
        scores = lsh.nearness(direction.repeat(1024, 0), np.arange(1024)[:, None])[:, 0]
        [visited], cell_size = (
            lsh.visited(direction, 0, threshold, cells),
            1024 // cells,
        )
        probes = [
            c * cell_size + next(lsh.probes(direction, 0, threshold, cells, c))
            for c in visited
        ]
        assert all(map(len, probes))
        assert [*np.concatenate(probes)] == [
            *np.flatnonzero(scores >= min(threshold, scores.max()))
        ]


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1000])
def test_quantized_dot_product_bounds_are_tight_for_any_norm(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(300, dimensions)) * 10.0 ** rng.integers(
        -40, 38, (300, 1)
    )
    quantized = QuantizedVectors(encode(vectors), dimensions)
    norms = np.linalg.norm(vectors, axis=1)
    for query, query_norm in zip(vectors[:30], norms):
        low, high = quantized.bounds(query, np.arange(300))
        assert (low <= vectors @ query).all() and (vectors @ query <= high).all()
        assert (high - low <= 0.05 * query_norm * norms).all()


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = values(sample(spark, data_dir, "embeddings"), "vec_id", "embedding")
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, data_dir), [vector for _, vector in rows]
        )
        >= 0.93
    )


def test_recall_with_varying_norms_many_duplicates_and_small_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 1e-3, (250, 12))
    vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    search = NeighbourSearch(sample_queries=50, tile_components=1200, tile_queries=30)
    assert (
        validate_and_compute_recall(
            search.search(vectors_df, vectors_df.filter("vec_id % 20 = 0")), vectors
        )
        >= 0.9
    )


def test_norm_outlier_adds_few_exact_dot_products(spark, data_root, monkeypatch):
    def count_estimates(search, members, visits, index, *args):
        def count_probed(tile):
            return {"rows": [sum(map(len, tile.probed))]}

        counts_df = original_scan(
            search, members, visits, index, count_probed, "rows long"
        )
        estimate_counts.append(counts_df.agg(F.sum("rows")).first()[0])
        return original_scan(search, members, visits, index, *args)

    def count_products(search, pairs, *args):
        product_counts.append(pairs.count())
        return original_scored(search, pairs, *args)

    estimate_counts = []
    product_counts = []
    original_scan = NeighbourSearch._scan
    original_scored = NeighbourSearch._scored
    monkeypatch.setattr(NeighbourSearch, "_scan", count_estimates)
    monkeypatch.setattr(NeighbourSearch, "_scored", count_products)
    rows = values(
        sample(spark, str(data_root / "sf0.1"), "embeddings"), "vec_id", "embedding"
    )
    vectors = np.float32([vector for _, vector in rows])
    for factor in (1, 100):
        vectors[7] *= factor
        vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
        result_df = NeighbourSearch().search(
            vectors_df, vectors_df.filter("vec_id % 20 = 0")
        )
        assert validate_and_compute_recall(result_df, vectors) >= 0.93
    assert (
        estimate_counts[1] <= 1.3 * estimate_counts[0]
        and max(estimate_counts) < len(vectors) ** 2 / 20
    )
    assert len(estimate_counts) == 2 and max(product_counts) < 1.5 * result_df.count()


def test_quantized_search_matches_exact_scoring_of_all_candidates(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(900, 16)) * rng.lognormal(0, 0.3, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] + rng.normal(0, 1e-4, (300, 16))
    vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    search = NeighbourSearch(tile_components=4000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    quantized_results = values(search.search(vectors_df, queries_df))

    def score_all(search, pairs, vectors, queries, index):
        members = search._members(vectors, index)
        visits = search._visits(queries, index)
        return search._exact_scan(members, vectors, visits, index)

    monkeypatch.setattr(NeighbourSearch, "_scored", score_all)
    assert quantized_results == values(search.search(vectors_df, queries_df))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0]), (2, [2.0]), (1, [-1.0, 1.0])]
    rows += [(1, [-3.0, 1.0]), (None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid)]
    vectors_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = NeighbourSearch().search(vectors_df, queries_df)
    assert values(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]

    for insufficient_df in (vectors_df.limit(0), queries_df):
        empty_df = NeighbourSearch().search(insufficient_df, queries_df)
        assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
