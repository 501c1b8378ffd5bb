"""Approximate nearest neighbours by inner product."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    to_lists,
)
from closecast.llm.cross_polytope import CrossPolytopeHash
from closecast.llm.short_codes import QuantizedVectors, encode
from closecast.llm.tasks import Columns, map_slices
from closecast.operators.joins import lookup, pair_up
from closecast.operators.ranking import top_n_per_group
from closecast.runtime import materialize

HITS_SCHEMA = "query_id long, vec_id long, score double"

# A query's candidates, plus the slots where quantization was too coarse to separate them.
SHORTLIST_SCHEMA = "query_id long, vec_id array<long>, undecided array<long>"
BOUNDS_SCHEMA = f"{SHORTLIST_SCHEMA}, low array<double>, high array<double>"

# Approximate number of vector components and queries per task.
TILE_COMPONENTS = 1 << 22
TILE_QUERIES = 4096

SLICE_COMPONENTS = 1 << 16

# Fall back to an exact scan if a tile leaves more candidates than this per requested neighbour.
UNDECIDED_FACTOR = 8

# Hashing scales all vectors by the same norm, so a few large outliers would skew the buckets.
# Vectors whose norm exceeds this quantile by this factor go to a cell that every query scans.
USUAL_LENGTHS, OUTSIZE_FACTOR = 0.98, 1.25
OVERSIZED = -1


@dataclass(frozen=True)
class _IndexLayout:
    """Partitioning of vectors and queries across the LSH index.

    Each table is split into ``cells``, the units of work. A *slot* is a global bucket id.
    """

    hashes: CrossPolytopeHash
    dimensions: int
    longest: float
    cells: int
    bar: float = -math.inf

    @property
    def cell_buckets(self) -> int:
        return self.hashes.bucket_count // self.cells

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash vectors, adding a component that equalizes norms so angles rank inner products."""
        scaled = np.clip(vectors / self.longest, -2, 2)
        residual = 1 - (scaled**2).sum(axis=1, keepdims=True)
        buckets = self.hashes.buckets(
            np.hstack([scaled, np.sqrt(np.maximum(residual, 0))])
        )
        return np.where(residual < -1e-9, OVERSIZED, buckets)

    def slots(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's slot in every table, or only ``OVERSIZED`` for a norm outlier."""
        buckets = self.buckets(vectors)
        tables = np.arange(self.hashes.tables)
        is_inlier = buckets != OVERSIZED
        slots = np.where(
            is_inlier, tables * self.hashes.bucket_count + buckets, OVERSIZED
        )
        mask = is_inlier | (tables == 0)
        return to_lists(slots[mask], lengths_to_offsets(mask.sum(axis=1)))

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` column derived from ``slot``."""
        return df.withColumn(
            "cell", F.shiftright("slot", self.cell_buckets.bit_length() - 1)
        )

    def visited(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cells to scan for each query."""
        tables = range(self.hashes.tables)
        directions = _normalize_vectors(queries)
        for cells_by_table in zip(
            *(self.hashes.visited(directions, t, self.bar, self.cells) for t in tables)
        ):
            yield np.concatenate(
                [[OVERSIZED], *(t * self.cells + cells_by_table[t] for t in tables)]
            )

    def probed(
        self, queries: np.ndarray, cell: int, slots: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return the row indices each query probes in a cell's sorted ``slots``."""
        if cell == OVERSIZED:
            return repeat(np.arange(len(slots)), len(queries))
        table, local_cell = divmod(cell, self.cells)
        sizes = np.bincount(slots % self.cell_buckets, minlength=self.cell_buckets)
        starts = lengths_to_offsets(sizes)
        probes = self.hashes.probes(
            _normalize_vectors(queries), table, self.bar, self.cells, local_cell
        )
        return (concat_ranges(starts[buckets], sizes[buckets]) for buckets in probes)


@dataclass(frozen=True)
class _Tile:
    """A query batch, a block of vectors or codes (``held``), and the rows each query probes."""

    query_ids: np.ndarray
    queries: np.ndarray
    held: pa.Table | pa.RecordBatch
    probed: Iterable[np.ndarray | slice]

    def places(self, k: int) -> int:
        """Return the row count that guarantees ``k`` distinct ids besides the query's own."""
        return k + 1 + len(self.held) - len(self.held["id"].unique())


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``count`` vectors with the largest inner product for each query.

    Every vector is hashed into ``tables`` cross-polytope LSH tables with about ``bucket_size``
    vectors per bucket. A query probes the most promising buckets of each table. The probe
    threshold is tuned to reach ``recall`` against brute force on a sample of at most
    ``sample_queries`` queries.

    The tables store ids and quantized codes, which give lower and upper bounds on each score.
    Candidates that cannot reach the top are pruned. The rest are rescored in double precision,
    once each across all tables. If the codes cannot separate a dense cluster, the query falls back
    to scanning the full vectors. Either way, the result equals an exact ranking of all candidates.
    """

    count: int = 20
    tables: int = 8
    bucket_size: int = 8
    recall: float = 0.96
    sample_queries: int = 256
    seed: int = 0
    tile_components: int = TILE_COMPONENTS
    tile_queries: int = TILE_QUERIES

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the
        smaller id, and a query never matches its own id. Queries with fewer than ``count`` hits
        fall back to a full scan. Rows with a null id are dropped, as are vectors that are null,
        empty or zero or have a null or non-finite component. Shorter vectors are zero-padded.
        Duplicate ids count once, with their best score. If either input is empty, so is the result.
        """
        vectors = self._contenders(_filter_valid_vectors(vectors))
        queries = materialize(_filter_valid_vectors(queries).distinct())
        if vectors.isEmpty() or queries.isEmpty():
            empty_hits = vectors.limit(0).selectExpr(
                "id AS query_id", "id AS vec_id", "0D AS score"
            )
            return self._nearest(empty_hits)

        index = self._fit_index(vectors, queries)
        index = replace(index, bar=self._fit_bar(vectors, queries, index))
        entries = self._members(vectors, index)
        query_cells = self._visits(queries, index)
        bounds = self._scan(entries, query_cells, index, self._bounds, BOUNDS_SCHEMA)
        shortlists = materialize(self._shortlists(bounds))
        pairs = shortlists.select("query_id", F.explode("vec_id").alias("vec_id"))
        hits = self._scored(pairs, vectors, queries, index)

        unresolved = shortlists.selectExpr(
            "query_id AS id", "explode(undecided) AS slot"
        )
        if not unresolved.isEmpty():
            slots = materialize(unresolved.select("slot").distinct())
            rescan_entries = lookup(entries, slots, ["slot"], "left_semi")
            rescan_queries = pair_up(
                query_cells, index.with_cell(unresolved), ["id", "cell"], "left_semi"
            )
            hits = hits.unionByName(
                self._exact_scan(
                    rescan_entries, vectors, materialize(rescan_queries), index
                )
            )
        neighbours = materialize(self._nearest(hits))

        complete_ids = neighbours.filter(F.col("rank") == self.count).select(
            F.col("query_id").alias("id")
        )
        incomplete_queries = materialize(
            pair_up(queries, complete_ids, ["id"], "left_anti")
        )
        if incomplete_queries.isEmpty():
            return neighbours
        full_scan_hits = self._sweep(entries, vectors, incomplete_queries, index)
        return self._nearest(neighbours.drop("rank").unionByName(full_scan_hits))

    def _contenders(self, vectors: DataFrame) -> DataFrame:
        """Keep the ``count + 1`` smallest ids per identical vector, as no others can rank."""
        keyed = vectors.withColumn("key", F.xxhash64("vector"))
        duplicate_keys = materialize(
            keyed.groupBy("key").count().filter("count > 1").select("key")
        )
        if duplicate_keys.isEmpty():
            return vectors
        duplicates, unique = (
            lookup(keyed, duplicate_keys, ["key"], how)
            for how in ("left_semi", "left_anti")
        )
        duplicates = top_n_per_group(
            duplicates.distinct(), ["vector"], ["id"], self.count + 1
        )
        return materialize(
            unique.select("id", "vector").union(duplicates.select("id", "vector"))
        )

    def _fit_index(self, vectors: DataFrame, queries: DataFrame) -> _IndexLayout:
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        bins = vectors.select(norm.alias("length")).groupBy(
            F.ceil(F.log("length") * 16)
        )
        norms, counts = np.array(
            sorted(bins.agg(F.max("length"), F.count("*")).collect())
        ).T[1:]
        row_count = counts.sum()
        quantile_norm = norms[np.cumsum(counts).searchsorted(USUAL_LENGTHS * row_count)]
        max_norm = norms[norms <= OUTSIZE_FACTOR * quantile_norm].max()
        dimensions = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0]
        bits = max(0, round(math.log2(row_count / self.bucket_size)))
        hashes = CrossPolytopeHash(dimensions + 1, bits, self.tables, self.seed)
        cell_bits = (
            math.ceil(row_count * dimensions / self.tile_components) - 1
        ).bit_length()
        return _IndexLayout(hashes, dimensions, max_norm, 1 << min(cell_bits, bits))

    def _fit_bar(
        self, vectors: DataFrame, queries: DataFrame, index: _IndexLayout
    ) -> float:
        """Return the highest probe threshold that reaches the target recall on a query sample."""
        sample = (
            queries.orderBy(F.xxhash64("id"), "vector")
            .limit(self.sample_queries)
            .toArrow()
        )
        ids = sample["id"].to_numpy()
        matrix = _to_matrix(sample["vector"], index.dimensions)

        def search_brute_force(batch: pa.RecordBatch) -> Columns:
            return self._hits(_Tile(ids, matrix, batch, repeat(slice(None))))

        ground_truth = self._nearest(
            map_slices(vectors, search_brute_force, HITS_SCHEMA, "vector")
        )
        ground_truth = F.broadcast(
            ground_truth.select("query_id", F.col("vec_id").alias("id"))
        )
        ground_truth = (
            vectors.join(ground_truth, "id")
            .dropDuplicates(["query_id", "id"])
            .toArrow()
        )
        if not len(ground_truth):
            return math.inf
        order = np.argsort(ids, kind="stable")
        query_indices = order[
            np.searchsorted(ids[order], ground_truth["query_id"].to_numpy())
        ]
        buckets = index.buckets(_to_matrix(ground_truth["vector"], index.dimensions))
        probe_scores = index.hashes.nearness(
            _normalize_vectors(matrix)[query_indices], buckets
        ).max(axis=1)
        thresholds = np.sort(
            np.where(buckets[:, 0] == OVERSIZED, math.inf, probe_scores)
        )
        return float(thresholds[-max(1, math.ceil(self.recall * len(ground_truth)))])

    def _members(self, vectors: DataFrame, index: _IndexLayout) -> DataFrame:
        """Build the index entries: each vector's ``id`` and ``code``, one row per ``slot``."""

        def index_batch(batch: pa.RecordBatch) -> Columns:
            matrix = _to_matrix(batch["vector"], index.dimensions)
            return {"code": encode(matrix), "slot": index.slots(matrix)}

        schema = "id long, code binary, slot array<long>"
        indexed = materialize(
            map_slices(vectors, index_batch, schema, "vector", SLICE_COMPONENTS)
        )
        return index.with_cell(indexed.withColumn("slot", F.explode("slot")))

    def _visits(self, queries: DataFrame, index: _IndexLayout) -> DataFrame:
        """Replicate each query per ``cell`` it scans. Probes are enumerated later, in the cell."""

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            return {
                "cell": _to_list_array(
                    index.visited(_to_matrix(batch["vector"], index.dimensions))
                )
            }

        schema = f"{queries.schema.toDDL()}, cell array<long>"
        slice_size = max(1, TILE_COMPONENTS // (self.tables * index.cells))
        routed = materialize(
            map_slices(queries, assign_cells, schema, "vector", slice_size)
        )
        return routed.withColumn("cell", F.explode("cell"))

    def _scan(
        self,
        entries: DataFrame,
        query_cells: DataFrame,
        index: _IndexLayout,
        process_tile: Callable[[_Tile], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_tile`` to each cell, salting both sides to split large cells."""

        def count_splits(df: DataFrame, split_size: float, name: str) -> DataFrame:
            return df.groupBy("cell").agg(F.ceil(F.count("*") / split_size).alias(name))

        entry_splits = count_splits(
            entries, 2 * self.tile_components / index.dimensions, "across"
        )
        grid = pair_up(
            entry_splits,
            count_splits(query_cells, self.tile_queries, "down"),
            ["cell"],
            "inner",
        )
        grid = materialize(grid)

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            df = lookup(df, grid, ["cell"], "inner")
            df = df.withColumn(salt_col, F.pmod(F.xxhash64("id"), salt_col))
            return df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )

        def search_tile(
            key: tuple[pa.Scalar, ...], entry_table: pa.Table, query_table: pa.Table
        ) -> pa.Table:
            entry_table = entry_table.sort_by("slot")
            queries = _to_matrix(query_table["vector"], index.dimensions)
            probed = index.probed(
                queries, key[0].as_py(), entry_table["slot"].to_numpy()
            )
            return pa.table(
                process_tile(
                    _Tile(query_table["id"].to_numpy(), queries, entry_table, probed)
                )
            )

        tile_keys = ["cell", "across", "down"]
        grouped_entries = assign_tiles(entries, "across", "down").groupBy(*tile_keys)
        grouped_queries = assign_tiles(query_cells, "down", "across").groupBy(
            *tile_keys
        )
        return grouped_entries.cogroup(grouped_queries).applyInArrow(
            search_tile, schema
        )

    def _exact_scan(
        self,
        entries: DataFrame,
        vectors: DataFrame,
        query_cells: DataFrame,
        index: _IndexLayout,
    ) -> DataFrame:
        """Return each query's top hits among ``entries``, using full vectors instead of codes."""
        slots = materialize(
            entries.groupBy("id").agg(F.collect_set("slot").alias("slot"))
        )
        indexed = materialize(lookup(vectors, slots, ["id"], "inner"))
        indexed = index.with_cell(indexed.withColumn("slot", F.explode("slot")))
        return self._scan(indexed, query_cells, index, self._hits, HITS_SCHEMA)

    def _sweep(
        self,
        entries: DataFrame,
        vectors: DataFrame,
        queries: DataFrame,
        index: _IndexLayout,
    ) -> DataFrame:
        """Return each query's top hits from a full scan of the first table and the outlier cell."""
        cells = F.sequence(F.lit(OVERSIZED), F.lit(index.cells - 1).cast("long"))
        query_cells = queries.withColumn("cell", F.explode(cells))
        scan_entries = entries.filter(F.col("cell") < index.cells)
        return self._exact_scan(
            scan_entries, vectors, query_cells, replace(index, bar=-math.inf)
        )

    def _bounds(self, tile: _Tile) -> Columns:
        """Prune each query's probed ids using their codes and return the rest with score bounds."""
        ids, slots = (tile.held[name].to_numpy() for name in ("id", "slot"))
        codes = QuantizedVectors(tile.held["code"], tile.queries.shape[1])
        k = tile.places(self.count)
        candidate_ids = []
        unresolved_slots = []
        lows = []
        highs = []
        for query_id, query, rows in zip(tile.query_ids, tile.queries, tile.probed):
            low, high = codes.bounds(query, rows)
            candidates = np.flatnonzero(high >= _kth_largest(low, k))
            needs_exact_scan = len(candidates) > UNDECIDED_FACTOR * self.count
            unresolved_slots.append(
                np.unique(slots[rows[candidates]]) if needs_exact_scan else slots[:0]
            )
            candidates = (
                candidates[:0]
                if needs_exact_scan
                else candidates[ids[rows[candidates]] != query_id]
            )
            candidate_ids.append(ids[rows[candidates]])
            lows.append(low[candidates])
            highs.append(high[candidates])
        bounds = {
            "low": _to_list_array(lows, np.float64),
            "high": _to_list_array(highs, np.float64),
        }
        shortlists = {
            "vec_id": _to_list_array(candidate_ids),
            "undecided": _to_list_array(unresolved_slots),
        }
        return {"query_id": tile.query_ids} | shortlists | bounds

    def _shortlists(self, bounds: DataFrame) -> DataFrame:
        """Merge each query's candidates across tiles, deduplicate them and prune by score bounds.

        A query's candidates may span several slices. Each slice then produces its own shortlist,
        which only makes pruning slightly less effective.
        """

        def merge_candidates(batch: pa.RecordBatch) -> Columns:
            query_ids = batch["query_id"].to_numpy()
            starts = np.append(np.flatnonzero(run_starts(query_ids)), len(batch))
            ids, offsets = from_lists(batch["vec_id"])
            low, high = (from_lists(batch[name])[0] for name in ("low", "high"))
            candidate_ids = []
            for span in (slice(*ends) for ends in pairwise(offsets[starts])):
                first_indices = np.unique(ids[span], return_index=True)[1]
                candidate_ids.append(
                    np.unique(
                        ids[span][
                            high[span]
                            >= _kth_largest(low[span][first_indices], self.count)
                        ]
                    )
                )
            slots, offsets = from_lists(batch["undecided"])
            shortlists = {
                "vec_id": _to_list_array(candidate_ids),
                "undecided": to_lists(slots, offsets[starts]),
            }
            return {"query_id": query_ids[starts[:-1]]} | shortlists

        by_query = bounds.hint("rebalance", "query_id").sortWithinPartitions("query_id")
        return map_slices(by_query, merge_candidates, SHORTLIST_SCHEMA, "vec_id")

    def _scored(
        self,
        pairs: DataFrame,
        vectors: DataFrame,
        queries: DataFrame,
        index: _IndexLayout,
    ) -> DataFrame:
        """Compute the exact inner product for each pair of ids."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            matrices = (
                _to_matrix(batch[name], index.dimensions)
                for name in ("vector", "query")
            )
            return {"score": _products(*matrices)}

        pairs = lookup(pairs, vectors.toDF("vec_id", "vector"), ["vec_id"], "inner")
        pairs = lookup(pairs, queries.toDF("query_id", "query"), ["query_id"], "inner")
        return map_slices(pairs, score_batch, HITS_SCHEMA, "vector", SLICE_COMPONENTS)

    def _hits(self, tile: _Tile) -> Columns:
        """Return each query's top hits among its probed rows, ranked by exact inner product."""
        ids = tile.held["id"].to_numpy()
        k = tile.places(self.count)
        vectors = _to_matrix(tile.held["vector"], tile.queries.shape[1])
        hits = [(ids[:0], ids[:0], np.zeros(0))]
        for query_id, query, rows in zip(tile.query_ids, tile.queries, tile.probed):
            probed_ids = ids[rows]
            scores = _products(vectors[rows], query)
            candidates = np.flatnonzero(
                (scores >= _kth_largest(scores, k)) & (probed_ids != query_id)
            )
            top_k = candidates[
                np.lexsort([probed_ids[candidates], -scores[candidates]])[:k]
            ]
            hits.append(
                (np.full(len(top_k), query_id), probed_ids[top_k], scores[top_k])
            )
        return dict(
            zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*hits)))
        )

    def _nearest(self, hits: DataFrame) -> DataFrame:
        pairs = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        top_k = top_n_per_group(
            pairs, ["query_id"], [F.desc("score"), "vec_id"], self.count
        )
        return top_k.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector").cast("double"))
    # array_contains returns null on a miss if any element is null, so this drops those rows too.
    has_no_nan = ~F.array_contains("vector", F.lit(math.nan).cast("float"))
    return df.filter(
        F.col("id").isNotNull() & has_no_nan & ~max_abs.isin(0.0, math.inf)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike matmul, einsum gives equal vectors exactly equal scores."""
    return np.einsum("...j,...j->...", vectors, queries)


def _kth_largest(values: np.ndarray, k: int) -> float:
    """Return the k-th largest value, or negative infinity if there are fewer than ``k``."""
    return np.partition(values, -k)[-k] if len(values) >= k else -math.inf


def _to_list_array(arrays: Iterable[np.ndarray], dtype: type = np.int64) -> pa.Array:
    arrays = list(arrays)
    return to_lists(
        np.concatenate([np.zeros(0, dtype), *arrays]),
        lengths_to_offsets([*map(len, arrays)]),
    )
