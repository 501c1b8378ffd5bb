"""Exact verification for a similarity join, without enumerating all pairs in a group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from closecast.llm.components import connected_components
from closecast.operators.joins import lookup, pair_up
from closecast.runtime import materialize

# Each task compares two blocks. A block holds about this many sets, or fewer if they are large.
BLOCK_SETS = 1024
TYPICAL_SET_SIZE = 256
MIN_BLOCK_SETS = 4

# Block count multiplier for large clusters. The first pass is linear for any number of blocks.
CROWD_SPLIT = 8

# The second pass replicates each set once per block on the other side, so blocks grow by up to
# this factor when there are many unmatched sets.
MAX_BLOCK_GROWTH = 4

# A set is close to another that represents at least this fraction of its buckets, weighted by size.
CLOSE_SHARE = 0.1

WORD_BITS = 64


def similar_groups(
    sets: DataFrame, buckets: DataFrame, percent: int, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Map each matched ``set_key`` to ``group_key``, the smallest key in its connected component.

    ``sets`` has ``set_key``, ``size`` and ``elements`` (64-bit hashes as bytes). ``buckets`` has
    ``set_key`` and ``bucket``, and any two similar sets must share a bucket. Sets connected by
    buckets form a cluster, which is verified as a whole to avoid shuffling a set once per bucket.

    Large clusters are split into blocks. The first pass compares each block with itself and with
    block 0, which merges a large group of near duplicates in linear time. The second pass compares
    the remaining sets with all their other candidates, so no match is missed.
    """
    min_keys = buckets.groupBy("bucket").agg(F.min("set_key").alias("first"))
    star_edges = lookup(buckets, min_keys, ["bucket"]).select("set_key", "first")
    clusters = connected_components(star_edges).toDF("set_key", "cluster")
    load = F.greatest("size", F.lit(TYPICAL_SET_SIZE)) / (block_sets * TYPICAL_SET_SIZE)
    members = pair_up(
        sets.select("set_key", load.alias("load")), clusters, ["set_key"], "inner"
    )
    load = F.sum("load") * F.when(F.sum("load") > 1, CROWD_SPLIT).otherwise(1)
    block_counts = members.groupBy("cluster").agg(
        _block_count(load, F.count("*")).alias("blocks")
    )
    members = materialize(lookup(members, block_counts, ["cluster"]))

    block_id = F.pmod("set_key", "blocks")
    target_block = F.explode(
        F.when(block_id == 0, _index_sequence("blocks")).otherwise(F.array(block_id))
    )
    tile_assignments = members.withColumn("block", target_block).select(
        "set_key",
        F.xxhash64("cluster", "block").alias("tile"),
        F.col("set_key").alias("label"),
        (F.col("block") == block_id).alias("probes"),
    )
    groups = connected_components(_links(sets, tile_assignments, percent))

    split_members = members.filter("blocks > 1").drop("blocks")
    if not split_members.isEmpty():
        labelled = pair_up(split_members, groups.toDF("set_key", "label"), ["set_key"])
        labelled = labelled.withColumn("label", F.coalesce("label", "set_key"))
        extra_edges = _links(sets, _assign_unmatched_tiles(labelled, buckets), percent)
        groups = connected_components(groups.union(extra_edges))
    return groups.toDF("set_key", "group_key")


def _block_count(load: Column, count: Column) -> Column:
    return F.greatest(F.ceil(F.least(load, count / MIN_BLOCK_SETS)), F.lit(1))


def _index_sequence(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _assign_unmatched_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign tiles that compare sets outside a candidate pool's largest group with the whole pool.

    A cluster uses either one pool or one pool per merged bucket, whichever shuffles less data. The
    former suits one dense group, the latter a long chain or many groups connected by chance. If
    the unmatched sets fit in one batch, a single pool has linear cost and the buckets are not read.
    """
    pool_key = F.struct("cluster", "bucket")
    members = materialize(members)
    pool_members = members.withColumn("bucket", F.lit(None).cast("long")).withColumn(
        "pool", pool_key
    )
    pools = _plan_pools(pool_members)
    multi_batch_clusters = pools.filter("batches > 1").select("cluster")
    if not multi_batch_clusters.isEmpty():
        multi_batch_members = lookup(
            members, multi_batch_clusters, ["cluster"], "left_semi"
        )
        merged = _merge_buckets(
            pair_up(buckets, multi_batch_members, ["set_key"], "left_semi")
        )
        bucket_members = pair_up(
            multi_batch_members, merged, ["set_key"], "inner"
        ).withColumn("pool", pool_key)
        bucket_members = materialize(bucket_members)
        pool_members = pool_members.unionByName(bucket_members)
        pools = pools.unionByName(_plan_pools(bucket_members))

    strategy_expr = "coalesce(sum(if(whole, cost, NULL)) < sum(if(whole, NULL, cost)), true) AS whole"
    strategies = pools.groupBy("cluster").agg(F.expr(strategy_expr))
    selected_pools = lookup(pools, strategies, ["cluster", "whole"], "left_semi")
    assigned = lookup(
        pool_members,
        selected_pools.select("pool", "main", "blocks", "batches"),
        ["pool"],
        "inner",
    )

    def assign_tiles(
        df: DataFrame, batch: Column, block: Column, is_probe: bool
    ) -> DataFrame:
        df = df.select(
            "set_key", "pool", "label", batch.alias("batch"), block.alias("block")
        )
        tile = F.xxhash64("pool", "batch", "block").alias("tile")
        return df.select("set_key", tile, "label", F.lit(is_probe).alias("probes"))

    unmatched = assigned.filter("label != main")
    probe_side = assign_tiles(
        unmatched,
        F.pmod("set_key", "batches"),
        F.explode(_index_sequence("blocks")),
        True,
    )
    build_side = assign_tiles(
        assigned,
        F.explode(_index_sequence("batches")),
        F.pmod("set_key", "blocks"),
        False,
    )
    return probe_side.union(build_side)


def _merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge overlapping buckets while preserving every candidate pair.

    Near duplicates share hundreds of buckets that differ in only a few members. Each bucket is
    represented by its smallest key and merged under the smallest key that representative is
    close to (see ``CLOSE_SHARE``).
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("set_key").alias("leader"), F.count("*").alias("holders")
    )
    edges = lookup(buckets, bucket_stats.filter("holders > 1"), ["bucket"], "inner")
    edges = materialize(
        edges.groupBy("set_key", "leader").agg(F.sum("holders").alias("weight"))
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("set_key"))
    normalized_edges = edges.withColumn("share", share)
    merge_key = F.min(F.when(F.col("share") >= CLOSE_SHARE, F.col("leader")))
    merge_keys = (
        normalized_edges.groupBy("set_key")
        .agg(F.coalesce(merge_key, "set_key"))
        .toDF("leader", "bucket")
    )
    return (
        lookup(edges, merge_keys, ["leader"], "inner")
        .select("set_key", "bucket")
        .distinct()
    )


def _plan_pools(pool_members: DataFrame) -> DataFrame:
    """Plan pools with unmatched sets: ``main`` label, member ``blocks``, unmatched ``batches``."""
    pools = (
        pool_members.groupBy("pool", "label")
        .agg(F.sum("load").alias("load"), F.count("*").alias("count"))
        .groupBy("pool")
        .agg(
            F.max(F.struct("count", "label", "load")).alias("main"),
            F.sum("load").alias("load"),
            F.sum("count").alias("count"),
        )
        .filter("count > main.count")
    )
    unmatched_load = F.expr("load - main.load")
    growth = F.least(F.greatest(unmatched_load, F.lit(1)), F.lit(MAX_BLOCK_GROWTH))
    block_count = _block_count(F.col("load") / growth, F.col("count"))
    batch_count = _block_count(unmatched_load / growth, F.expr("count - main.count"))
    plans = pools.select(
        "pool",
        "pool.cluster",
        F.col("pool.bucket").isNull().alias("whole"),
        F.col("main.label").alias("main"),
        block_count.alias("blocks"),
        batch_count.alias("batches"),
        (unmatched_load * block_count + F.col("load") * batch_count).alias("cost"),
    )
    return materialize(plans)


def _links(sets: DataFrame, seats: DataFrame, percent: int) -> DataFrame:
    def merge_tile_labels(tile: pa.Table) -> pa.Table:
        return _merge_labels(tile, percent)

    tiles = pair_up(
        seats, sets.select("set_key", "elements"), ["set_key"], "inner"
    ).groupBy("tile")
    return tiles.applyInArrow(merge_tile_labels, "node long, root long")


class _InvertedIndex:
    """Maps elements to sets, using bitmaps for frequent elements and posting lists for the rest.

    Near duplicates share almost all their elements, and bitmaps compare 64 of them at a time.
    An element's bitmap never uses more memory than its posting list would.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self.offsets = offsets
        self.count = len(offsets) - 1
        order = np.argsort(elements)
        self.holders = segment_ids(offsets).astype(np.int32)[order]
        self.starts = np.flatnonzero(run_starts(elements[order]))
        lengths = np.diff(self.starts, append=len(order))
        self.entries = np.empty(len(order), np.int32)
        self.entries[order] = segment_ids(lengths_to_offsets(lengths))

        is_frequent = lengths > max(self.count // WORD_BITS, 1)
        self.listed = np.where(is_frequent, 0, lengths)
        word, bit = np.divmod(np.arange(is_frequent.sum()), WORD_BITS)
        self.bits = np.zeros((word.max(initial=-1) + 1, self.count), np.uint64)
        flat_indices = np.repeat(word * self.count, lengths[is_frequent])
        flat_indices += self.holders[np.repeat(is_frequent, lengths)]
        masks = np.repeat(1 << bit.astype(np.uint64), lengths[is_frequent])
        np.add.at(self.bits.ravel(), flat_indices, masks)

    def common_with(self, row: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at ``row``."""
        element_ids = self.entries[self.offsets[row] : self.offsets[row + 1]]
        postings = self.holders[
            concat_ranges(self.starts[element_ids], self.listed[element_ids])
        ]
        bitmap_counts = np.bitwise_count(self.bits & self.bits[:, [row]]).sum(
            axis=0, dtype=np.int32
        )
        return np.bincount(postings, minlength=self.count) + bitmap_counts


def _merge_labels(tile: pa.Table, percent: int) -> pa.Table:
    """Look up probe-side sets in the tile's inverted index and merge the labels of similar sets."""
    elements, offsets = from_binary(tile["elements"], np.uint64)
    sizes = np.diff(offsets)
    index = _InvertedIndex(elements, offsets)
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for row in np.flatnonzero(tile["probes"].to_numpy()):
        if (labels == labels[0]).all():
            break
        matched_labels = labels[
            (100 + percent) * index.common_with(row) >= percent * (sizes + sizes[row])
        ]
        if (matched_labels != labels[row]).any():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    changed = labels != initial_labels
    return pa.table({"node": initial_labels[changed], "root": labels[changed]})
