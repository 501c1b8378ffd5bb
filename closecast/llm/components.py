"""Compute the connected components of a graph from its edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators.joins import lookup
from closecast.runtime import materialize, replace_materialized

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    ``links`` is an edge list with two integer columns. In each iteration, tasks contract their
    partition of the edges into stars, then a large-star and a small-star step (Kiveris et al.,
    2014) merge stars across partitions. The edge count never grows, and each step replaces the
    previous materialized table.
    """
    links = materialize(_orient_edges(links))
    while (n_tasks := math.ceil(links.count() / edges_per_task)) > 0:
        partitioned = links.withColumn(
            "share", F.pmod(F.xxhash64("node", "root"), F.lit(n_tasks))
        )
        links = replace_materialized(
            links,
            partitioned.groupBy("share").applyInArrow(
                _contract_to_stars, "node long, root long"
            ),
        )
        if n_tasks == 1 or _has_converged(links):
            break
        for step in (_large_star, _small_star):
            links = replace_materialized(links, step(links))
    return links.union(links.select("root", "root").distinct())


def _orient_edges(links: DataFrame) -> DataFrame:
    endpoints = [F.col(name).cast("long") for name in links.columns]
    oriented = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return lookup(
        links, links.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        links.union(links.select("root", "node"))
    ).filter("root > node")
    return _orient_edges(
        larger_neighbours.select("root", F.least("node", "lowest").alias("lowest"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _orient_edges(
        _with_min_neighbour(links).select(F.explode(F.array("node", "root")), "lowest")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: no node has multiple roots or is also a root."""
    endpoints = links.select("node").union(links.select("root").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes, node_indices = np.unique(
        np.stack([links["node"], links["root"]]), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.table({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})
