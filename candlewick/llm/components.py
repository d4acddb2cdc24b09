"""Connected components of an edge table, using large-star/small-star (Kiveris et al., 2014)."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize


def find_local_roots(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Find each node's smallest reachable node by union-find, holding one edge batch at a time."""
    parent = np.arange(n_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
            parent[nodes] = grandparents
        return grandparents

    for left, right in edge_batches:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(n_nodes))


def _with_min_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour smaller than the edge's ``of`` endpoint, or null."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias(of)).agg(
        F.min("root").alias("lowest")
    )
    return Lookup(materialize(min_neighbours_df), of).onto(edges_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its smallest reachable ``root``, given edges with ``root < node``.

    The roots themselves get no row. No step increases the edge count or collects a node's
    neighbours, and the number of iterations is logarithmic in the length of the longest path.
    """
    node = F.col("node")
    root = F.col("root")
    lowest = F.col("lowest")
    edges_df = materialize(edges_df)
    while True:
        # Large-star: repoint each edge at its root's parent. Small-star: merge a node's roots.
        large_star_df = _with_min_neighbour(edges_df, of="root").select(
            node,
            F.coalesce(lowest, root).alias("root"),
            lowest.isNotNull().alias("moved"),
        )
        small_star = _with_min_neighbour(large_star_df, of="node").groupBy(
            F.when(root == lowest, node).otherwise(root).alias("node"),
            lowest.alias("root"),
        )
        edges_df = materialize(
            small_star.agg(F.max(F.col("moved") | (root != lowest)).alias("moved"))
        )
        converged = edges_df.filter("moved").isEmpty()
        edges_df = edges_df.drop("moved")
        if converged:
            return edges_df
