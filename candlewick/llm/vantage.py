"""Exact search for 64-bit fingerprints within a small Hamming distance, using vantage-point trees.

Each node splits fingerprints by their distance from its vantage point. By the triangle inequality,
two fingerprints at most ``r`` bits apart differ by at most ``r`` in that distance. The upper levels
of the tree split the table into shards. Fingerprints up to ``r`` above a split threshold are
replicated to both children, so every matching pair shares at least one shard. Each task builds the
lower levels for one shard and uses the same bound to prune branches for each query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import settings
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

# Switch to brute-force search once a node needs at most this many comparisons.
_LEAF_COMPARISONS = 2**15

# One pass over the table adds up to this many levels, fitted on a sample of about this size.
_LEVELS_PER_PASS = 7
_SAMPLE_ROWS = 8192

_VANTAGE_TRIALS = 16

# The shard size limit is lowered to increase parallelism, but never below this size.
_MIN_SHARD_ROWS = 16_384


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_best_split(
    points: np.ndarray, overlap: int, rng: np.random.Generator
) -> tuple:
    """Return the vantage point and threshold that minimise the larger child, and that child's size.

    The inner child covers distances up to ``threshold + overlap``, the outer those above
    ``threshold``. Random points are tried too, as they split a tight cluster better than its members.
    """
    random_points = np.frombuffer(rng.bytes(4 * _VANTAGE_TRIALS), np.int64)
    candidates = np.concatenate(
        [rng.choice(points, _VANTAGE_TRIALS // 2), random_points]
    )
    cumulative_counts = np.cumsum(
        [
            np.bincount(_hamming_distances(points, candidate), minlength=65 + overlap)
            for candidate in candidates
        ],
        axis=1,
    )
    max_child_sizes = np.maximum(
        cumulative_counts[:, overlap:], len(points) - cumulative_counts[:, :65]
    )
    best_idx, threshold = np.unravel_index(
        max_child_sizes.argmin(), max_child_sizes.shape
    )
    return candidates[best_idx], int(threshold), max_child_sizes[best_idx, threshold]


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique index pairs ``i < j`` of distinct fingerprints within ``radius``."""
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(points))
    stack = [(all_indices, all_indices)]
    while stack:
        queries, members = stack.pop()
        if len(members) == 1 or len(queries) * len(members) <= _LEAF_COMPARISONS:
            rows, columns = np.nonzero(
                _hamming_distances(points[queries, None], points[members]) <= radius
            )
            left, right = queries[rows], members[columns]
            yield left[left < right], right[left < right]
            continue
        vantage, threshold, _ = _find_best_split(
            points[members[:: 1 + len(members) // 256]], 0, rng
        )
        query_dist, member_dist = (
            _hamming_distances(points[indices], vantage)
            for indices in (queries, members)
        )
        stack.append(
            (
                queries[query_dist <= threshold + radius],
                members[member_dist <= threshold],
            )
        )
        stack.append(
            (queries[query_dist + radius > threshold], members[member_dist > threshold])
        )


def _build_tree_levels(
    sample: np.ndarray, leaf_rows: float, radius: int
) -> tuple[list, list]:
    """Return vantage points and thresholds in heap order (children at ``2n`` and ``2n + 1``).

    A node whose points are too tightly clustered to split stays a leaf.
    """
    rng = np.random.default_rng(0)
    vantages = [None] * 2**_LEVELS_PER_PASS
    thresholds = [None] * 2**_LEVELS_PER_PASS
    stack = [(1, np.sort(sample))]
    while stack:
        node, points = stack.pop()
        if node >= len(thresholds) or len(points) <= leaf_rows:
            continue
        vantage, threshold, max_child_size = _find_best_split(points, radius, rng)
        if max_child_size <= 0.9 * len(points):
            vantages[node], thresholds[node] = int(vantage), threshold
            distance = _hamming_distances(points, vantage)
            stack.append((2 * node, points[distance <= threshold + radius]))
            stack.append((2 * node + 1, points[distance > threshold]))
    return vantages, thresholds


def _fit_trees(
    sharded_df: DataFrame, oversized_df: DataFrame, max_rows: int, radius: int
) -> DataFrame:
    """Fit a subtree on a sample of each oversized shard, omitting shards that cannot be split."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        # Target a size below the limit so that sampling error does not force another pass.
        leaf_rows = 0.75 * max_rows * len(sample) / sample["count"][0].as_py()
        vantages, thresholds = _build_tree_levels(
            sample["fingerprint"].to_numpy(), leaf_rows, radius
        )
        tree_arrays = [
            pa.array([values], pa.list_(pa.int64()))
            for values in (vantages, thresholds)
        ]
        return pa.table(
            [sample["shard"][:1], *tree_arrays], ["shard", "vantages", "cuts"]
        )

    hash_bucket = F.pmod(F.xxhash64("fingerprint", "shard"), F.col("count"))
    sample_df = (
        Lookup(oversized_df, "shard")
        .onto(sharded_df)
        .filter(hash_bucket < _SAMPLE_ROWS)
    )
    schema = "shard long, vantages array<long>, cuts array<long>"
    return (
        sample_df.groupBy("shard")
        .applyInArrow(fit_tree, schema)
        .filter(F.get("cuts", 1).isNotNull())
    )


def _assign_leaf_shards(
    sharded_df: DataFrame, trees_df: DataFrame, radius: int
) -> DataFrame:
    df = Lookup(trees_df, "shard").onto(sharded_df).withColumn("node", F.lit(1))
    node = F.col("node")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.get("vantages", node)))
    margin = distance - F.get("cuts", node)
    children = (
        F.when(margin.isNull(), F.array(node))
        .when(margin <= 0, F.array(2 * node))
        .when(margin <= radius, F.array(2 * node, 2 * node + 1))
        .otherwise(F.array(2 * node + 1))
    )
    for _ in range(_LEVELS_PER_PASS):
        df = df.withColumn("node", F.explode(children))
    return df.select(F.xxhash64("shard", "node").alias("shard"), "fingerprint")


def assign_overlapping_shards(
    fingerprints_df: DataFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to shards so that any two within ``radius`` share a shard.

    Shards are split until each has at most ``shard_rows`` rows or is one tight cluster. Each level
    replicates about a tenth of the rows per bit of radius, so the method suits small radii.
    """
    sharded_df = materialize(
        fingerprints_df.select(F.lit(0).cast("long").alias("shard"), "fingerprint")
    )
    rows_per_partition = sharded_df.count() // settings.shuffle_partitions(
        sharded_df.sparkSession
    )
    max_rows = min(shard_rows, max(_MIN_SHARD_ROWS, rows_per_partition))
    while True:
        oversized_df = materialize(
            sharded_df.groupBy("shard").count().filter(F.col("count") > max_rows)
        )
        if oversized_df.isEmpty():
            return sharded_df
        trees_df = materialize(_fit_trees(sharded_df, oversized_df, max_rows, radius))
        if trees_df.isEmpty():
            return sharded_df
        sharded_df = materialize(_assign_leaf_shards(sharded_df, trees_df, radius))
