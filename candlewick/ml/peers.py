"""K-means clustering of stocks into peer groups by return, volatility and turnover.

Centroids are initialised from the best equal-frequency binning of a single feature, and every
iteration improves on it. MLlib initialises randomly, so it guarantees neither that baseline nor
non-empty clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlewick.functions.arithmetic import has_multiple_values
from candlewick.functions.statistics import stats
from candlewick.operators.returns import with_daily_return
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.sources.scratch import materialize

FEATURES = "average_daily_return", "volatility", "log_turnover"

# K-means has converged once at most this fraction of tickers changes cluster in an iteration.
_REASSIGNMENT_TOLERANCE = 0.01

Centroids = dict[int, Sequence[float]]


def compute_ticker_features(bars_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the clustering features for each ticker.

    A ticker needs at least ``min_days`` current bars with positive prices and volume.
    """
    returns_df = with_daily_return(
        bars_df.filter("open > 0 AND close > 0 AND volume > 0")
    )
    volatility = F.stddev_samp("daily_return") * has_multiple_values(
        "daily_return"
    ).cast("int")
    features_df = returns_df.groupBy("ticker").agg(
        F.count("*").alias("days"),
        *stats("daily_return", "average"),
        volatility.alias("volatility"),
        F.log(F.avg(F.col("close") * F.col("volume"))).alias("log_turnover"),
    )
    return features_df.filter(F.col("days") >= min_days).drop("days")


def _coordinates() -> list[Column]:
    return [F.col("point")[axis] for axis in range(len(FEATURES))]


def _mean_vector() -> Column:
    return F.array(*map(F.avg, _coordinates())).alias("mean")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""

    def distance_to(cluster: int) -> Column:
        distance = sum(
            (x - c) * (x - c) for x, c in zip(_coordinates(), centroids[cluster])
        )
        return F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))

    return F.array_min(F.array(*map(distance_to, centroids)))


def _init_centroids(points_df: DataFrame, n_points: int, n_clusters: int) -> Centroids:
    def build_window_spec(name: str) -> RunningWindowSpec:
        def assign_bin(running_totals) -> dict[str, Column]:
            return {
                f"by_{name}": F.floor(
                    n_clusters * (running_totals.count - 1) / n_points
                )
                + 1
            }

        return RunningWindowSpec(name, (name, "ticker"), assign_bin)

    binned_df = with_running_totals(points_df, None, *map(build_window_spec, FEATURES))
    bins = F.posexplode(F.array(*(f"by_{name}" for name in FEATURES))).alias(
        "axis", "cluster"
    )
    cost = (F.count("*") * sum(map(F.var_pop, _coordinates()))).alias("cost")
    bin_stats = (
        binned_df.select("point", bins)
        .groupBy("axis", "cluster")
        .agg(_mean_vector(), cost)
        .collect()
    )
    best_axis = min(
        range(len(FEATURES)),
        key=lambda axis: sum(r.cost for r in bin_stats if r.axis == axis),
    )
    return {row.cluster: row.mean for row in bin_stats if row.axis == best_axis}


def _summarise_clusters(
    points_df: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Collect each cluster's mean, number of newly assigned points and farthest point.

    The farthest point is null if all points in the cluster are identical.
    """
    assigned_df = points_df.select(
        "point",
        _nearest_centroid(centroids).alias("now"),
        _nearest_centroid(prev_centroids).alias("was"),
    )
    farthest = F.max(F.struct("now.distance", "point"))
    summary_df = assigned_df.groupBy("now.cluster").agg(
        _mean_vector(),
        F.count_if(F.col("now.cluster") != F.col("was.cluster")).alias("gained"),
        F.when(has_multiple_values("point"), farthest).alias("farthest"),
    )
    return summary_df.collect()


def cluster_tickers(
    features_df: DataFrame, n_clusters: int = 5, max_iter: int = 100
) -> DataFrame:
    """Add a 1-based ``cluster`` column. Non-constant features are scaled to unit variance."""
    features_df = materialize(features_df)
    stddevs = (
        F.when(has_multiple_values(name), F.stddev_pop(name)) for name in FEATURES
    )
    n_points, *stddevs = features_df.agg(F.count("*"), *stddevs).first()
    if not n_points:
        return features_df.withColumn("cluster", F.lit(1))
    scaled_cols = (
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    )
    points_df = features_df.withColumn("point", F.array(*scaled_cols))

    prev_centroids = centroids = _init_centroids(points_df, n_points, n_clusters)
    for iteration in range(max_iter):
        cluster_stats = _summarise_clusters(points_df, centroids, prev_centroids)
        means = {row.cluster: row.mean for row in cluster_stats}
        # Reseed empty clusters with the points farthest from their assigned centroids.
        outliers = sorted(
            (row.farthest for row in cluster_stats if row.farthest), reverse=True
        )
        empty_clusters = (
            cluster for cluster in range(1, n_clusters + 1) if cluster not in means
        )
        reseeded = {
            cluster: outlier.point for cluster, outlier in zip(empty_clusters, outliers)
        }
        n_reassigned = sum(row.gained for row in cluster_stats)
        if (
            iteration
            and not reseeded
            and n_reassigned <= _REASSIGNMENT_TOLERANCE * n_points
        ):
            break
        prev_centroids = centroids
        centroids = means | reseeded
    return points_df.select(
        *features_df.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )
