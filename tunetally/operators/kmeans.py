"""Lloyd's k-means algorithm with a caller-supplied initial assignment.

MLlib's KMeans uses random initialization. A fixed initial assignment makes the clusters deterministic and, since no
iteration increases the squared error, never worse than that assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, Sequence[float]]

# Squared distances below this are treated as floating-point error from averaging identical points.
_DISTANCE_EPSILON = 1e-20


def standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit standard deviation over ``df``. Constant features become 0."""
    moments = df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.005,
) -> Column:
    """Refine ``initial_assignment`` and return an expression that assigns each point a cluster from 0 to ``k - 1``.

    At most a ``tolerance`` fraction of points end up closer to another cluster's mean than to their own. No cluster
    is empty if there are at least ``k`` distinct points. Each iteration scans ``points`` once and collects ``k`` rows.
    """
    agg_exprs = [
        F.array([F.avg(name) for name in feature_cols]).alias("mean"),
        F.count_if(F.col("cluster") != F.col("earlier")).alias("moved"),
    ]
    max_reassigned = tolerance * points.count()
    assignment = prev_assignment = initial_assignment
    centroids_are_means = False
    while True:
        assigned_points = points.select(
            *feature_cols, assignment.alias("cluster"), prev_assignment.alias("earlier")
        )
        cluster_stats = assigned_points.groupBy("cluster").agg(*agg_exprs).collect()
        if not cluster_stats or (
            centroids_are_means
            and sum(row.moved for row in cluster_stats) <= max_reassigned
        ):
            return prev_assignment
        means = {row.cluster: row.mean for row in cluster_stats}
        centroids = _fill_empty_clusters(points, feature_cols, means, k)
        centroids_are_means = centroids == means
        prev_assignment = assignment
        assignment = _nearest_centroid(feature_cols, centroids)["cluster"]


def _fill_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid, unless all points are centroids."""
    for cluster_id in sorted(set(range(k)) - centroids.keys()):
        distances = points.select(
            _nearest_centroid(feature_cols, centroids)["distance"].alias("distance"),
            *feature_cols
        )
        distance, *point = distances.orderBy(F.desc("distance"), *feature_cols).first()
        if distance > _DISTANCE_EPSILON:
            centroids = {**centroids, cluster_id: point}
    return centroids


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            F.pow(F.col(name) - value, 2) for name, value in zip(feature_cols, centroid)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return F.array_min(F.array(candidates))
