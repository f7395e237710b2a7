"""Cluster customers by activity using k-means on their four log-transformed activity counts.

Clusters are initialised from a rule-based segmentation: the number of empty trailing windows.
Each iteration can only improve on that baseline, and deterministic initialisation keeps cluster
IDs stable across daily runs. (Spark's ``KMeans`` does not accept initial centroids.)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, log1p, struct, when

from salestrata.operators.activity import (
    ACTIVITY_COUNTS,
    TRAILING_COUNTS,
    line_activity,
)
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.storage.workspace import materialize

Centroids = dict[int, list[float]]

_NUM_CLUSTERS = len(TRAILING_COUNTS) + 1
_CONVERGENCE_THRESHOLD = 0.005


def _feature_columns() -> list[Column]:
    return [log1p(name) for name in ACTIVITY_COUNTS]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and cluster ``number``."""

    def distance_to_centroid(cluster_id: int) -> Column:
        diffs = [
            x - c
            for x, c in zip(_feature_columns(), centroids[cluster_id], strict=True)
        ]
        squared_distance = sum(diff * diff for diff in diffs)
        return struct(
            squared_distance.alias("distance"), lit(cluster_id).alias("number")
        )

    return array_min(array(*map(distance_to_centroid, centroids)))


def _compute_cluster_stats(
    points: DataFrame, cluster: Column, previous: Column
) -> tuple[Centroids, float]:
    """Return the centroids and the fraction of customers whose cluster differs from ``previous``."""
    weight = col("count")
    cluster_stats = points.groupBy(cluster.alias("number")).agg(
        array(
            *[F.sum(feature * weight) / F.sum(weight) for feature in _feature_columns()]
        ).alias("mean"),
        F.sum(weight).alias("customers"),
        F.sum(when(cluster != previous, weight).otherwise(0)).alias("moved"),
    )
    rows = cluster_stats.collect()
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.customers for row in rows), 1
    )
    return {row.number: row.mean for row in rows}, reassigned_fraction


def _reseed_empty_clusters(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid.

    A cluster stays empty if every point already coincides with a centroid.
    """
    for cluster_id in sorted(set(range(_NUM_CLUSTERS)) - set(centroids)):
        candidate = struct(
            _nearest_centroid(centroids)["distance"], array(*_feature_columns())
        )
        squared_distance, farthest_point = points.select(F.max(candidate)).first()[0]
        if squared_distance > 1e-18:
            centroids = centroids | {cluster_id: farthest_point}
    return centroids


def cluster_customers(lines: DataFrame) -> DataFrame:
    """Return each customer's activity counts with a ``cluster_no`` from 0 to 3.

    Each iteration is one aggregation over the distinct points, weighted by customer count.
    Iteration stops once the fraction of reassigned customers is within the convergence threshold.
    """
    customers = materialize(
        filter_non_null_keys(line_activity(lines, ["customer_id"]), "customer_id")
    )
    points = materialize(customers.groupBy(*ACTIVITY_COUNTS).count())
    cluster = sum((col(name) == 0).cast("int") for name in TRAILING_COUNTS)
    centroids, _ = _compute_cluster_stats(points, cluster, cluster)
    while centroids:
        next_cluster = _nearest_centroid(_reseed_empty_clusters(points, centroids))[
            "number"
        ]
        centroids, reassigned_fraction = _compute_cluster_stats(
            points, next_cluster, cluster
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            break
        cluster = next_cluster
    return customers.withColumn("cluster_no", cluster)
