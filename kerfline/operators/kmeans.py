"""Lloyd's k-means from a given initial assignment, which Spark ML's ``KMeans`` does not support.

No iteration increases the sum of squared distances, so the result is never worse than the initial
assignment.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class Clustering:
    """A cluster assignment expression and the exact centroids of the resulting clusters."""

    cluster: Column
    means: Centroids


def refine_clusters(
    points: DataFrame, features: Sequence[str], start: Column, tolerance: float = 0.001
) -> Clustering:
    """Reassign points to their nearest centroid until at most a ``tolerance`` fraction would move.

    Each iteration is one aggregation that returns a row per cluster. Empty clusters are dropped.
    """
    current, _ = _update_centroids(points, features, start, start)
    while current.means:
        cluster = nearest_cluster(features, current.means)
        updated, reassigned_fraction = _update_centroids(
            points, features, cluster, current.cluster
        )
        if reassigned_fraction <= tolerance:
            break
        current = updated
    return current


def nearest_cluster(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the cluster with the nearest centroid, breaking ties by lowest cluster ID."""
    candidates_sql = ", ".join(
        f"named_struct('squared', {_squared_distance(features, centroid)}, 'cluster', {cluster_id})"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates_sql})).cluster")


def distance_to_centroid(
    features: Sequence[str], centroids: Centroids, cluster: Column
) -> Column:
    """Return the Euclidean distance from a point to the centroid of its ``cluster``."""
    squared_distances = [
        F.when(cluster == cluster_id, F.expr(_squared_distance(features, centroid)))
        for cluster_id, centroid in centroids.items()
    ]
    return F.sqrt(F.coalesce(*squared_distances, F.lit(None)))


def _update_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column, prev_cluster: Column
) -> tuple[Clustering, float]:
    """Return the updated clustering and the fraction of points reassigned from ``prev_cluster``."""
    cluster_stats = (
        points.select(
            *features, cluster.alias("_cluster"), prev_cluster.alias("_before")
        )
        .groupBy("_cluster")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("size"),
            F.expr("count_if(_cluster != _before)").alias("moved"),
        )
        .collect()
    )
    centroids = {row["_cluster"]: row["mean"] for row in sorted(cluster_stats)}
    reassigned, total = (
        sum(row[name] for row in cluster_stats) for name in ("moved", "size")
    )
    return Clustering(cluster, centroids), reassigned / max(total, 1)


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow(`{name}` - {coord!r}D, 2)" for name, coord in zip(features, centroid)
    )
