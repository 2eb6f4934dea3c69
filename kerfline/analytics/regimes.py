"""Operating regimes: clusters of cuts with similar feed, speed, load and coolant temperature."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerfline.analytics.readings import pivot_parameters
from kerfline.operators.histograms import describe_histogram, build_histogram
from kerfline.operators.kmeans import distance_to_centroid, refine_clusters
from kerfline.operators.ordering import number_rows
from kerfline.workspace import save, stage

FEATURES = ("FeedRate", "SpindleSpeed", "SpindleLoad", "CoolantTemp")


def cluster_cuts(lines: DataFrame, model_dir: str, num_clusters: int = 4) -> DataFrame:
    """Assign a ``cluster_no`` and centroid ``distance`` to each cut that has all ``FEATURES``.

    Features are clamped to their 1st and 99th percentiles, so that sensor failures cannot form
    their own cluster, and then standardized. K-means is initialized from equal-sized spindle speed
    buckets. The scaling parameters and centroids are saved to the new ``model_dir``.
    """
    cuts = stage(
        pivot_parameters(lines, FEATURES).drop("readings").dropna(), "cut-features"
    )
    scaling = _fit_scaling(cuts, f"{model_dir}/scaling")
    scaled = cuts.withColumns(
        {stats["feature"]: _standardize(stats) for stats in scaling}
    )
    ranked = number_rows(scaled, ["SpindleSpeed", "CutID"], "rank", size="cuts")
    points = stage(
        ranked.select("CutID", *FEATURES, _ntile_bucket(num_clusters).alias("band")),
        "scaled-cuts",
    )

    clustering = refine_clusters(points, FEATURES, start=F.col("band"))
    assigned = points.withColumn("cluster_no", clustering.cluster)
    centroids = assigned.groupBy("cluster_no").agg(
        *[F.avg(name).alias(name) for name in FEATURES]
    )
    centroids.write.parquet(f"{model_dir}/means")
    distance = distance_to_centroid(FEATURES, clustering.means, F.col("cluster_no"))
    return assigned.select("CutID", "cluster_no", distance.alias("distance"))


def _fit_scaling(cuts: DataFrame, output_dir: str) -> list[Row]:
    """Save and return each feature's bounds, and its mean and standard deviation after clamping."""
    values = cuts.unpivot([], list(FEATURES), "feature", "value")
    histogram = build_histogram(values, ["feature"], "value")
    bounds = describe_histogram(histogram, ["feature"], {"low": 0.01, "high": 0.99})
    clamped = F.expr("least(greatest(value, low), high)")
    # The broadcast and the collect are both safe: each has only one row per feature.
    scaling = (
        values.join(F.broadcast(bounds), "feature")
        .groupBy("feature", "low", "high")
        .agg(F.avg(clamped).alias("mean"), F.stddev_pop(clamped).alias("deviation"))
    )
    return save(scaling, output_dir).collect()


def _standardize(stats: Row) -> Column:
    if stats["low"] == stats["high"] or not 0 < stats["deviation"] < math.inf:
        return F.lit(0.0)
    clamped = F.least(
        F.greatest(stats["feature"], F.lit(stats["low"])), F.lit(stats["high"])
    )
    return (clamped - stats["mean"]) / stats["deviation"]


def _ntile_bucket(num_buckets: int) -> Column:
    """Compute ``ntile(num_buckets) - 1`` from ``rank`` and ``cuts``; larger buckets come first."""
    rank = F.col("rank")
    size = F.floor(F.col("cuts") / num_buckets)
    remainder = F.col("cuts") % num_buckets
    bucket = F.when(rank < remainder * (size + 1), rank / (size + 1)).otherwise(
        (rank - remainder) / size
    )
    return F.floor(bucket).cast("int")
