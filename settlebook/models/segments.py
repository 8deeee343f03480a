"""K-means segmentation of counterparties by revenue and failure rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from settlebook.concurrency import map_concurrently
from settlebook.functions.numbers import ratio
from settlebook.sources.scratch import checkpoint

_FEATURES = ("log_revenue", "failure_rate")

# K-means converges to a local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment(counterparty_totals: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster counterparties on standardised log revenue and failure rate.

    Segments are numbered from 0 in ascending order of revenue. There are fewer than ``num_segments``
    only if there are too few distinct points.
    """
    points = checkpoint(
        counterparty_totals.select(
            "counterparty_id",
            log1p(greatest("total_revenue", lit(0))).alias("log_revenue"),
            ratio("failed_trades", "total_trades").alias("failure_rate"),
        )
    )
    scaling_stats = _compute_scaling_stats(points)
    if not scaling_stats:
        return points.withColumn("segment", lit(0))

    features = [
        (col(feature) - mean) / stddev
        for feature, (mean, stddev) in scaling_stats.items()
    ]
    scaled_points = points.withColumn("features", array_to_vector(array(*features)))
    model = _fit_best_kmeans(scaled_points, num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(centroids)), key=centroids.__getitem__)
    cluster_to_segment = lit(
        [sorted_clusters.index(cluster) for cluster in range(len(centroids))]
    )
    return model.transform(scaled_points).select(
        *points.columns, cluster_to_segment[col("prediction")].alias("segment")
    )


def _compute_scaling_stats(points: DataFrame) -> dict[str, Row]:
    """Return each feature's mean and standard deviation. Constant features do not affect distance and are omitted."""
    [scaling_stats] = points.agg(
        *[
            when(
                F.min(feature) < F.max(feature),
                struct(avg(feature), stddev_pop(feature)),
            )
            for feature in _FEATURES
        ]
    ).collect()
    return {
        feature: stats
        for feature, stats in zip(_FEATURES, scaling_stats)
        if stats is not None
    }


def _fit_best_kmeans(scaled_points: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # One initialisation step per segment finds enough distinct centroids even if most points are identical.
        return KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=50, tol=0.005
        ).fit(scaled_points)

    models = map_concurrently(scaled_points.sparkSession, fit, _SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost)
