"""Cluster materials by demand and stock, as an alternative to fixed class thresholds."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    hypot,
    lit,
    stddev_pop,
    struct,
)

from stocktake.models.holdout import log_quantity
from stocktake.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_demand", "log_stock")
_SEED = 7
# K-means has converged when no centroid moves by more than this fraction of the points' spread.
_CONVERGENCE_TOLERANCE = 0.003

Centroid = tuple[float, float]


def segment_items(items: DataFrame, k: int = 6) -> DataFrame:
    """Cluster the output of ``aggregate_item_demand`` into ``k`` k-means segments, numbered by ascending demand.

    Segments are never empty. There are fewer than ``k`` only if there are fewer than ``k`` distinct points.
    """
    features = items.select(
        "code",
        log_quantity("domanda_media").alias(_FEATURE_COLUMNS[0]),
        log_quantity("giacenza_media").alias(_FEATURE_COLUMNS[1]),
    )
    points = materialize(features, "points")
    centroids = _fit_centroids(points, k)
    if not centroids:
        return points.withColumn("segment", lit(1))
    clusters = _summarize_clusters(points, centroids)
    # K-means can produce empty clusters. Reseed each with the point farthest from its assigned centroid.
    while (
        len(clusters) < k
        and (farthest_point := max(cluster.farthest for cluster in clusters)).distance
        > 0
    ):
        centroids = [
            *(centroids[cluster.centre] for cluster in clusters),
            (farthest_point.log_demand, farthest_point.log_stock),
        ]
        clusters = _summarize_clusters(points, centroids)

    sorted_cluster_ids = lit([cluster.centre for cluster in clusters])
    return points.withColumn(
        "segment",
        array_position(sorted_cluster_ids, _nearest_centroid(centroids)["centre"]).cast(
            "int"
        ),
    )


def _fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    point_counts = points.groupBy(*_FEATURE_COLUMNS).count()
    sample_points = point_counts.select(*_FEATURE_COLUMNS).take(k + 1)
    if len(sample_points) <= k:
        return [tuple(point) for point in sample_points]
    spread = points.agg(hypot(*map(stddev_pop, _FEATURE_COLUMNS))).first()[0]
    weighted_points = point_counts.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    )
    model = KMeans(
        k=k,
        weightCol="count",
        seed=_SEED,
        maxIter=60,
        tol=spread * _CONVERGENCE_TOLERANCE,
    ).fit(weighted_points)
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _summarize_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> list[Row]:
    """Return one row per non-empty cluster, sorted by mean, with the point ``farthest`` from its centroid."""
    assigned = points.withColumn("nearest", _nearest_centroid(centroids))
    clusters = assigned.groupBy("nearest.centre").agg(
        array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
        F.max(struct("nearest.distance", *_FEATURE_COLUMNS)).alias("farthest"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.mean)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    def build_distance_struct(index: int, centroid: Centroid) -> Column:
        distance = hypot(
            *(
                col(name) - coordinate
                for name, coordinate in zip(_FEATURE_COLUMNS, centroid)
            )
        )
        return struct(distance.alias("distance"), lit(index).alias("centre"))

    return array_min(
        array(
            *(
                build_distance_struct(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )
