"""Attendance segmentation: k-means clustering on the share of swipes per building type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from termwatch.features.movement import COUNT_FEATURES
from termwatch.models.vectors import repartition_for_training
from termwatch.operators.splitting import SEED
from termwatch.session import materialize, parallel_map, create_local_dataframe

SHARE_COLUMNS = tuple(name.replace("freq_", "share_") for name in COUNT_FEATURES)

_NUM_RESTARTS = 3
_FLOAT_TOLERANCE = 1e-12


def find_segments(
    movement: DataFrame, segments: int = 5, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the observations with their ``segment`` and ``distance`` to its centroid, and a table of centroids.

    Segments are numbered by descending size. Fewer are returned only if there are too few distinct points.
    """
    total = sum(F.col(name) for name in COUNT_FEATURES)
    shares = [
        (F.col(count) / total).alias(share)
        for count, share in zip(COUNT_FEATURES, SHARE_COLUMNS)
    ]
    shares_df = materialize(movement.select("target_id", "cohort", *shares))
    clustered_df = _cluster(shares_df, segments, seed)

    centroids = _compute_centroids(clustered_df)
    while 0 < len(centroids) < segments:
        # K-means can leave a cluster empty; reseed it with the point farthest from its assigned centroid.
        distance = _distance_to_centroid(centroids)
        farthest = (
            clustered_df.filter(distance > _FLOAT_TOLERANCE)
            .orderBy(distance.desc(), "target_id")
            .first()
        )
        if farthest is None:
            break
        new_cluster_id = max(centroid.prediction for centroid in centroids) + 1
        is_farthest = F.array(*SHARE_COLUMNS) == F.lit(
            [farthest[share] for share in SHARE_COLUMNS]
        )
        clustered_df = clustered_df.withColumn(
            "prediction",
            F.when(is_farthest, new_cluster_id).otherwise(F.col("prediction")),
        )
        centroids = _compute_centroids(clustered_df)

    segmented_df = clustered_df.withColumns(
        {
            "segment": _segment_index(centroids),
            "distance": _distance_to_centroid(centroids),
        }
    )
    schema = ", ".join(
        [
            "segment int",
            "observations bigint",
            *(f"{share} double" for share in SHARE_COLUMNS),
        ]
    )
    centroid_rows = [
        (index, centroid.size, *centroid.point)
        for index, centroid in enumerate(centroids)
    ]
    return segmented_df.select(
        *shares_df.columns, "segment", "distance"
    ), create_local_dataframe(shares_df.sparkSession, centroid_rows, schema)


def _cluster(rows: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add a ``prediction`` column using the lowest-cost of several k-means runs on the distinct points."""
    points_df = materialize(
        rows.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    num_points = points_df.count()
    num_clusters = min(num_points, segments)
    if num_clusters < 2:
        return rows.withColumn("prediction", F.lit(0))
    vector = array_to_vector(F.array(*SHARE_COLUMNS))
    points_df = repartition_for_training(points_df, num_points, SHARE_COLUMNS).select(
        vector.alias("features"), "weight"
    )

    def fit(restart: int) -> KMeansModel:
        # One initialization step per cluster finds enough centroids even when a few outliers dominate.
        estimator = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            weightCol="weight",
            seed=seed + restart,
            maxIter=200,
            tol=1e-5,
        )
        return estimator.fit(points_df)

    models = parallel_map(rows.sparkSession, fit, range(_NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        rows.withColumn("features", vector)
    )


def _compute_centroids(clustered_df: DataFrame) -> list[Row]:
    """Collect the size and centroid of each cluster, sorted by descending size."""
    centroids_df = clustered_df.groupBy("prediction").agg(
        F.count("*").alias("size"),
        F.min("target_id").alias("first_id"),
        F.array(*map(F.avg, SHARE_COLUMNS)).alias("point"),
    )
    return sorted(
        centroids_df.collect(), key=lambda cluster: (-cluster.size, cluster.first_id)
    )


def _segment_index(centroids: list[Row]) -> Column:
    cluster_ids = F.lit([centroid.prediction for centroid in centroids]).cast(
        "array<int>"
    )
    return (F.array_position(cluster_ids, F.col("prediction")) - 1).cast("int")


def _distance_to_centroid(centroids: list[Row]) -> Column:
    centroid = F.get(
        F.lit([centroid.point for centroid in centroids]).cast("array<array<double>>"),
        _segment_index(centroids),
    )
    return F.sqrt(
        sum(
            (F.col(share) - centroid[axis]) ** 2
            for axis, share in enumerate(SHARE_COLUMNS)
        )
    )
