"""K-means clustering with restarts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    count,
    get,
    lit,
)

from tallyloom.frames import column, require_columns
from tallyloom.functions.arrays import to_double_array
from tallyloom.functions.numeric import all_finite
from tallyloom.operators.splits import SEED
from tallyloom.session import run_concurrently
from tallyloom.storage import checkpoint


def kmeans_clusters(
    df: DataFrame, features: Sequence[str], k: int, restarts: int = 4, seed: int = SEED
) -> DataFrame:
    """Return the rows with finite features, adding ``cluster``, ``centre`` and ``cluster_size`` columns.

    Uses the independent run with the lowest training cost, and numbers clusters by their centres in
    ascending order. The result is empty if there are fewer than ``k`` distinct points.
    """
    require_columns(df, features)
    points = df.where(all_finite(features))
    centres = _fit_best_centres(
        points.select(to_double_array(features).alias("features")), k, restarts, seed
    )
    if not centres:
        points, centres = points.limit(0), [[0.0] * len(features)]

    distances = array(
        *(
            sum((column(name) - coord) ** 2 for name, coord in zip(features, centre))
            for centre in centres
        )
    )
    nearest = array_position(distances, array_min(distances)) - 1
    assigned = points.withColumn("cluster", nearest.cast("int"))
    cluster_sizes = assigned.groupBy("cluster").agg(count("*").alias("cluster_size"))
    with_sizes = assigned.join(broadcast(cluster_sizes), "cluster")
    return with_sizes.withColumn("centre", get(lit(centres), "cluster"))


def _fit_best_centres(
    points: DataFrame, k: int, restarts: int, seed: int
) -> list[list[float]]:
    points = checkpoint(points)
    if points.distinct().limit(k).count() < k:
        return []
    points = points.select(array_to_vector(points.features).alias("features"))
    estimators = (
        KMeans(k=k, seed=seed + restart, maxIter=300, tol=1e-3)
        for restart in range(restarts)
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
