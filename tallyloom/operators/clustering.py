"""K-means clustering that reseeds empty clusters and reports distances to exact centroids."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import vectors

_MAX_STEPS = 100
_TOLERANCE = 1e-12


def k_means(
    points: DataFrame,
    indices_col: str,
    values_col: str,
    k: int,
    *,
    seed: int,
    n_init: int = 4
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its Euclidean ``distance`` to the centroid.

    Points are sparse vectors, with ascending integer indices in ``indices_col`` and their values in
    ``values_col``. The input is scanned repeatedly, so materialise it first. Initial centroids come
    from the best of ``n_init`` MLlib runs. An empty cluster is reseeded with the point farthest
    from its centroid, so ``k`` distinct points always produce ``k`` clusters.
    """
    n_features = points.agg(F.max(F.array_max(indices_col)) + 1).first()[0]
    if n_features is None:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    vector = vectors.sparse_vector(n_features, F.col(indices_col), F.col(values_col))
    training = points.select(vector.alias("features"))
    models = [
        KMeans(k=k, seed=seed + run, maxIter=_MAX_STEPS, tol=0.0).fit(training)
        for run in range(n_init)
    ]
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()

    for _ in range(_MAX_STEPS):
        assignments = _assign_clusters(points, indices_col, values_col, centroids)
        cluster_stats = (
            assignments.groupBy("cluster")
            .agg(
                Summarizer.mean(vector).alias("mean"),
                F.max(F.struct("distance", indices_col, values_col)).alias("outlier"),
            )
            .collect()
        )
        means = [
            row.mean.toArray()
            for row in sorted(cluster_stats, key=lambda row: row.cluster)
        ]
        max_distance, *farthest_point = max(row.outlier for row in cluster_stats)
        if len(means) < k and max_distance > _TOLERANCE:
            means.append(SparseVector(n_features, *farthest_point).toArray())
        elif len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=_TOLERANCE
        ):
            break
        centroids = means
    return assignments


def _assign_clusters(
    points: DataFrame, indices_col: str, values_col: str, centroids: list[np.ndarray]
) -> DataFrame:
    candidates = (
        F.struct(
            vectors.sparse_distance(indices_col, values_col, centroid).alias(
                "distance"
            ),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in enumerate(centroids)
    )
    return points.withColumn("_nearest", F.array_min(F.array(*candidates))).select(
        *points.columns, "_nearest.cluster", "_nearest.distance"
    )
