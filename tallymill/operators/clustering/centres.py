"""The cluster assignment and centroid update steps of k-means.

Each is a single pass that shuffles no points: a task emits at most k partial sums. A few feature
columns are handled in generated JVM code, and anything larger by matrix products on Arrow batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.vectors import Features, as_vector
from tallymill.operators.clustering import by_columns, by_vectors

# With more centroid coordinates than this, rows are too wide for Spark's code generation.
_MAX_JVM_COORDINATES = 48


@dataclass(frozen=True)
class Step:
    """The result of one iteration, with one entry per cluster in each array."""

    centres: np.ndarray
    sizes: np.ndarray
    moved: np.ndarray
    # Sum of squared distances from each cluster's points to its centroid before the update.
    costs: np.ndarray

    @property
    def gain(self) -> float:
        """The reduction in total cost from updating the centroids."""
        return float(self.sizes @ self.moved**2)

    @property
    def cost(self) -> float:
        """The within-cluster sum of squares after updating the centroids."""
        return max(0.0, float(self.costs.sum()) - self.gain)


def assign_clusters(
    points: DataFrame, features: Features, centroids: ArrayLike
) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centroid.

    Both are null if the vector is null or any feature column is not finite.
    """
    centroids = to_centroid_matrix(centroids, features)
    if _should_use_jvm(features, [centroids]):
        return by_columns.assign(points, features, centroids)
    return by_vectors.assign_to_centroids(points, as_vector(features), centroids)


def update_centres(points: DataFrame, features: Features, centroids: ArrayLike) -> Step:
    """Run one iteration over finite points: assign them to clusters, then recompute centroids."""
    return update_models(points, features, [to_centroid_matrix(centroids, features)])[0]


def update_models(
    points: DataFrame, features: Features, models: Sequence[np.ndarray]
) -> list[Step]:
    """Run ``update_centres`` for several independent sets of centroids in a single pass."""
    if _should_use_jvm(features, models):
        stats = by_columns.compute_cluster_stats(points, features, models)
    else:
        stats = by_vectors.sum_clusters(points, as_vector(features), models)
    return [
        _recompute_centroids(centroids, sums)
        for centroids, sums in zip(models, stats, strict=True)
    ]


def to_centroid_matrix(centroids: ArrayLike, features: Features) -> np.ndarray:
    """Convert centroids to a float64 matrix with one row per cluster, and validate its shape."""
    centroids = np.asarray(centroids, dtype=np.float64)
    if centroids.ndim != 2 or not centroids.size:
        raise ValueError("centres must be a non-empty matrix with one row per cluster")
    if not isinstance(features, str) and centroids.shape[1] != len(features):
        raise ValueError(
            f"centres have {centroids.shape[1]} dimensions, points have {len(features)}"
        )
    return centroids


def centres_table(
    spark: SparkSession,
    centroids: np.ndarray,
    feature_cols: Sequence[str],
    **metrics: np.ndarray,
) -> DataFrame:
    """Build a DataFrame of centroids with ``cluster`` and one column per feature and metric."""
    clusters = np.arange(len(centroids), dtype=np.int32)
    coordinates = dict(
        zip(feature_cols, centroids.reshape(-1, len(feature_cols)).T, strict=True)
    )
    return spark.createDataFrame(
        pa.table({"cluster": clusters, **coordinates, **metrics})
    )


def _should_use_jvm(features: Features, models: Sequence[np.ndarray]) -> bool:
    max_coordinates = max(centroids.size for centroids in models)
    return not isinstance(features, str) and max_coordinates <= _MAX_JVM_COORDINATES


def _recompute_centroids(centroids: np.ndarray, stats: np.ndarray) -> Step:
    """Update centroids from ``stats``, whose rows hold a cluster's size, cost and coordinate sums."""
    sizes, costs, sums = np.split(stats, [1, 2], axis=1)
    means = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)
    shifts = np.linalg.norm(means - centroids, axis=1)
    return Step(means, sizes.ravel().astype(np.int64), shifts, costs.ravel())
