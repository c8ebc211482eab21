"""k-means with automatic centroid initialization.

Initial centroids are fitted to a coreset, a small weighted sample that approximates the full dataset
(Bachem, Lucic and Krause, "Practical Coreset Constructions for Machine Learning", 2017). Its size
depends only on k. The centroids are then refined by iterating over all points.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, get, least, lit, rand

from tallymill.arguments import as_names, require_positive
from tallymill.functions.vectors import Features, as_vector, vector_literal
from tallymill.operators.blocks import DistanceEstimator, as_matrix, group_sums
from tallymill.operators.clustering.centres import assign_clusters, update_centres
from tallymill.plans.scratch import cached

_SAMPLE_PER_CLUSTER = 50
_SAMPLE_RESTARTS = 3
_SAMPLE_ITERATIONS = 6


def draw_rows(
    df: DataFrame, sample_size: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Randomly sample ``sample_size`` rows. Pre-filtering keeps the final merge small."""
    oversample_fraction = (2 * sample_size + 50) / max(total_rows, 1)
    sampled = df.withColumn("_draw", rand(seed)).filter(
        col("_draw") < oversample_fraction
    )
    return sampled.orderBy("_draw").limit(sample_size).drop("_draw")


def collect_vectors(points: DataFrame, features: Features) -> np.ndarray:
    """Collect the features of a small DataFrame to the driver as a float64 matrix."""
    vectors = points.select(as_vector(features)).toArrow()[0]
    return as_matrix(vectors).astype(np.float64) if len(vectors) else np.empty((0, 0))


def seed_centres(
    points: DataFrame, features: Features, k: int, seed: int = 0
) -> np.ndarray:
    """Choose up to k initial centroids. Scans the points four times, so cache them first."""
    require_positive(k=k)
    random_centroids = collect_vectors(
        draw_rows(points, k, points.count(), seed), features
    )
    if not len(random_centroids):
        return random_centroids
    rng = np.random.default_rng(seed)
    sample, weights = _sample_coreset(
        points, features, random_centroids, _SAMPLE_PER_CLUSTER * k, rng
    )
    fits = [_fit_sample(sample, weights, k, rng) for _ in range(_SAMPLE_RESTARTS)]
    _, centroids = min(fits, key=lambda fit: fit[0])
    return centroids


def learn_centres(
    points: DataFrame,
    features: Features,
    k: int,
    min_gain: float = 0.005,
    max_iterations: int = 100,
    seed: int = 0,
) -> np.ndarray:
    """Fit k centroids with no empty clusters, or one per distinct point if there are fewer than k.

    Stops once another iteration would reduce the cost by at most the fraction ``min_gain``. The
    centroid of an empty cluster is replaced by the point farthest from its nearest centroid. Raises
    ``RuntimeError`` if the fit has not converged after ``max_iterations``.
    """
    with cached(points.select(*as_names(features))) as points:
        centroids = seed_centres(points, features, k, seed)
        if len(centroids) < k:
            distinct = collect_vectors(points.distinct().limit(k + 1), features)
            if len(distinct) <= k:
                return distinct
        for _ in range(max_iterations):
            while len(centroids) < k:
                centroids = np.vstack(
                    [centroids, _find_farthest_point(points, features, centroids)]
                )
            step = update_centres(points, features, centroids)
            if step.sizes.all() and step.gain <= min_gain * step.costs.sum():
                return centroids
            centroids = step.centres[step.sizes > 0]
    raise RuntimeError(
        f"the centres have not settled after {max_iterations} iterations"
    )


def _find_farthest_point(
    points: DataFrame, features: Features, centroids: np.ndarray
) -> np.ndarray:
    assigned = assign_clusters(points, features, centroids)
    return collect_vectors(assigned.orderBy(desc("distance")).limit(1), features)


def _sample_coreset(
    points: DataFrame,
    features: Features,
    centroids: np.ndarray,
    size: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return about ``size`` points and their weights, using importance sampling.

    Points far from ``centroids`` or in small clusters are sampled more often and get lower weights.
    """
    step = update_centres(points, features, centroids)
    distance_term = col("distance") ** 2 / (float(step.costs.sum()) or 1.0)
    cluster_term = 1 / get(
        vector_literal(np.count_nonzero(step.sizes) * step.sizes), "cluster"
    )
    probability = least(lit(1.0), size * (distance_term + cluster_term) / 2)
    sampled = (
        assign_clusters(points, features, centroids)
        .withColumn("_draw", rand(int(rng.integers(2**31))) / probability)
        .filter(col("_draw") < 1)
        .orderBy("_draw")
        .limit(2 * size)
    )
    vectors, weights = (
        sampled.select(as_vector(features), 1 / probability).toArrow().columns
    )
    return as_matrix(vectors).astype(np.float64), weights.to_numpy()


def _fit_sample(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run a few weighted iterations after k-means++ initialization. Return the cost and centroids."""
    centroids = _init_kmeans_plus_plus(sample, weights, k, rng)
    weighted = sample * weights[:, None]
    for _ in range(_SAMPLE_ITERATIONS):
        sq_distances, _ = DistanceEstimator(centroids).estimate(sample)
        clusters = sq_distances.argmin(axis=1)
        weight_sums = np.bincount(clusters, weights, len(centroids))[:, None]
        np.divide(
            group_sums(weighted, clusters, len(centroids)),
            weight_sums,
            out=centroids,
            where=weight_sums > 0,
        )
    return float(weights @ sq_distances.min(axis=1)), centroids


def _init_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to k distinct points, weighted by squared distance to the nearest one selected."""
    estimator = DistanceEstimator(sample)
    indices = []
    sampling_weights = weights
    min_sq_distances = np.full(len(sample), np.inf)
    while len(indices) < k and sampling_weights.any():
        indices.append(
            rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())
        )
        sq_distances, error = estimator.estimate(sample[indices[-1:]])
        min_sq_distances = np.minimum(
            min_sq_distances, np.where(sq_distances > error, sq_distances, 0)[0]
        )
        sampling_weights = weights * min_sq_distances
    return sample[indices]
