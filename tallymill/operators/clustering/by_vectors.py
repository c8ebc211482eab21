"""Nearest centres for long vectors or many centres, by matrix products over Arrow batches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallymill.operators.blocks import as_matrix, group_sums, find_nearest_rows


def assign_to_centroids(
    points: DataFrame, vector: Column, centroids: np.ndarray
) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centroid."""

    @arrow_udf("cluster int, distance double")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        clusters = np.zeros(len(vectors), np.int32)
        distances = np.zeros(len(vectors))
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        if is_valid.any():
            clusters[is_valid], distances[is_valid] = _nearest(
                as_matrix(vectors.drop_null()), centroids
            )
        return pa.StructArray.from_arrays(
            [clusters, distances], ["cluster", "distance"], mask=vectors.is_null()
        )

    assigned = points.withColumn("_nearest", find_nearest_centroid(vector))
    return assigned.select(*points.columns, "_nearest.*")


def sum_clusters(
    points: DataFrame, vector: Column, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a matrix per model, with each cluster's size, cost and coordinate sums as a row.

    Partial sums are merged element-wise on the executors, so the driver collects only the totals.
    """
    end_offsets = np.cumsum([len(centroids) for centroids in models])
    shape = (end_offsets[-1], 2 + models[0].shape[1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape)
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            partial += np.vstack(
                [_compute_block_stats(matrix, centroids) for centroids in models]
            )
        indices = np.flatnonzero(partial)
        yield pa.record_batch({"entry": indices, "value": partial.flat[indices]})

    vectors = points.select(vector.alias("vector"))
    partials = vectors.mapInArrow(sum_partition, "entry long, value double")
    indices, values = partials.groupBy("entry").sum("value").toArrow().columns
    stats = np.zeros(shape)
    stats.flat[indices.to_numpy()] = values.to_numpy()
    return np.split(stats, end_offsets[:-1])


def _compute_block_stats(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    clusters, distances = _nearest(matrix, centroids)
    sizes = np.bincount(clusters, minlength=len(centroids))
    costs = np.bincount(clusters, weights=distances**2, minlength=len(centroids))
    return np.column_stack([sizes, costs, group_sums(matrix, clusters, len(centroids))])


def _nearest(
    matrix: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nearest cluster ids and distances. Searches in reverse so the highest id wins ties."""
    centroids = centroids[::-1]
    with np.errstate(over="ignore", invalid="ignore"):
        indices, distances = (
            result[:, 0] for result in find_nearest_rows(matrix, centroids, 1)
        )
    if (overflowed := np.isinf(distances)).any():
        # The squared distances overflowed, so compare centroids c by |c|^2 - 2 dot(p, c) instead.
        outliers = matrix[overflowed]
        scale = np.abs(outliers).max(axis=1, keepdims=True, initial=1)
        norms = np.square(centroids).sum(axis=1) / scale
        indices[overflowed] = np.lexsort(
            (norms, norms - 2 * (outliers / scale) @ centroids.T)
        )[:, 0]
        distances[overflowed] = np.hypot.reduce(
            outliers - centroids[indices[overflowed]], axis=1, initial=0
        )
    return len(centroids) - 1 - indices, distances
