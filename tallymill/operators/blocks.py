"""Arithmetic on the block of vectors that one task holds, where a matrix product beats SQL.

A vector column is an array of numbers or a string with one digit per dimension. Within a column
all vectors have the same length and only finite elements.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of elements in a temporary matrix.
_MAX_CHUNK_ELEMENTS = 1 << 21

# Recompute the candidates in double precision if they exceed the number needed by this factor.
_LONG_SHORTLIST_FACTOR = 4

# This many group minima per neighbour give a nearly exact bound on the k-th smallest score.
_GROUPS_PER_NEIGHBOUR = 64

# Up to this many digits, every sum in an estimate is an integer exactly representable in float32.
_MAX_EXACT_DIGITS = (1 << 24) // (4 * 9 * 9)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per vector: int8 for digit strings, float64 for arrays."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    is_string = pa.types.is_string(vectors.type) or pa.types.is_large_string(
        vectors.type
    )
    lengths = pc.unique(
        pc.binary_length(vectors) if is_string else pc.list_value_length(vectors)
    )
    if len(lengths) != 1 or lengths.null_count:
        raise ValueError(f"vectors must have one length, found {lengths.to_pylist()}")
    if is_string:
        values = np.frombuffer("".join(vectors.to_pylist()).encode(), np.int8) - ord(
            "0"
        )
    else:
        values = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64, copy=False)
        )
    return values.reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_chunks(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Split ``n_rows`` into slices small enough for a temporary matrix with ``n_cols`` columns."""
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // max(1, n_cols))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


class DistanceEstimator:
    """Squared distances to fixed targets by one matrix product: fast, but subject to rounding."""

    def __init__(self, targets: np.ndarray, precision: type = np.float64):
        self.precision = precision
        # Using a target as the origin keeps the terms, and therefore their rounding errors, small.
        self.origin = targets[0]
        self.targets = self._extended(targets)
        self.largest_norm = self.targets[:, -1].max()
        self.targets[:, :-2] *= -2
        self.targets[:, [-2, -1]] = self.targets[:, [-1, -2]]

    def estimate(
        self, queries: np.ndarray, target_slice: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances to the selected targets, and an error bound per query."""
        augmented = self._extended(queries)
        finfo = np.finfo(self.precision)
        scale = augmented[:, -1:] + self.largest_norm
        error_factor = 0 if self.is_exact_for(queries) else 4 * augmented.shape[1]
        return augmented @ self.targets[target_slice].T, error_factor * (
            finfo.eps * scale + finfo.tiny
        )

    def is_exact_for(self, queries: np.ndarray) -> bool:
        """Check whether queries and targets are digit vectors short enough to avoid rounding."""
        are_digits = queries.dtype == self.origin.dtype == np.int8
        return are_digits and len(self.origin) <= _MAX_EXACT_DIGITS

    def _extended(self, vectors: np.ndarray) -> np.ndarray:
        """Augment each v to (v, 1, |v|^2). Its dot product with (-2t, |t|^2, 1) is |v - t|^2."""
        augmented = np.empty((len(vectors), vectors.shape[1] + 2), self.precision)
        augmented[:, :-2] = vectors - self.origin
        augmented[:, -2] = 1
        augmented[:, -1] = _squared_norms(augmented[:, :-2])
        return augmented


def find_nearest_rows(
    queries: np.ndarray, targets: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's k nearest targets, nearest first.

    Ties are broken by lowest target index. With ``decimals``, distances are rounded for comparison.
    Estimates are only used to select candidates. Final distances come from the vector differences,
    so rounding error in the matrix product can neither break nor create a tie.
    """
    k = min(k, len(targets))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    estimator = DistanceEstimator(targets, np.float32)
    is_exact = estimator.is_exact_for(queries)
    for chunk in row_chunks(len(queries), max(targets.shape)):
        block = queries[chunk]
        query_idx, target_idx, sq_dists = _shortlist_candidates(
            estimator, block, k, decimals
        )
        if not is_exact:
            if (
                len(query_idx) > _LONG_SHORTLIST_FACTOR * k * len(block)
                and estimator.precision is np.float32
            ):
                estimator = DistanceEstimator(targets)
                query_idx, target_idx, _ = _shortlist_candidates(
                    estimator, block, k, decimals
                )
            sq_dists = _exact_squared_distances(block, query_idx, targets, target_idx)

        candidate_dists = np.sqrt(sq_dists, dtype=np.float64)
        scores = (
            candidate_dists if decimals is None else candidate_dists.round(decimals)
        )
        order = np.lexsort((target_idx, scores, query_idx))
        top_k = order[first_k_per_group_mask(query_idx, k)].reshape(-1, k)
        indices[chunk], distances[chunk] = target_idx[top_k], candidate_dists[top_k]
    return indices, distances


def group_sums(matrix: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sum the matrix rows by group, for groups 0 to ``count`` - 1."""
    sums = np.zeros((count, matrix.shape[1]))
    order = np.argsort(groups, kind="stable")
    unique_groups, starts = np.unique(groups[order], return_index=True)
    for group, rows in zip(unique_groups, np.split(order, starts[1:]), strict=True):
        sums[group] = matrix[rows].sum(axis=0, dtype=np.float64)
    return sums


def first_k_per_group_mask(groups: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first k entries of each group in a sorted array."""
    mask = np.ones(len(groups), bool)
    mask[k:] = groups[k:] != groups[:-k]
    return mask


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by a non-null key so that no key spans two output tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_key_start = pc.index(table[key], table[key][-1]).as_py()
        pending = table.slice(last_key_start).to_batches()
        if last_key_start:
            yield table.slice(0, last_key_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _shortlist_candidates(
    estimator: DistanceEstimator, queries: np.ndarray, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, target index and squared distance estimate of each k-NN candidate."""
    sq_dists, error_bound = estimator.estimate(queries)
    n_groups = min(sq_dists.shape[1], _GROUPS_PER_NEIGHBOUR * k)
    grouped = sq_dists[:, : sq_dists.shape[1] // n_groups * n_groups].reshape(
        len(queries), -1, n_groups
    )
    kth_bound = np.partition(grouped.min(axis=1), k - 1, axis=1)[:, k - 1 : k]
    threshold = kth_bound + 2 * error_bound
    if decimals is not None:
        threshold = (np.sqrt(threshold, dtype=np.float64) + 2 * 10.0**-decimals) ** 2
    # Negate the comparison so that a NaN caused by overflow does not exclude any candidates.
    pairs = np.flatnonzero(~(sq_dists > threshold))
    return *np.divmod(pairs, sq_dists.shape[1]), sq_dists.ravel()[pairs]


def _exact_squared_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    targets: np.ndarray,
    target_idx: np.ndarray,
) -> np.ndarray:
    """Compute the squared distances of the query-target pairs at the given row indices."""
    sq_dists = np.empty(len(query_idx))
    for chunk in row_chunks(len(query_idx), targets.shape[1]):
        diffs = queries[query_idx[chunk]] - targets[target_idx[chunk]]
        sq_dists[chunk] = _squared_norms(diffs.astype(np.float64, copy=False))
    return sq_dists


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
