"""Exact kNN search between two blocks of digit strings, with lower-bound pruning.

Images encoded as digit strings overlap too much to prune whole cells. Instead, individual pairs are
pruned using two lower bounds on the squared distance:

* A row's balance is its nonzero count at positions where one block is denser, minus its count where
  the other is. Two rows differ in at least as many positions as the difference in their balances,
  so a query only needs to scan a range of the block.
* The distance between two rows is at least that between their sketches. A sketch holds a row's
  projection onto a few axes and the norm of its residual.

Distances are computed for the remaining pairs. For binary rows, the squared distance is the Hamming
distance. For rows with digits above 1, the Hamming distance of their nonzero bitmaps gives another
lower bound, so few pairs need a digit-by-digit comparison.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.operators.blocks import (
    DistanceEstimator,
    as_matrix,
    as_vectors,
    first_k_per_group_mask,
    row_chunks,
)

_SKETCH_DIMENSIONS = 61
_AXIS_REFINEMENTS = 4

# A position counts towards the balance if the blocks' nonzero rates there differ by more than this.
_SELECTIVITY_THRESHOLD = 0.12

# Query and target tile sizes, and the pair batch size, chosen to fit in the CPU cache.
_TILE_QUERIES = 256
_TILE_TARGETS = 1024
_RUN_PAIRS = 2048

# A query's initial search radius comes from probing this many targets for each of its k neighbours.
_PROBES_PER_NEIGHBOUR = 8

# Approximate cost per pair of an element-wise distance, relative to using a matrix product.
_DIFFERENCE_COST = 16

_WORD_BITS = 64

SKETCH_COLUMNS = ["_sketch", "_ink"]


@dataclass(frozen=True)
class Sketcher:
    """Projection onto orthonormal axes. Any axes give valid bounds; a good fit tightens them."""

    origin: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Self:
        """Fit the principal axes of a sample, normalizing rows so that outliers do not dominate."""
        origin = sample.mean(axis=0)
        directions = sample - origin
        directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1)
        axes = directions[:_SKETCH_DIMENSIONS].T
        for _ in range(_AXIS_REFINEMENTS):
            axes = np.linalg.qr(directions.T @ (directions @ axes)).Q
        return cls(origin, axes)

    def encode(self, rows: pa.Table, features: str) -> pa.Table:
        """Add sketches and nonzero bitmaps, and null the redundant ``features`` of binary rows."""
        digits = as_matrix(rows[features])
        sketches = np.empty((len(digits), self.axes.shape[1] + 1), np.float32)
        for chunk in row_chunks(*digits.shape):
            centred = digits[chunk] - self.origin
            projected = centred @ self.axes
            sq_residuals = np.vecdot(centred, centred) - np.vecdot(projected, projected)
            sketches[chunk] = np.column_stack(
                [projected, np.sqrt(np.maximum(sq_residuals, 0))]
            )
        is_nonzero = np.pad(digits > 0, [(0, 0), (0, -digits.shape[1] % _WORD_BITS)])
        bitmaps = np.packbits(is_nonzero, axis=1).view(np.uint64)
        non_binary = pc.if_else(
            digits.view(np.uint8).max(axis=1) > 1, rows[features], None
        )
        passthrough = rows.drop_columns(features)
        return pa.table(
            [
                *passthrough.columns,
                non_binary,
                as_vectors(sketches),
                as_vectors(bitmaps),
            ],
            [*passthrough.column_names, features, *SKETCH_COLUMNS],
        )


class DigitBlock:
    """Encoded rows as matrices. ``ink`` holds bitmaps; ``is_shaded`` flags non-binary rows."""

    def __init__(self, encoded: pa.Table, features: str, width: int):
        self.sketches, self.ink = (
            encoded[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(encoded), -1)
            for name in SKETCH_COLUMNS
        )
        self.width = width
        self.is_shaded = encoded[features].is_valid().to_numpy()
        non_binary = encoded[features].drop_null()
        self._shades = (
            as_matrix(non_binary) if len(non_binary) else np.empty((0, width), np.int8)
        )
        self._shade_of = np.cumsum(self.is_shaded) - 1
        # Euclidean distance between each row and its binarized form.
        self.shading = np.zeros(len(encoded))
        excess = self._shades - (self._shades > 0)
        self.shading[self.is_shaded] = np.sqrt(
            np.einsum("ij,ij->i", excess, excess, dtype=float)
        )

    def __len__(self) -> int:
        return len(self.ink)

    def digits(self, row_indices: np.ndarray) -> np.ndarray:
        """Decode the given rows into full digit vectors."""
        digits = self._unpacked(self.ink[row_indices])[:, : self.width].view(np.int8)
        is_non_binary = self.is_shaded[row_indices]
        digits[is_non_binary] = self._shades[self._shade_of[row_indices[is_non_binary]]]
        return digits

    @cached_property
    def ink_shares(self) -> np.ndarray:
        """The fraction of rows that are nonzero at each position, estimated from a sample."""
        sample = self._unpacked(self.ink[:: 1 + len(self) // _TILE_TARGETS])
        return sample.sum(axis=0, dtype=np.min_scalar_type(len(sample))) / len(sample)

    def ink_balance(self, density_diff: np.ndarray) -> np.ndarray:
        """Count each row's nonzeros, signed by ``density_diff``, skipping unselective positions."""
        positive_mask, negative_mask = (
            np.packbits(diff > _SELECTIVITY_THRESHOLD).view(np.uint64)
            for diff in (density_diff, -density_diff)
        )
        return _count_bits(self.ink & positive_mask) - _count_bits(
            self.ink & negative_mask
        )

    @staticmethod
    def _unpacked(bitmaps: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitmaps.view(np.uint8), axis=1)


def knn_within_radius(
    queries: DigitBlock, targets: DigitBlock, reach: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, target indices and squared distances for each query's k nearest.

    The search is limited to ``reach``, each query's squared search radius, which may be infinite.
    Pairs are sorted by query and then distance, with ties broken by the lower target index.
    """
    reach = _bound_search_radii(queries, targets, reach, k)
    density_diff = targets.ink_shares - queries.ink_shares
    balances = targets.ink_balance(density_diff)
    target_order = np.argsort(balances)
    scan_ends = np.searchsorted(
        balances[target_order], queries.ink_balance(density_diff) + reach, "right"
    )
    query_order = np.argsort(scan_ends)[np.count_nonzero(scan_ends == 0) :]
    estimator = DistanceEstimator(targets.sketches[target_order], np.float32)
    # Sketches are stored as float32, so add a tolerance that bounds the squared-distance error.
    limits = (reach + 8 * 9 * 9 * targets.width * np.finfo(np.float32).eps).astype(
        np.float32
    )

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_start in range(0, len(query_order), _TILE_QUERIES):
        rows = query_order[query_start : query_start + _TILE_QUERIES]
        sketches = queries.sketches[rows]
        limit = limits[rows, None]
        scan_end = scan_ends[rows[-1]]
        candidates = []
        for target_start in range(0, scan_end, _TILE_TARGETS):
            tile = slice(target_start, min(target_start + _TILE_TARGETS, scan_end))
            bounds, error = estimator.estimate(sketches, tile)
            query, target = np.divmod(
                np.flatnonzero(bounds <= limit + 2 * error), bounds.shape[1]
            )
            query = rows[query]
            target = target_order[tile][target]
            sq_dists = squared_distances(queries, query, targets, target, reach)
            in_radius = np.flatnonzero(sq_dists <= reach[query])
            candidates.append(
                (query[in_radius], target[in_radius], sq_dists[in_radius])
            )
            if len(in_radius) > k * len(rows):
                candidates = [_top_k_pairs(candidates, k)]
        results.append(_top_k_pairs(candidates, k))
    return _top_k_pairs(results, k)


def squared_distances(
    queries: DigitBlock,
    query: np.ndarray,
    targets: DigitBlock,
    target: np.ndarray,
    reach: np.ndarray,
) -> np.ndarray:
    """Compute exact squared distances for the pairs of row indices in ``query`` and ``target``.

    Pairs outside the query's squared search radius, ``reach``, may be reported as infinity.
    """
    sq_dists = np.empty(len(query))
    for start in range(0, len(query), _RUN_PAIRS):
        batch = slice(start, start + _RUN_PAIRS)
        diff_bits = queries.ink.take(query[batch], axis=0)
        diff_bits ^= targets.ink.take(target[batch], axis=0)
        sq_dists[batch] = _count_bits(diff_bits)
    non_binary = np.flatnonzero(queries.is_shaded[query] | targets.is_shaded[target])
    norm_diffs = (
        queries.shading[query[non_binary]] - targets.shading[target[non_binary]]
    )
    # Digits above 1 add at least norm_diffs**2. Squared distances are integers; 0.5 covers rounding.
    candidates = non_binary[
        sq_dists[non_binary] + norm_diffs**2 < reach[query[non_binary]] + 0.5
    ]
    sq_dists[non_binary] = np.inf
    is_non_binary_query = queries.is_shaded[query[candidates]]
    for pairs in (candidates[is_non_binary_query], candidates[~is_non_binary_query]):
        if len(pairs):
            sq_dists[pairs] = _by_digits(queries, query[pairs], targets, target[pairs])
    return sq_dists


def _by_digits(
    queries: DigitBlock, query: np.ndarray, targets: DigitBlock, target: np.ndarray
) -> np.ndarray:
    """Squared distances from whole rows: by a matrix product if the pairs fill enough of one."""
    (left, row), (right, column) = map(np.unique_inverse, (query, target))
    if len(left) * len(right) <= _DIFFERENCE_COST * (
        len(query) - len(left) - len(right)
    ):
        sq_dists, _ = DistanceEstimator(targets.digits(right)).estimate(
            queries.digits(left)
        )
        return sq_dists[row, column]
    sq_dists = np.empty(len(query))
    for chunk in row_chunks(len(query), targets.width):
        diffs = (queries.digits(query[chunk]) - targets.digits(target[chunk])).astype(
            np.int32
        )
        sq_dists[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return sq_dists


def _bound_search_radii(
    queries: DigitBlock, targets: DigitBlock, reach: np.ndarray, k: int
) -> np.ndarray:
    """Replace infinite radii with the k-th distance among each target bucket's best sketch match."""
    unbounded = np.flatnonzero(np.isinf(reach))
    num_buckets = min(len(targets), _PROBES_PER_NEIGHBOUR * k)
    if num_buckets < k or not len(unbounded):
        return reach
    reach = reach.copy()
    bucket_size = len(targets) // num_buckets
    # Assign rows to buckets round-robin, since adjacent rows tend to be similar.
    buckets = np.arange(num_buckets * bucket_size).reshape(bucket_size, num_buckets).T
    estimator = DistanceEstimator(targets.sketches[buckets.ravel()], np.float32)
    for chunk in row_chunks(len(unbounded), max(len(targets), targets.width)):
        rows = unbounded[chunk]
        bounds, _ = estimator.estimate(queries.sketches[rows])
        probes = buckets[
            np.arange(num_buckets),
            bounds.reshape(len(rows), num_buckets, bucket_size).argmin(axis=2),
        ]
        sq_dists = squared_distances(
            queries, rows.repeat(num_buckets), targets, probes.ravel(), reach
        )
        reach[rows] = np.partition(sq_dists.reshape(len(rows), num_buckets), k - 1)[
            :, k - 1
        ]
    return reach


def _top_k_pairs(
    batches: list[tuple], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query, target, sq_dists = map(np.concatenate, zip(*batches, strict=True))
    order = np.lexsort((target, sq_dists, query))
    top_k = order[first_k_per_group_mask(query[order], k)]
    return query[top_k], target[top_k], sq_dists[top_k]


def _count_bits(words: np.ndarray) -> np.ndarray:
    """Count the set bits per row. A matrix product is much faster than ``sum`` on short rows."""
    return np.bitwise_count(words).astype(np.float32) @ np.ones(
        words.shape[1], np.float32
    )
