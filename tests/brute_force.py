"""Brute-force NumPy reference implementations used to verify the vector operators."""

from collections import Counter

import numpy as np

from tallymill.queries.digits_sql import LOADED_BITMAPS
from tests.helpers import run_sql


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    rows = [np.square(others - point).sum(axis=1) for point in points]
    return np.array(rows).reshape(len(points), len(others))


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return len(centres) - 1 - squared_distances(points, centres[::-1]).argmin(axis=1)


def run_lloyd_kmeans(points: np.ndarray, centres: np.ndarray, iterations: int = 1):
    """Run Lloyd's algorithm and return the final centres and the last iteration's assignments."""
    for _ in range(iterations):
        assignments = nearest_centre(points, centres)
        members = [points[assignments == cluster] for cluster in range(len(centres))]
        centres = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(members, centres)]
        )
    return centres, assignments


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster mean."""
    members = (points[labels == label] for label in np.unique(labels))
    return sum(float(np.square(m - m.mean(axis=0)).sum()) for m in members)


def silhouette(sq_distances: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the mean silhouette score from pairwise squared distances, or None for one cluster."""
    membership = labels[:, None] == np.unique(labels)
    if membership.shape[1] == 1:
        return None
    distance_sums = sq_distances @ membership
    sizes = membership.sum(axis=0)
    other_member_counts = membership @ sizes - 1
    a = distance_sums[membership] / np.maximum(other_member_counts, 1)
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return float(np.mean((other_member_counts > 0) * (b - a) / np.maximum(a, b)))


def nearest_others(ids: list, points: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query_id, row in zip(ids, squared_distances(points, points)):
        ranked = sorted(
            (sq_distance, other_id)
            for sq_distance, other_id in zip(row, ids)
            if other_id != query_id
        )
        neighbours += [
            (query_id, i + 1, other_id, float(d) ** 0.5)
            for i, (d, other_id) in enumerate(ranked[:k])
        ]
    return neighbours


def majority_vote(labels_by_rank) -> int:
    return Counter(labels_by_rank).most_common(1)[0][0]


def query_matrix(sql: str, data_dir: str) -> np.ndarray:
    return np.column_stack(
        [c.to_numpy() for c in run_sql(sql, data_dir).columns]
    ).astype(float)


def read_finite_points(data_dir: str) -> np.ndarray:
    return query_matrix(
        "SELECT x, y FROM points WHERE isfinite(x) AND isfinite(y)", data_dir
    )


def bitmaps(data_dir: str, condition: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the names, labels and features of bitmaps matching ``condition``, sorted by name."""
    table = run_sql(
        f"FROM ({LOADED_BITMAPS}) WHERE {condition} ORDER BY file_name", data_dir
    )
    names, labels, features = (
        table[c].to_pylist() for c in ("file_name", "label", "features")
    )
    return names, np.array(labels), np.array(features).reshape(len(names), 1024)
