"""Nearest-neighbour joins by Euclidean distance."""

from tallymill.operators.neighbours.joins import (
    approximate_nearest_others,
    knn_join,
    nearest_others,
    nearest_others_in_plane,
)

__all__ = [
    "approximate_nearest_others",
    "knn_join",
    "nearest_others",
    "nearest_others_in_plane",
]
