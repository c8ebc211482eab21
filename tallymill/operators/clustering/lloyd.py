"""Lloyd's algorithm from given centroids. Points are read once and cached for all iterations."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from tallymill.arguments import as_names, require_positive
from tallymill.functions.vectors import Features
from tallymill.operators.clustering.centres import (
    Step,
    to_centroid_matrix,
    update_models,
)
from tallymill.plans.scratch import cached


@dataclass(frozen=True)
class Fit:
    """The final step, iteration count and convergence status of a k-means run."""

    last: Step
    iterations: int
    converged: bool


def equal_start(k: int, dimensions: int) -> np.ndarray:
    """Return k identical centroids with every coordinate set to 1/k.

    Because they tie, at most one more cluster becomes non-empty in each iteration.
    """
    require_positive(k=k)
    return np.full((k, dimensions), 1 / k)


def to_float32(centroids: np.ndarray) -> np.ndarray:
    """Round centroids to single precision, returning them as float64."""
    return centroids.astype(np.float32).astype(np.float64)


def kmeans(
    points: DataFrame,
    features: Features,
    initial_centroids: ArrayLike,
    iterations: int,
    tolerance: float | None = None,
    float32_centres: bool = False,
) -> Fit:
    """Run k-means on finite points, stopping early once no centroid moves more than ``tolerance``.

    With ``float32_centres``, centroids are rounded to single precision before each iteration.
    """
    return kmeans_sweep(
        points, features, [initial_centroids], iterations, tolerance, float32_centres
    )[0]


def kmeans_sweep(
    points: DataFrame,
    features: Features,
    initial_models: Sequence[ArrayLike],
    iterations: int,
    tolerance: float | None = None,
    float32_centres: bool = False,
) -> list[Fit]:
    """Fit several independent ``kmeans`` models, sharing each pass over the points."""
    require_positive(iterations=iterations)
    active = {
        run: to_centroid_matrix(model, features)
        for run, model in enumerate(initial_models)
    }
    fits: dict[int, Fit] = {}
    with cached(points.select(*as_names(features))) as points:
        for iteration in range(1, iterations + 1):
            if not active:
                break
            models = [to_float32(m) if float32_centres else m for m in active.values()]
            for run, step in zip(
                active, update_models(points, features, models), strict=True
            ):
                converged = tolerance is not None and bool(
                    step.moved.max() <= tolerance
                )
                fits[run] = Fit(step, iteration, converged)
            active = {
                run: fit.last.centres for run, fit in fits.items() if not fit.converged
            }
    return list(fits.values())
