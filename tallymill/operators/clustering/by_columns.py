"""Nearest-centroid assignment for a few numeric feature columns, entirely in generated JVM code."""

import json
import math
from collections.abc import Sequence
from itertools import chain, zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, sqrt, when

from tallymill.functions.numbers import all_finite


def assign(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centroid."""
    is_valid = all_finite(feature_cols)
    overflowed = F.col("_squared") == math.inf
    fallback = _nearest_cluster_on_overflow(feature_cols, centroids)
    nearest = {"cluster": F.col("_cluster"), "distance": sqrt("_squared")}
    outputs = {
        name: when(overflowed, fallback[name]).otherwise(expr)
        for name, expr in nearest.items()
    }
    return with_nearest_cluster(points, feature_cols, [centroids]).select(
        *points.columns,
        *(when(is_valid, expr).alias(name) for name, expr in outputs.items()),
    )


def compute_cluster_stats(
    points: DataFrame, feature_cols: Sequence[str], models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a matrix per model, with each cluster's size, cost and coordinate sums as a row."""
    coordinate_sums = ", ".join(f"sum(double(`{col}`))" for col in feature_cols)
    summary = (
        with_nearest_cluster(points, feature_cols, models)
        .groupBy("_model", "_cluster")
        .agg(F.expr(f"array(count(*), sum(_squared), {coordinate_sums})"))
    )
    stats = [np.zeros((len(centroids), 2 + len(feature_cols))) for centroids in models]
    for model, cluster, sums in summary.collect():
        if cluster is not None:
            stats[model][cluster] = sums
    return stats


def with_nearest_cluster(
    points: DataFrame, feature_cols: Sequence[str], models: Sequence[np.ndarray]
) -> DataFrame:
    """Return a row per point and ``_model`` with the nearest ``_cluster`` and ``_squared`` distance.

    Expressions are built as SQL strings, because rebuilding them with the Column API on every
    iteration takes longer than a pass over a million points.
    """
    clusters = range(max(map(len, models)))
    centroid_cols = [
        [f"_centre{cluster}_{i}" for i in range(len(feature_cols))]
        for cluster in clusters
    ]
    distance_exprs = [
        f"{_squared_distance(feature_cols, centroid_cols[cluster])} AS _to{cluster}"
        for cluster in clusters
    ]
    distance_cols = ", ".join(f"_to{cluster}" for cluster in clusters)
    when_clauses_desc = " ".join(
        f"WHEN _to{cluster} THEN {cluster}" for cluster in reversed(clusters)
    )
    return (
        points.select("*", _explode_models(models, list(chain(*centroid_cols))))
        .selectExpr("*", *distance_exprs)
        .selectExpr("*", f"least({distance_cols}, double('inf')) AS _squared")
        .selectExpr("*", f"CASE _squared {when_clauses_desc} END AS _cluster")
    )


def _nearest_cluster_on_overflow(
    feature_cols: Sequence[str], centroids: np.ndarray
) -> Column:
    """Find the centroid c minimizing |c|^2 - 2 dot(p, c) when p's squared distances overflow."""
    scale = (
        f"greatest({', '.join(f'abs(double(`{col}`))' for col in feature_cols)}, 1D)"
    )
    terms = [
        f"c[{i}] * (c[{i}] / {scale} - 2 * (`{col}` / {scale}))"
        for i, col in enumerate(feature_cols)
    ]
    distance = "0D"
    for i, col in enumerate(feature_cols):
        distance = f"hypot({distance}, `{col}` - c[{i}])"
    centroids_sql = (
        f"from_json('{json.dumps(centroids.tolist())}', 'array<array<double>>')"
    )
    # The |c|^2 term can be lost to rounding in the sum, so it is also used as a tie-breaker.
    sq_norm = " + ".join(f"c[{i}] * c[{i}]" for i in range(len(feature_cols)))
    sort_key = f"struct({' + '.join(terms)}, {sq_norm}, -n, n AS cluster, {distance} AS distance)"
    return F.expr(f"array_min(transform({centroids_sql}, (c, n) -> {sort_key}))")


def _explode_models(models: Sequence[np.ndarray], centroid_cols: list[str]) -> Column:
    """Generate one row of centroid coordinates per model.

    Centroids are passed as data rather than constants so that iterations reuse the compiled code.
    Smaller models are padded with NaN, which is never selected as nearest.
    """
    rows = [
        dict(
            zip_longest(centroid_cols, centroids.ravel().tolist(), fillvalue=math.nan),
            _model=model,
        )
        for model, centroids in enumerate(models)
    ]
    fields = ", ".join(f"{name} double" for name in centroid_cols)
    return inline(
        from_json(lit(json.dumps(rows)), f"array<struct<_model int, {fields}>>")
    )


def _squared_distance(feature_cols: Sequence[str], centroid_cols: Sequence[str]) -> str:
    diffs = [
        f"(`{col}` - {coord})"
        for col, coord in zip(feature_cols, centroid_cols, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
