"""Silhouette scores for cluster separation, using squared Euclidean distance.

A point's mean squared distance to the points of a cluster equals its squared distance to their mean
plus their variance. Two passes therefore give exact scores for any number of clusterings, without
computing pairwise distances.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    from_json,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
)

from tallymill.operators.clustering.by_columns import with_nearest_cluster

_CLUSTER_STATS_SCHEMA = (
    "array<array<struct<n: bigint, variance: double, mean: array<double>>>>"
)


def silhouettes(
    points: DataFrame, feature_cols: Sequence[str], models: Sequence[np.ndarray]
) -> DataFrame:
    """Score the clustering of finite points under each ``model``, a matrix of centroids.

    ``filled`` is the number of non-empty clusters, and ``cost`` is the within-cluster sum of squares.
    ``silhouette`` is the mean score over all points, where points in singleton clusters score 0. It
    is null if only one cluster is non-empty. Empty input returns no rows.
    """
    assigned = with_nearest_cluster(points, feature_cols, models).select(
        "_model", "_cluster", *feature_cols
    )
    moments = assigned.groupBy("_model", "_cluster").agg(
        count("*"), sum(map(var_pop, feature_cols)), array(*map(avg, feature_cols))
    )
    cluster_ids = range(max(map(len, models)))
    stats = [[None for _ in cluster_ids] for _ in models]
    for model, cluster, n, variance, mean in moments.collect():
        stats[model][cluster] = {"n": n, "variance": variance, "mean": mean}

    model_stats = from_json(lit(json.dumps(stats)), _CLUSTER_STATS_SCHEMA)[
        F.col("_model")
    ]
    other_distances = [
        f"if(_cluster = {c}, NULL, {_mean_squared_distance(feature_cols, str(c))})"
        for c in cluster_ids
    ]
    own_stats = "_known[_cluster]"
    distances = assigned.withColumn("_known", model_stats).selectExpr(
        "_model AS model",
        f"{own_stats}.variance AS variance",
        f"try_divide({_mean_squared_distance(feature_cols, '_cluster')} * {own_stats}.n, {own_stats}.n - 1) AS a",
        f"least({', '.join(other_distances)}, NULL) AS b",
    )
    a, b = F.col("a"), F.col("b")
    score = when(b.isNotNull(), coalesce(try_divide(b - a, greatest(a, b)), lit(0.0)))
    num_non_empty = lit(
        [sum(cluster is not None for cluster in model) for model in stats]
    )
    return distances.groupBy(
        "model", num_non_empty[F.col("model")].alias("filled")
    ).agg(F.sum("variance").alias("cost"), avg(score).alias("silhouette"))


def _mean_squared_distance(feature_cols: Sequence[str], cluster: str) -> str:
    diffs = [
        f"(`{col}` - _known[{cluster}].mean[{i}])" for i, col in enumerate(feature_cols)
    ]
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)} + _known[{cluster}].variance)"
