"""Classifiers for labelled vectors, and their evaluation metrics.

Training rows have an integer ``label`` and a vector ``features``. Queries have ``features``, and a
``label`` only when they are used for evaluation. ``key`` names the unique id column of both.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
)

from tallymill.functions.numbers import truncated_percent
from tallymill.operators.aggregates import majority_vote
from tallymill.operators.clustering import assign_clusters, learn_centres
from tallymill.operators.neighbours import knn_join, nearest_others
from tallymill.operators.ranking import TIE_DECIMALS, top_k
from tallymill.operators.vector_means import mean_vectors
from tallymill.plans.scratch import cached, materialize

_ANY_CLUSTER = -1

# Clustering has converged once another iteration would reduce the cost by at most this fraction.
_MIN_CLUSTER_GAIN = 0.02

_log = logging.getLogger(__name__)


def knn_classify(train: DataFrame, queries: DataFrame, key: str, k: int) -> DataFrame:
    """Classify each query by k-NN, replacing its features with ``predicted`` and ``votes``.

    Votes are unweighted, and ties go to the label with the nearest neighbour. The result is empty
    if there are no training rows.
    """
    query_cols = _passthrough_columns(queries)
    return _tally_votes(
        _get_neighbour_votes(train, queries, key, k), query_cols
    ).select(*query_cols, "predicted", "votes")


def knn_error_sweep(
    train: DataFrame, test: DataFrame, key: str, max_k: int = 20
) -> DataFrame:
    """Return ``errors``, test row count ``n`` and ``error_pct`` for each ``k`` up to ``max_k``.

    The neighbour search runs once. The neighbour at rank p then votes for every k >= p.
    """
    return _count_errors_by_k(_get_neighbour_votes(train, test, key, max_k), key, max_k)


def leave_one_out_sweep(labelled: DataFrame, key: str, max_k: int = 20) -> DataFrame:
    """Run a leave-one-out ``knn_error_sweep``. ``is_best`` marks the smallest optimal k."""
    scores = _count_errors_by_k(
        _get_leave_one_out_votes(labelled, key, max_k), key, max_k
    )
    ranked = top_k(scores, -col("errors"), max_k, ["k"])
    return ranked.select(*scores.columns, (col("place") == 1).alias("is_best"))


def knn_leave_one_out(labelled: DataFrame, key: str, k: int) -> DataFrame:
    """Run a leave-one-out ``knn_classify``. A row with no neighbours gets null and 0 votes."""
    votes = _tally_votes(_get_leave_one_out_votes(labelled, key, k), [key])
    return labelled.select(key, "label").join(votes, key, "left").fillna({"votes": 0})


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the count ``n`` and per-label ``share`` of each (``label``, ``predicted``) pair."""
    counts = predictions.groupBy("label", "predicted").agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("label"))
    )


def label_means(train: DataFrame) -> DataFrame:
    """Build a baseline model for ``prototype_classify`` from each label's mean vector.

    Prototypes are numbered so that ties go to the higher label.
    """
    means = mean_vectors(train, "label", "features")
    return means.select((-col("label")).alias("prototype"), "*")


def train_prototypes(
    train: DataFrame,
    num_clusters: int = 32,
    min_support: int = 12,
    max_prototypes: int = 2048,
) -> DataFrame:
    """Train a compact model for ``prototype_classify`` with multiple prototypes per label.

    Vectors are grouped into ``num_clusters`` clusters regardless of label. Each label gets its
    overall mean, plus one mean per cluster in which it is common. Rare label-cluster pairs are
    dropped, as they are often mislabelled.

    The model is capped at ``max_prototypes``. Overall means take priority, followed by the cluster
    means with the most rows. If the labels alone exceed the cap, a warning reports how many are
    dropped.
    """
    with cached(train.select("label", "features")) as train:
        centroids = learn_centres(
            train, "features", num_clusters, min_gain=_MIN_CLUSTER_GAIN
        )
        if not len(centroids):
            return label_means(train)
        assigned = assign_clusters(train, "features", centroids)
        assigned = assigned.withColumn(
            "shape", explode(array("cluster", lit(_ANY_CLUSTER)))
        )
        means = materialize(mean_vectors(assigned, ["label", "shape"], "features"))

    max_counts = means.groupBy("shape").agg(F.max("n").alias("largest"))
    is_common = col("n") >= greatest(lit(min_support), col("largest") / 10)
    is_overall = col("shape") == _ANY_CLUSTER
    candidates = means.join(broadcast(max_counts), "shape").filter(
        is_common | is_overall
    )
    if (num_dropped := means.filter(is_overall).count() - max_prototypes) > 0:
        _log.warning(
            "the %d rarest labels do not fit into the model, and are left out",
            num_dropped,
        )
    prototypes = top_k(
        candidates, is_overall, max_prototypes, [-col("n"), "label", "shape"]
    )
    return prototypes.select(col("place").alias("prototype"), "label", "n", "features")


def prototype_classify(model: DataFrame, queries: DataFrame, key: str) -> DataFrame:
    """Classify each query by its nearest prototype, returning ``predicted`` and ``distance``.

    Distances equal to nine decimal places are tied, and ties go to the lower prototype id.
    """
    prototypes = model.select("prototype", col("label").alias("predicted"), "features")
    nearest = knn_join(queries, prototypes, 1, key, "prototype", decimals=TIE_DECIMALS)
    return nearest.select(*_passthrough_columns(queries), "predicted", "distance")


def _passthrough_columns(queries: DataFrame) -> list[str]:
    return [name for name in queries.columns if name != "features"]


def _get_neighbour_votes(
    train: DataFrame, queries: DataFrame, key: str, k: int
) -> DataFrame:
    candidates = train.select(
        col(key).alias("voter"), col("label").alias("predicted"), "features"
    )
    return knn_join(queries, candidates, k, key, "voter")


def _get_leave_one_out_votes(labelled: DataFrame, key: str, k: int) -> DataFrame:
    neighbours = nearest_others(labelled.select(key, "label", "features"), key, k)
    return neighbours.withColumnRenamed("neighbour_label", "predicted")


def _count_errors_by_k(votes: DataFrame, key: str, max_k: int) -> DataFrame:
    predictions = _tally_votes(votes, [key, "label"], max_k)
    scores = predictions.groupBy("k").agg(
        count_if(col("predicted") != col("label")).alias("errors"),
        count("*").alias("n"),
    )
    return scores.withColumn("error_pct", truncated_percent("errors", "n"))


def _tally_votes(
    votes: DataFrame, keys: list[str], max_k: int | None = None
) -> DataFrame:
    predictions = majority_vote(votes, keys, "predicted", "place", max_k)
    return predictions.drop("total_votes").withColumn("votes", col("votes").cast("int"))
