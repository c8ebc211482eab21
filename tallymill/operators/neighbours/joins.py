"""k-NN joins: search strategy selection, with duplicate points resolved without a search."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallymill.arguments import require_positive
from tallymill.operators.neighbours.approximate import approximate_candidates
from tallymill.operators.neighbours.exact import exact_candidates
from tallymill.operators.neighbours.plane import plane_candidates
from tallymill.operators.neighbours.search import SearchSpec
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import BROADCAST_BYTES
from tallymill.plans.shaping import measure_size
from tallymill.plans.skew import many_to_one_join

_NEIGHBOUR_PREFIX = "neighbour_"


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    query_id: str,
    train_id: str,
    features: str = "features",
    decimals: int | None = None,
) -> DataFrame:
    """Return each query's exact k nearest training rows, with their ``place`` and ``distance``.

    Both sides must have a unique id and the vector column ``features``. Other columns must have
    distinct names and are passed through. Ties are broken by the smaller training id. If
    ``decimals`` is set, distances that are equal after rounding count as ties.

    If one side's measured size fits the broadcast threshold, the other side is scanned once and
    never shuffled.
    """
    require_positive(k=k)
    search = SearchSpec(query_id, train_id, features, k, decimals)
    broadcast_threshold = BROADCAST_BYTES.get(queries.sparkSession)
    if measure_size(queries).bytes <= broadcast_threshold:
        return search.best(search.with_few_queries(queries, train))
    if measure_size(train).bytes <= broadcast_threshold:
        return search.best(search.with_few_training_rows(queries, train))
    # Among duplicate vectors, only those with the k smallest ids can be selected as neighbours.
    eligible = materialize(
        _limit_duplicates(train, [features], train_id, k).drop("_copies")
    )
    return search.best(
        exact_candidates(search, queries, eligible, measure_size(eligible))
    )


def nearest_others(
    df: DataFrame, key: str, k: int, features: str = "features"
) -> DataFrame:
    """Return each row's exact k nearest neighbours, excluding the row itself.

    Ties are broken by the smaller ``key``, which must be unique. The output has the row's columns,
    ``place``, the neighbour's columns as ``neighbour_<name>``, and ``distance``.
    """
    return _vector_self_join(df, key, k, features)


def approximate_nearest_others(
    df: DataFrame,
    key: str,
    k: int,
    features: str = "features",
    recall: float = 0.95,
    confidence: float = 0.99,
) -> DataFrame:
    """Approximate ``nearest_others``, finding about the fraction ``recall`` of true neighbours.

    The search is tuned against the exact neighbours of sampled rows. The sample is sized to keep
    the miss rate within 1.5 times ``1 - recall`` at the given ``confidence``: about 500 rows by
    default. A recall of 1 runs the exact search. Reported distances are always exact.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    if not 0.5 < confidence < 1:
        raise ValueError(f"confidence must be between 0.5 and 1, got {confidence}")
    return _vector_self_join(df, key, k, features, recall, confidence)


def nearest_others_in_plane(
    df: DataFrame, key: str, k: int, x: str = "x", y: str = "y"
) -> DataFrame:
    """Compute ``nearest_others`` for finite points in two double columns, in near-linear time."""

    def find_candidates(points: DataFrame, neighbours: DataFrame) -> DataFrame:
        return plane_candidates(points, ~col("_in_heap"), neighbours, x, y, k).drop(
            "_in_heap"
        )

    return _self_join(df, key, [x, y], k, find_candidates)


def _vector_self_join(
    df: DataFrame,
    key: str,
    k: int,
    features: str,
    recall: float = 1,
    confidence: float = 1,
) -> DataFrame:
    # Every row matches itself, so request one extra neighbour and count it towards the recall.
    search = SearchSpec(key, _NEIGHBOUR_PREFIX + key, features, k + 1)
    neighbour_names = {
        name: _NEIGHBOUR_PREFIX + name for name in df.columns if name != features
    }

    def to_queries(block: pa.Table) -> pa.Table:
        query_rows = block.filter(pc.invert(block["_in_heap"])).drop_columns("_in_heap")
        return query_rows.rename_columns(
            {alias: name for name, alias in neighbour_names.items()}
        )

    def find_candidates(points: DataFrame, neighbours: DataFrame) -> DataFrame:
        queries = points.filter(~col("_in_heap")).drop("_in_heap")
        size = measure_size(neighbours)
        if size.rows <= search.k:
            return search.with_few_queries(queries, neighbours)
        if recall == 1:
            train = points.withColumnsRenamed(neighbour_names)
            return exact_candidates(search, queries, train, size, to_queries).drop(
                "_in_heap"
            )
        recall_with_self = (1 + recall * k) / (1 + k)
        return approximate_candidates(
            search, queries, neighbours, size, recall_with_self, confidence
        )

    return _self_join(df, key, [features], k, find_candidates)


def _self_join(
    df: DataFrame,
    key: str,
    point_cols: list[str],
    k: int,
    find_candidates: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run a k-NN self-join, searching at most k + 1 rows per distinct point, smallest keys first.

    Points with more than k duplicate rows are flagged ``_in_heap``. Those rows are each other's
    neighbours, so regardless of their number they need no search and do not slow other queries.
    """
    require_positive(k=k)
    payload_cols = [
        key,
        *(name for name in df.columns if name not in (key, *point_cols)),
    ]
    capped = _limit_duplicates(df, point_cols, key, k + 1)
    points = materialize(
        capped.withColumn("_in_heap", col("_copies") > k).drop("_copies")
    )
    neighbour_cols = [
        col(name).alias(_NEIGHBOUR_PREFIX + name) for name in payload_cols
    ]

    candidates = find_candidates(points, points.select(*neighbour_cols, *point_cols))
    candidates = candidates.filter(col(key) != col(_NEIGHBOUR_PREFIX + key))
    search_matches = top_k_per_group(
        candidates, key, ["score", _NEIGHBOUR_PREFIX + key], k
    )

    members = sort_array(collect_list(struct(*neighbour_cols))).alias("_members")
    duplicate_groups = materialize(
        points.filter("_in_heap").groupBy(*point_cols).agg(members)
    )
    other_members = F.slice(
        F.filter(
            "_members", lambda member: member[_NEIGHBOUR_PREFIX + key] != col(key)
        ),
        1,
        k,
    )
    duplicate_matches = (
        many_to_one_join(df, duplicate_groups, point_cols)
        .select(*payload_cols, posexplode(other_members).alias("_index", "_other"))
        .select(
            "*",
            "_other.*",
            (col("_index") + 1).alias("place"),
            lit(0.0).alias("distance"),
        )
    )
    columns = [
        *payload_cols,
        "place",
        *(_NEIGHBOUR_PREFIX + name for name in payload_cols),
        "distance",
    ]
    return search_matches.select(*columns).unionByName(
        duplicate_matches.select(*columns)
    )


def _limit_duplicates(
    df: DataFrame, point_cols: list[str], key: str, count: int
) -> DataFrame:
    """Keep up to ``count`` rows per point, smallest keys first. ``_copies`` is the number kept."""
    # Sorting by a hash first avoids nearly all full vector comparisons.
    group_keys = ["_hash", *point_cols]
    capped = top_k_per_group(
        df.withColumn("_hash", xxhash64(*point_cols)), group_keys, [key], count
    )
    return capped.select(
        *df.columns, F.count("*").over(Window.partitionBy(*group_keys)).alias("_copies")
    )
