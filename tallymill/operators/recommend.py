"""Item-based recommendations from item co-occurrence counts.

Score contributions are not shuffled as individual rows. Each item's neighbours are joined to its
ratings as one packed list, and a user's scores are summed within a single task. Only users with
too many ratings for one task are scored by a distributed aggregation.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
)

from tallymill.arguments import require_positive
from tallymill.operators.blocks import first_k_per_group_mask, rebatch_by_key
from tallymill.operators.cooccurrence import top_cooccurring_items
from tallymill.operators.packed_lists import encode_varints, decode_varints
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import HOT_KEY_ROWS
from tallymill.plans.shaping import task_count_for_rows
from tallymill.plans.skew import sample_for_skew, many_to_one_join, split_hot_keys

# Other types are scored in Spark to preserve its equality, rounding and overflow semantics.
_ARROW_RATING_TYPES = ("tinyint", "smallint", "int")
_ARROW_USER_TYPES = (*_ARROW_RATING_TYPES, "bigint", "string")


def recommend(
    ratings: DataFrame, user: str, item: str, rating: str, k: int, neighbours: int = 20
) -> DataFrame:
    """Return each user's top k unrated items, with their ``place`` and ``score``.

    Each rated item adds to the score of its top ``neighbours`` co-occurring items: the user's
    highest rating of it, times the number of users who rated both. Ties are broken by the smaller
    item id, and rows with nulls are ignored. An item's neighbours are shuffled as one list, and
    hot items are split across tasks.
    """
    require_positive(k=k)
    ratings = ratings.select(user, item, rating).toDF("user", "item", "rating")
    sample, row_count = sample_for_skew(ratings)
    valid_ratings = ratings.dropna()
    sample = sample.dropna()
    num_tasks = task_count_for_rows(ratings.sparkSession, row_count)
    regular_rows, hot_rows = split_hot_keys(valid_ratings, "user", sample)
    with_counts = _max_ratings_with_count(regular_rows.repartition(num_tasks, "user"))
    # A hot user's rows are never colocated in one task, so their ``size`` stays null.
    deduped = materialize(
        with_counts.unionByName(_max_ratings(hot_rows), allowMissingColumns=True)
    )
    neighbour_lists = _build_neighbour_lists(deduped, neighbours)

    is_hot = isnull("size") | (col("size") > HOT_KEY_ROWS.get(ratings.sparkSession))
    hot_ratings = deduped.filter(is_hot).drop("size")
    regular_ratings = deduped.filter(~is_hot).drop("size")
    if hot_ratings.isEmpty():
        top_items = _recommend_in_partitions(
            regular_ratings, neighbour_lists, k, num_tasks, sample
        )
    else:
        neighbour_lists = materialize(neighbour_lists)
        top_items = _recommend_in_partitions(
            regular_ratings, neighbour_lists, k, num_tasks, sample
        )
        top_items = top_items.unionByName(
            _recommend_by_aggregate(
                many_to_one_join(hot_ratings, neighbour_lists, "item"), k
            )
        )
    return top_items.toDF(user, "place", item, "score")


def _max_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user", "item").agg(F.max("rating").alias("rating"))


def _max_ratings_with_count(ratings: DataFrame) -> DataFrame:
    """Compute ``_max_ratings`` with a window, adding each user's input row count as ``size``."""
    window = Window.partitionBy("user").orderBy("item", desc("rating"))
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = col("item").eqNullSafe(lag("item").over(window))
    flagged = ratings.withColumns(
        {"size": count("*").over(full_frame), "is_repeat": is_duplicate}
    )
    return flagged.filter(~col("is_repeat")).drop("is_repeat")


def _build_neighbour_lists(ratings: DataFrame, neighbours: int) -> DataFrame:
    """Collect each item's top co-occurring items into a ``list`` column, sorted by id."""
    grouped = top_cooccurring_items(
        ratings, "user", "item", neighbours, size="size"
    ).groupBy("item")
    neighbour_list = sort_array(collect_list(struct("partner", "shared")))
    return grouped.agg(neighbour_list.alias("list"))


def _recommend_in_partitions(
    ratings: DataFrame,
    neighbour_lists: DataFrame,
    k: int,
    num_tasks: int,
    sample: DataFrame,
) -> DataFrame:
    """Join ratings to neighbour lists, partition by user and score without a further shuffle."""
    types = dict(ratings.dtypes)
    if (
        types["user"] not in _ARROW_USER_TYPES
        or types["rating"] not in _ARROW_RATING_TYPES
    ):
        joined = many_to_one_join(
            ratings, materialize(neighbour_lists), "item", tasks=num_tasks, probe=sample
        )
        return _recommend_by_aggregate(joined.repartition(num_tasks, "user"), k)
    packed_cols = {
        name: encode_varints(col("list")[name]) for name in ("partner", "shared")
    }
    packed_lists = materialize(neighbour_lists.withColumns(packed_cols).drop("list"))
    score_batch = partial(_top_unrated_in_batch, k=k)
    return (
        many_to_one_join(ratings, packed_lists, "item", tasks=num_tasks, probe=sample)
        .withColumn("item", col("item").cast("long"))
        .repartition(num_tasks, "user")
        .sortWithinPartitions("user")
        .mapInArrow(
            lambda batches: map(score_batch, rebatch_by_key(batches, "user")),
            f"user {types['user']}, place int, partner long, score long",
        )
    )


def _recommend_by_aggregate(listed: DataFrame, k: int) -> DataFrame:
    # Append each item to its own list with a null count, to flag it as rated without a join.
    self_entry = struct(col("item").alias("partner"), lit(None).alias("shared"))
    exploded = listed.select(
        "user", "rating", inline(concat("list", array(self_entry)))
    )
    scores = exploded.groupBy("user", "partner").agg(
        F.sum(col("rating") * col("shared")).alias("score"),
        bool_or(isnull("shared")).alias("is_rated"),
    )
    unrated = scores.filter(~col("is_rated")).drop("is_rated")
    return top_k_per_group(unrated, "user", [desc("score"), "partner"], k)


def _top_unrated_in_batch(listed: pa.Table, k: int) -> pa.RecordBatch:
    """Return the top k unrated items for each user in a batch.

    ``listed`` must hold all ratings of those users, joined to the packed neighbour lists.
    """
    users = listed["user"].combine_chunks().dictionary_encode()
    user_codes = users.indices.to_numpy().astype(np.int64)
    (neighbour_ids, lengths), (counts, _) = decode_varints(
        listed["partner"]
    ), decode_varints(listed["shared"])
    items, item_codes = np.unique(
        np.append(neighbour_ids, listed["item"].to_numpy()), return_inverse=True
    )
    pair_keys = (
        np.append(user_codes.repeat(lengths), user_codes) * len(items) + item_codes
    )
    pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
    candidate_idx, rated_idx = np.split(pair_idx, [len(neighbour_ids)])
    scores = np.zeros(len(pairs), np.int64)
    np.add.at(
        scores, candidate_idx, listed["rating"].to_numpy().repeat(lengths) * counts
    )
    (user_idx, item_idx), scores = np.divmod(
        np.delete(pairs, rated_idx), len(items)
    ), np.delete(scores, rated_idx)

    # Pairs are already sorted by user and item, so a stable sort breaks ties by item id.
    top_idx = np.lexsort((-scores, user_idx))[first_k_per_group_mask(user_idx, k)]
    rank = (
        np.arange(len(top_idx))
        - np.searchsorted(user_idx[top_idx], user_idx[top_idx])
        + 1
    )
    return pa.record_batch(
        {
            "user": users.dictionary.take(user_idx[top_idx]),
            "place": rank.astype(np.int32),
            "partner": items[item_idx[top_idx]],
            "score": scores[top_idx],
        }
    )
