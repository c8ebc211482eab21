"""Test recommendations against a brute-force reference, and the varint list encoding they use."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallymill.operators import cooccurrence
from tallymill.operators.packed_lists import pack, decode_varints
from tallymill.operators.recommend import recommend
from tallymill.plans.skew import (
    LEFT_PART,
    sample_for_skew,
    many_to_one_join,
    split_hot_keys,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
    count_shuffles,
)


def make_skewed_ratings() -> list[tuple]:
    """Generate ratings with hot item 0, hot user 0 and some duplicate (user, item) pairs."""
    rng = random.Random(0)
    items = [*range(-5, 70), 1 << 40, -(1 << 62), 1 << 62]
    baskets = [rng.sample(items, 60)]
    baskets += [[0, *rng.choices(items, k=rng.randrange(7))] for _ in range(150)]
    return [
        (u, item, rng.randrange(-1, 6))
        for u, basket in enumerate(baskets)
        for item in basket
    ]


def brute_force_recommendations(
    ratings: list[tuple], k: int, num_neighbours: int
) -> list[tuple]:
    ratings_by_user = defaultdict(dict)
    cooccurrence_counts = defaultdict(Counter)
    for user, item, rating in sorted(ratings):
        ratings_by_user[user][item] = rating
    for user_ratings in ratings_by_user.values():
        for item, neighbour in permutations(user_ratings, 2):
            cooccurrence_counts[item][neighbour] += 1

    def top_n(counts: Counter, n: int) -> list[tuple]:
        return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:n]

    expected = []
    for user, user_ratings in ratings_by_user.items():
        scores = Counter()
        for item, rating in user_ratings.items():
            for neighbour, count in top_n(cooccurrence_counts[item], num_neighbours):
                if neighbour not in user_ratings:
                    scores[neighbour] += rating * count
        expected += [
            (user, rank, *entry) for rank, entry in enumerate(top_n(scores, k), 1)
        ]
    return expected


def with_read_count(df):
    """Return the wrapped DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(("user", "rating"), [("string", "int"), ("bigint", "double")])
def test_recommendations_are_exact_with_a_hot_user_and_a_hot_item(
    spark, strained, user, rating
):
    ratings = [
        (str(u) if user == "string" else u, item, r)
        for u, item, r in make_skewed_ratings()
    ]
    incomplete = [(None, 1, 5), (ratings[-1][0], None, 5), (ratings[-1][0], 2, None)]
    df = make_df(spark, ratings + incomplete, f"u {user}, i bigint, r {rating}")
    assert_same_rows(
        recommend(df, "u", "i", "r", 3, 6), brute_force_recommendations(ratings, 3, 6)
    )


def test_partial_scores_are_aggregated_without_being_shuffled(spark):
    ratings = make_skewed_ratings()[:600]
    df = make_df(spark, ratings, "u bigint, i bigint, r int")
    with settings(spark, {"spark.tallymill.taskRows": "50"}):
        result = recommend(df, "u", "i", "r", 3, 6)
    assert count_shuffles(result) == 1
    assert "Generate" not in get_query_plan(result)
    assert result.rdd.getNumPartitions() >= 12
    assert_same_rows(result, brute_force_recommendations(ratings, 3, 6))


def test_ratings_are_read_once_to_plan_and_once_to_score(spark):
    ratings = make_skewed_ratings()
    df, rows_read = with_read_count(
        make_df(spark, ratings, "u bigint, i bigint, r int")
    )
    assert_same_rows(
        recommend(df, "u", "i", "r", 3, 6), brute_force_recommendations(ratings, 3, 6)
    )
    assert rows_read.value == 2 * len(ratings)


def test_one_skew_sample_detects_hot_users_and_hot_items(spark, strained):
    ratings = make_skewed_ratings()
    df, rows_read = with_read_count(
        make_df(spark, ratings, "u bigint, i bigint, r int")
    )
    skew_sample, row_count = sample_for_skew(df)
    _, hot_df = split_hot_keys(df, "u", skew_sample)
    joined_df = many_to_one_join(df, spark.range(70).toDF("i"), "i", probe=skew_sample)
    assert rows_read.value == row_count == len(ratings)
    assert collect_sorted_rows(hot_df.select("u").distinct()) == [(0,)]
    assert LEFT_PART in get_query_plan(joined_df)
    assert_same_rows(joined_df.select(*df.columns), df.filter(col("i").between(0, 69)))


def test_group_sizes_are_not_recomputed_for_users_with_few_ratings(spark, monkeypatch):
    measured_groups = []
    original_sizes = cooccurrence._sizes

    def sizes_spy(links):
        measured_groups.extend(collect_sorted_rows(links.select("group").distinct()))
        return original_sizes(links)

    monkeypatch.setattr(cooccurrence, "_sizes", sizes_spy)
    ratings = make_skewed_ratings()
    with settings(spark, {"spark.tallymill.hotKeyRows": "900"}):
        result = recommend(
            make_df(spark, ratings, "u bigint, i bigint, r int"), "u", "i", "r", 3, 6
        )
    assert_same_rows(result, brute_force_recommendations(ratings, 3, 6))
    assert measured_groups == [(0,)]


@pytest.mark.parametrize("hot_key_rows", ["400", "50000"])
def test_duplicate_and_incomplete_ratings_are_ignored(spark, hot_key_rows):
    ratings = make_skewed_ratings()
    lower_ratings = [(user, item, rating - 1) for user, item, rating in ratings[::3]]
    incomplete = [
        (None, 1, 5),
        (1, None, 5),
        (1, 2, None),
        (1, 0, None),
        (None, None, None),
    ]
    rows = lower_ratings + 2 * ratings + 600 * ratings[-1:] + 500 * incomplete
    with settings(spark, {"spark.tallymill.hotKeyRows": hot_key_rows}):
        result = recommend(
            make_df(spark, rows, "u bigint, i bigint, r int"), "u", "i", "r", 3, 6
        )
    assert_same_rows(result, brute_force_recommendations(ratings, 3, 6))


@pytest.mark.parametrize(
    "rows", [[], [(None, 1, 5), (1, 2, None)], [(1, 1, 5), (1, 1, 4)]]
)
def test_no_recommendations_without_cooccurring_items(spark, rows):
    df = make_df(spark, rows, "u bigint, i bigint, r int")
    assert collect_sorted_rows(recommend(df, "u", "i", "r", 3)) == []


@pytest.mark.parametrize(
    "lists",
    [
        [],
        [[]],
        [[5], [], [63, 64, -65, 0], [(1 << 63) - 1, -(1 << 63), 0, 1 << 62], []],
    ],
)
def test_packed_lists_round_trip(lists):
    sliced = pa.array([[9], *lists], pa.list_(pa.int64())).slice(1)
    decoded, lengths = decode_varints(pack(sliced))
    assert decoded.tolist() == [value for values in lists for value in values]
    assert lengths.tolist() == list(map(len, lists))


def test_small_deltas_are_encoded_in_one_byte_each():
    assert (
        len(pack(pa.array([list(range(1 << 40, (1 << 40) + 100))]))[0].as_py())
        == 6 + 99
    )
