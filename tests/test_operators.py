"""Test relational operators on small tables, with default plans and with hot keys split."""

import random
from collections import Counter
from datetime import date
from itertools import groupby, permutations

import pytest
from pyspark.sql.functions import array, col, desc, lit

from tallymill.operators import (
    aggregates,
    cooccurrence,
    joins,
    ordering,
    ranking,
    relational,
    scaling,
)
from tallymill.operators.cooccurrence import top_cooccurring_items
from tests.helpers import assert_same_rows, make_df, settings


@pytest.fixture(params=["relaxed", "strained"])
def either_plan(request):
    if request.param == "strained":
        request.getfixturevalue("strained")


def test_select_keeps_duplicates_and_filter_contains_matches_substrings(spark):
    df = make_df(
        spark,
        [(1, "Dark Fantasy")] * 2 + [(2, "fantasy"), (3, None)],
        "id int, tags string",
    )
    assert_same_rows(relational.select_where(df, col("id") < 2, ["id"]), [(1,), (1,)])
    assert relational.filter_contains(df, "tags", "Fantasy").count() == 2


def test_row_expansion_and_union(spark):
    df = make_df(spark, [(1, "|a||a|")], "id int, tags string")
    exploded_df = relational.explode_field(df, "tags", "|", "tag", position="at")
    assert_same_rows(exploded_df, [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "a")])
    assert_same_rows(
        relational.replicate_rows(df.drop("tags"), 2, "copy"), [(1, 0), (1, 1)]
    )
    rekeyed_df = relational.rekey(df, {"tags": lit("b")}, {"id": col("id") + 1})
    assert_same_rows(
        relational.union_all(df, rekeyed_df, df), [(1, "|a||a|")] * 2 + [(2, "b")]
    )


@pytest.mark.parametrize("join", [joins.lookup_join, joins.merge_lookup_join])
def test_lookup_join_returns_one_row_per_input_row(spark, either_plan, join):
    products = [(1, "A1")] * 90 + [(2, None)] * 60 + [(3, "B2"), (4, "Z9"), (5, "a1")]
    codes = [
        ("A1", "Books"),
        ("A1", "Comics"),
        ("A1", None),
        ("B2", None),
        (None, "x"),
        ("C3", "y"),
    ]
    products_df = make_df(spark, products, "id int, c string")
    lookup_df = make_df(spark, codes, "c string, d string")
    expected = [(id_, code, "Comics" if code == "A1" else "") for id_, code in products]
    assert_same_rows(join(products_df, lookup_df, "c", "d"), expected)


def test_inner_join_returns_all_pairs_when_both_sides_are_skewed(spark, either_plan):
    left = (
        [("hot", n % 7) for n in range(60)]
        + [("left", 1)] * 40
        + [(None, 1), ("rare", 1)]
    )
    right = (
        [("hot", n % 5) for n in range(30)]
        + [(None, 1)]
        + [("rare", n) for n in range(50)]
    )
    joined_df = joins.inner_join(
        make_df(spark, left, "k string, a int"),
        make_df(spark, right, "k string, b int"),
        "k",
    )
    assert_same_rows(
        joined_df,
        [(k, a, b) for k, a in left for right_key, b in right if k and k == right_key],
    )


def test_top_rated_ranks_before_rounding_and_keeps_unrated_items(spark):
    movies = [(1, "Fantasy|War"), (2, "Drama"), (3, "Fantasy"), (4, "Fantasy")]
    ratings = [
        (1, 5),
        (1, 4),
        (1, 4),
        (1, 4),
        (2, 5),
        (3, 5),
        (3, 4),
        (3, 4),
        (4, None),
        (9, 5),
    ]
    movies_df = make_df(spark, movies, "id int, tags string")
    ratings_df = make_df(spark, ratings, "id int, rating int")
    result = ranking.top_rated(movies_df, ratings_df, "id", "tags", "Fantasy", 5)
    assert_same_rows(result, [(1, 3, 3, 4.3), (2, 1, 4, 4.3), (3, 4, 0, 0.0)])


def test_top_k_keeps_duplicates_and_sorts_nulls_last(spark):
    df = make_df(spark, [(1, None), (4, 5), (3, 9), (3, 9), (2, 5)], "id int, pay int")
    assert_same_rows(
        ranking.top_k(df, "pay", 3, ["id"]), [(1, 3, 9), (2, 3, 9), (3, 2, 5)]
    )
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_k(df, "pay", 0)


@pytest.mark.parametrize("k", [1, 2, 3, 9])
def test_top_k_distinct_removes_duplicates(spark, k):
    ranked = [(3, 9), (2, 5), (4, 5), (1, None)]
    result = ranking.top_k_distinct(
        make_df(spark, ranked * 4, "id int, pay int"), "pay", k, ["id"]
    )
    assert_same_rows(result, [(rank + 1, *row) for rank, row in enumerate(ranked[:k])])


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_per_group_with_and_without_window_group_limit(spark, threshold):
    df = spark.range(100).select((col("id") % 2).alias("parity"), "id")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        result = ranking.top_k_per_group(df, "parity", [desc("id")], 3)
        assert_same_rows(
            result, [(p, n + 1, 98 + p - 2 * n) for p in (0, 1) for n in range(3)]
        )


def test_top_groups_by_mean_can_split_compound_groups(spark):
    rows = [
        ("Music", 4.5),
        ("Music", 3.5),
        ("People & Blogs", 4.75),
        ("Travel & Blogs", 3.25),
    ]
    result = ranking.top_groups_by_mean(
        make_df(spark, rows, "c string, r double"), "c", "r", 3, " & ", 1
    )
    assert_same_rows(
        result, [(1, "People", 1, 4.8), (2, "Blogs", 2, 4.0), (3, "Music", 2, 4.0)]
    )


def test_word_count_includes_empty_tokens(spark):
    lines_df = make_df(
        spark, [("to be or",), ("to  be ",), ("",), (" ",)], "line string"
    )
    assert_same_rows(
        aggregates.word_count(lines_df, "line"),
        [("to", 2), ("be", 2), ("or", 1), ("", 2)],
    )


def test_weekday_totals_are_64_bit(spark):
    rows = [("B1", date(2015, 1, day), 2**31 - 1) for day in (1, 8, 4)]
    totals_df = aggregates.weekday_totals(
        make_df(spark, rows, "r string, d date, n int"), "r", "d", "n"
    )
    assert_same_rows(totals_df, [("B1", "THR", 2**32 - 2), ("B1", "SUN", 2**31 - 1)])


@pytest.mark.parametrize("pieces", [1, 3, 40])
def test_merged_means_are_independent_of_partial_aggregation(spark, pieces):
    df = make_df(
        spark,
        [(n % 3, n * n % pieces, n * 1.5) for n in range(50)],
        "g int, p int, x double",
    )
    merged_df = aggregates.merge_partial_means(
        aggregates.partial_sums(df, ["g", "p"], "x"), "g", "x"
    )
    assert_same_rows(merged_df.drop("summaries"), aggregates.group_mean(df, "g", "x"))


def test_product_with_zero_factor_is_zero_despite_overflow(spark):
    df = make_df(
        spark, [("big", 2**31 - 1)] * 40 + [("big", 0), ("one", -3)], "k string, v int"
    )
    assert_same_rows(
        aggregates.reduce_by_key(df, "k", "v", "product"), [("big", 0.0), ("one", -3.0)]
    )


def test_majority_vote_breaks_ties_by_best_rank(spark):
    votes = [("tie", 7, 1), ("tie", 1, 2), ("tie", 1, 3), ("tie", 7, 4), ("won", 7, 1)]
    df = make_df(
        spark, [*votes, ("won", 1, 2), ("won", 1, 3)], "q string, label int, rank int"
    )
    assert_same_rows(
        aggregates.majority_vote(df, "q", "label", "rank"),
        [("tie", 7, 2, 4), ("won", 1, 2, 3)],
    )


def test_keys_sort_numerically_or_lexicographically(spark):
    df = make_df(spark, [(10, 0), (2, 0), (1, 5)], "i int, j int")
    assert [row.i for row in ordering.sort_by_key(df, ["i", "j"]).collect()] == [
        1,
        2,
        10,
    ]
    assert [row.i for row in ordering.sort_by_key(df, ["i", "j"], True).collect()] == [
        1,
        10,
        2,
    ]


def test_secondary_sort_orders_within_each_key(spark):
    rows = [(n % 3, n % 7) for n in range(60)]
    sorted_df = ordering.secondary_sort(
        make_df(spark, rows, "k int, v int"), "k", [desc("v")]
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        rows, key=lambda r: (r[0], -r[1])
    )


def test_numbered_groups_are_contiguous_and_sorted(spark, either_plan):
    rows = [("hot", n % 40) for n in range(300)] + [(None, 1)] * 90
    rows += [(str(n % 9), n) for n in range(40)]
    df = make_df(spark, random.Random(0).sample(rows, len(rows)), "k string, v int")
    numbered = ordering.number_within_groups(df, "k", [desc("v")], "seq").collect()
    groups = [
        (key, list(group)) for key, group in groupby(numbered, key=lambda row: row.k)
    ]
    assert len(groups) == 11
    for key, group in groups:
        assert [row.v for row in group] == sorted(
            (v for k, v in rows if k == key), reverse=True
        )
        assert [row.seq for row in group] == list(range(1, len(group) + 1))


def test_scaling_uses_fill_value_for_constant_feature(spark):
    df = make_df(spark, [(0, 5.0), (1, 5.0), (2, 5.0)], "a int, b double")
    arrays_df = df.select(array("a", "b").alias("v"))
    assert_same_rows(
        scaling.feature_ranges(arrays_df, "v"),
        [(0, 3, 0.0, 2.0, 2.0), (1, 3, 5.0, 5.0, 0.0)],
    )
    expected = [(0.0, 0.25), (0.5, 0.25), (1.0, 0.25)]
    for vectors_df in (
        arrays_df,
        make_df(spark, [("05",), ("15",), ("25",)], "v string"),
    ):
        scaled_df = scaling.min_max_scale(vectors_df, "v", 0.25)
        assert_same_rows([row.v for row in scaled_df.collect()], expected)
    assert_same_rows(
        scaling.min_max_scale_columns(df, ["a", "b"], 0.25).drop("a", "b"), expected
    )


@pytest.mark.parametrize("broad_users", [0, 3, 15])
def test_top_cooccurring_items_are_exact_regardless_of_user_activity(
    spark, either_plan, broad_users
):
    rng = random.Random(broad_users)
    baskets = [{0, *rng.sample(range(-20, 100), rng.randrange(4))} for _ in range(60)]
    baskets += [
        set(rng.sample(range(-20, 130), rng.randrange(20, 120)))
        for _ in range(broad_users)
    ]
    interactions = [
        (f"u{user}", item) for user, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = sorted(
        (item, -count, other_item) for (item, other_item), count in pair_counts.items()
    )
    expected = [
        (item, rank, other_item, -count)
        for _, group in groupby(ranked, key=lambda row: row[0])
        for rank, (item, count, other_item) in zip(range(1, 4), group)
    ]
    df = make_df(
        spark,
        interactions + interactions[:30] + [(None, 1), ("u1", None)],
        "user string, item int",
    )
    assert_same_rows(top_cooccurring_items(df, "user", "item", 3), expected)


@pytest.mark.parametrize("broad_users", [13, 70])
def test_cooccurrence_avoids_pair_explosion_for_users_who_rated_all_items(
    spark, monkeypatch, broad_users
):
    row_counts = []
    original_lists = cooccurrence._lists

    def spy_lists(interactions_df, *args):
        row_counts.append(interactions_df.count())
        return original_lists(interactions_df, *args)

    monkeypatch.setattr(cooccurrence, "_lists", spy_lists)
    dense_df = spark.range(broad_users * 4000).selectExpr("id div 4000", "id % 4000")
    interactions_df = make_df(
        spark, [(-1, 1000), (-1, 2000)], "user bigint, item bigint"
    ).union(dense_df)
    overrides = {1000: [(2000, 1), (0, 0)], 2000: [(1000, 1), (0, 0)]}
    expected = [
        (item, rank, other_item, broad_users + extra_count)
        for item in range(4000)
        for rank, (other_item, extra_count) in zip(
            (1, 2),
            overrides.get(item, [(other, 0) for other in range(3) if other != item]),
        )
    ]
    assert_same_rows(
        top_cooccurring_items(interactions_df, "user", "item", 2), expected
    )
    assert sum(row_counts) == 2 + 3 * broad_users


@pytest.mark.parametrize(
    ("kind", "train", "test"),
    [
        ("string", ["15", "35"], ["05", "69"]),
        ("array<int>", [[1, 5], [3, 5]], [[0, 5], [6, 9]]),
    ],
)
def test_scale_by_ranges_applies_training_ranges_to_test_data(spark, kind, train, test):
    ranges_df = scaling.feature_ranges(make_df(spark, zip(train), f"v {kind}"), "v")
    test_df = make_df(spark, zip(test), f"v {kind}")
    expected = [([-0.5, 0.0], 1), ([2.5, 0.0], 2)]
    assert_same_rows(scaling.scale_by_ranges(test_df, "v", ranges_df), expected)
    partially_scaled_df = scaling.scale_by_ranges(
        test_df, "v", ranges_df.filter("pos = 1")
    )
    assert_same_rows(partially_scaled_df, [([None, 0.0], 0), ([None, 0.0], 1)])
