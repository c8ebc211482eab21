"""Test query plans for predicate pushdown, shuffle counts and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import array_repeat, col, lit, spark_partition_id, when

from tallymill.operators.joins import inner_join, lookup_join, merge_lookup_join
from tallymill.operators.ordering import number_within_groups, secondary_sort
from tallymill.operators.vector_means import mean_vectors
from tallymill.plans import scratch
from tallymill.plans.shaping import repartition_if_small
from tallymill.plans.skew import find_hot_keys
from tallymill.queries import (
    employees,
    films,
    matrices,
    points,
    products,
    text,
    trips,
    videos,
)
from tallymill.sources.layouts import EMPLOYEE
from tallymill.sources.records import get_valid_records
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    settings,
    count_shuffles,
    write_files,
    write_parquet,
)

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows identical, with AQE coalescing disabled."""
    skew_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.tallymill.hotKeyRows": "500",
    }
    with settings(spark, skew_conf):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        yield spark.range(ROW_COUNT, numPartitions=32).select(
            key.alias("key"), key.alias("value")
        )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(ROW_COUNT).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_fraction(
            lookup_join(skewed, lookup_df, "key", "name").filter("name <> '-'")
        )
        < 0.15
    )


def test_inner_join_mitigates_skew_on_both_sides(skewed):
    right_df = skewed.sample(0.003, seed=1).withColumnRenamed("value", "other")
    assert largest_partition_fraction(skewed.join(right_df, "key")) > 0.9
    assert largest_partition_fraction(inner_join(skewed, right_df, "key")) < 0.25


def test_inner_join_avoids_shuffle_for_small_side_with_unique_keys(spark, skewed):
    names_df = spark.range(100).select(col("id").alias("key"), lit("x").alias("name"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        for sides in ((skewed, names_df), (names_df, skewed)):
            assert count_shuffles(inner_join(*sides, "key")) == 0


def test_user_favourite_genre_scales_partition_count_with_input_size(spark, tmp_path):
    movies = [(0, "Drama"), (1, "Drama|Comedy")]
    ratings = [(user, user % 2, 4) for user in range(3000)] + [
        (-1, 1, 2),
        (None, 0, 5),
    ] * 600
    write_parquet(tmp_path / "movies.parquet", movies, "movie_id long, genres string")
    write_parquet(
        tmp_path / "ratings.parquet", ratings, "user_id long, movie_id long, rating int"
    )
    small_task_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.tallymill.hotKeyRows": "200",
        "spark.tallymill.taskRows": "150",
    }
    with settings(spark, small_task_conf):
        result = films.user_favourite_genre(spark, str(tmp_path))
        assert largest_partition_fraction(result) < 150 / 3000
        expected = [
            (user, "Comedy" if user % 2 else "Drama", 1, 4.0) for user in range(3000)
        ]
        assert_same_rows(result, [*expected, (-1, "Comedy", 600, 2.0)])


def test_mean_vectors_partitions_by_group_and_position(skewed):
    vectors_df = skewed.select(
        lit(0).alias("label"), array_repeat("value", 64).alias("features")
    )
    plan = get_query_plan(mean_vectors(vectors_df, "label", "features"))
    assert re.search(r"hashpartitioning\(label#\d+, _position#\d+, 16\)", plan)
    assert "FlatMapGroups" not in plan


def test_sorting_and_numbering_spread_hot_key_across_partitions(skewed):
    assert (
        largest_partition_fraction(
            scratch.checkpoint(secondary_sort(skewed, "key", ["value"]))
        )
        < 0.15
    )
    numbered_df = number_within_groups(skewed, "key", ["value"], "seq")
    assert largest_partition_fraction(scratch.checkpoint(numbered_df)) < 0.15


def test_hot_key_count_is_bounded_by_task_count(spark):
    with settings(
        spark,
        {"spark.tallymill.hotKeyRows": "2", "spark.sql.shuffle.partitions": "500"},
    ):
        df = spark.range(ROW_COUNT).select((col("id") % 10_000).alias("key"))
        assert find_hot_keys(df, "key").count() == 2000
        assert find_hot_keys(spark.range(ROW_COUNT), "id") is None


def test_small_lookup_is_broadcast_unless_sort_merge_is_requested(spark):
    df = spark.range(9)
    lookup_df = spark.range(3).withColumn("name", lit("x"))
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(df, lookup_df, "id", "name")
    )
    assert "SortMergeJoin" in get_query_plan(
        merge_lookup_join(df, lookup_df, "id", "name")
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert count_shuffles(repartition_if_small(spark.range(10))) == 1
    assert count_shuffles(repartition_if_small(spark.range(10**12))) == 0


def test_line_is_split_once_when_filtering_on_multiple_fields(spark, tmp_path):
    parsed_df = EMPLOYEE.read(spark, write_files(tmp_path, {"staff": ["1|D|5|x"]}))
    filtered_df = get_valid_records(parsed_df).filter("salary > 1 AND emp_id > 0")
    assert get_query_plan(filtered_df).count("split(") == 1
    assert count_shuffles(filtered_df) == 0


def test_top_rated_movies_prunes_columns_pushes_down_filter_and_avoids_global_sort(
    spark, sample_dir
):
    plan = get_query_plan(films.top_rated_movies(spark, sample_dir))
    assert "StringContains(genres,Fantasy)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_earners_pushes_down_salary_threshold(spark, sample_dir):
    assert "GreaterThanOrEqual(salary," in get_query_plan(
        employees.top_earners(spark, sample_dir)
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(employees.top_earners_per_department(spark, sample_dir))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (points.assign_clusters, 0),
        (films.movie_genre_rows, 0),
        (films.movie_mean_ratings, 1),
        (films.approx_genre_audience, 1),
        (matrices.matrix_times_small, 1),
        (products.product_descriptions, 1),
        (text.field_count_audit, 1),
        (videos.top_video_topics, 1),
        (trips.region_weekday_grid, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, sample_dir, query, shuffles
):
    result = query(spark, sample_dir)
    assert count_shuffles(result) == shuffles
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    root = scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    assert root.startswith(str(tmp_path))


def test_cached_does_not_unpersist_existing_cache(spark):
    with scratch.cached(spark.range(77)) as outer_df:
        with scratch.cached(outer_df.select("id")):
            pass
        assert outer_df.storageLevel != StorageLevel.NONE
    assert outer_df.storageLevel == StorageLevel.NONE
