"""Queries on crawled videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bitwise_not, count, isnull, struct

from tallymill.functions.numbers import all_finite, is_finite
from tallymill.jobs import videos as jobs
from tallymill.operators import aggregates
from tallymill.operators.clustering import assign_clusters, equal_start, kmeans
from tallymill.operators.ranking import top_groups_by_mean
from tallymill.operators.scaling import min_max_scale_columns
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.layouts import TOPIC_SEP
from tallymill.sources.tables import read_table, table_path

SEGMENT_FEATURES = ["age_days", "length_s", "view_count", "rating"]
SEGMENTS = 4
SEGMENT_ITERATIONS = 10


def top_video_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by mean rating from the video files."""
    return jobs.top_categories(
        spark,
        restore_text_folder(spark, data_dir, "videos"),
        new_output_path(spark),
        10,
    )


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the video files into a typed table."""
    return jobs.load_videos(
        spark, restore_text_folder(spark, data_dir, "videos"), new_output_path(spark)
    )


def category_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of finite ratings per category."""
    videos = read_table(spark, data_dir, "videos").filter(is_finite("rating"))
    return aggregates.group_mean(videos, "category", "rating")


def merge_partial_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rating and length per category using only stored per-uploader aggregates."""
    summaries = jobs.summarise_videos(
        spark, table_path(data_dir, "videos"), new_output_path(spark)
    )
    return aggregates.merge_partial_means(summaries, "category", jobs.SUMMARY_COLUMNS)


def uploader_majority_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploader's most frequent category, breaking ties by the most viewed video."""
    videos = read_table(spark, data_dir, "videos").dropna(
        subset=["uploader", "category"]
    )
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    most_viewed_first = struct(isnull("view_count"), bitwise_not("view_count"))
    return aggregates.majority_vote(videos, "uploader", "category", most_viewed_first)


def top_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten topics by mean rating. A category may contain multiple topics."""
    videos = read_table(spark, data_dir, "videos").filter(is_finite("rating"))
    topics_df = videos.withColumnRenamed("category", "topic")
    return top_groups_by_mean(
        topics_df, "topic", "rating", 10, split_on=TOPIC_SEP, digits=4
    )


def kmeans_scaled_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos by age, length, views and rating, returning cluster sizes and unscaled means.

    Features are scaled before clustering so that view count does not dominate the distances.
    """
    videos = read_table(spark, data_dir, "videos").filter(all_finite(SEGMENT_FEATURES))
    scaled_df = min_max_scale_columns(
        videos.select(*SEGMENT_FEATURES), SEGMENT_FEATURES
    )
    feature_cols = [f"scaled_{name}" for name in SEGMENT_FEATURES]
    # The aggregation below acts as the final iteration, averaging the unscaled features.
    model = kmeans(
        scaled_df,
        feature_cols,
        equal_start(SEGMENTS, len(feature_cols)),
        SEGMENT_ITERATIONS - 1,
    )
    return (
        assign_clusters(scaled_df, feature_cols, model.last.centres)
        .groupBy("cluster")
        .agg(
            count("*").alias("n"),
            *(avg(name).alias(f"avg_{name}") for name in SEGMENT_FEATURES),
        )
    )
