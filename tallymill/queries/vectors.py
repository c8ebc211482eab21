"""Queries on the table of labelled embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from tallymill.functions.vectors import euclidean_distance, is_complete
from tallymill.operators import scaling
from tallymill.operators.classify import knn_leave_one_out
from tallymill.operators.clustering import assign_clusters, collect_vectors, kmeans
from tallymill.operators.vector_means import mean_vectors
from tallymill.plans.scratch import materialize
from tallymill.plans.shaping import create_empty_df
from tallymill.plans.skew import many_to_one_join
from tallymill.sources.tables import read_table

EMBEDDING_WIDTH = 64


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and range of each embedding dimension."""
    return scaling.feature_ranges(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with five k-means iterations, seeded with the ten lowest-ID vectors."""
    vectors = _complete_vectors(spark, data_dir).drop("label")
    initial_centroids = collect_vectors(vectors.orderBy("vec_id").limit(10), "features")
    if not len(initial_centroids):
        return create_empty_df(spark, "vec_id bigint, cluster int, distance double")
    centroids = kmeans(vectors, "features", initial_centroids, 5).last.centres
    return assign_clusters(vectors, "features", centroids).drop("features")


def scaled_knn_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vector's label with leave-one-out k-NN (k=5) on min-max scaled features."""
    labelled_df = _complete_vectors(spark, data_dir).filter(isnotnull("label"))
    return knn_leave_one_out(
        scaling.min_max_scale(labelled_df, "features"), "vec_id", 5
    )


def label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distances to each label's centroid to show how well it represents the label."""
    labelled_df = _complete_vectors(spark, data_dir).filter(isnotnull("label"))
    centroids = mean_vectors(labelled_df, "label", "features")
    centroids = materialize(centroids.select("label", col("features").alias("mean")))
    distance = euclidean_distance("features", "mean")
    by_label = many_to_one_join(labelled_df, centroids, "label").groupBy("label")
    return by_label.agg(
        count("*").alias("n"),
        avg(distance).alias("avg_distance"),
        F.max(distance).alias("max_distance"),
    )


def _complete_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "embeddings")
        .filter(is_complete("embedding", EMBEDDING_WIDTH))
        .select(
            "vec_id", "label", col("embedding").cast("array<double>").alias("features")
        )
    )
