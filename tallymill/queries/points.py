"""Queries on 2D points. Grid centroids are initialized on a 3 x 3 grid with a spacing of 60."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallymill.jobs import points as jobs
from tallymill.jobs.points import AXES, build_grid_centres
from tallymill.operators import clustering
from tallymill.operators.neighbours import nearest_others_in_plane
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.scratch import cached, materialize
from tallymill.plans.shaping import create_local_df
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.tables import read_table, table_path, table_pattern
from tallymill.streaming.centres import stream_centres


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two centroids to the point files with three k-means iterations."""
    return jobs.cluster_points(
        spark, restore_text_folder(spark, data_dir, "points"), new_output_path(spark)
    )


def kmeans_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two centroids checkpointed after each of three resumable k-means iterations."""
    source = restore_text_folder(spark, data_dir, "points")
    return jobs.cluster_points_resumably(spark, source, new_output_path(spark))


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the point files into a table."""
    return jobs.load_points(
        spark, restore_text_folder(spark, data_dir, "points"), new_output_path(spark)
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest grid centroid and distance, or nulls for invalid coordinates."""
    points = read_table(spark, data_dir, "points")
    return clustering.assign_clusters(points, AXES, build_grid_centres()).drop(*AXES)


def update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid centroids after one k-means iteration, with the distance each ``moved``."""
    step = clustering.update_centres(
        _load_finite_points(spark, data_dir), AXES, build_grid_centres()
    )
    return clustering.centres_table(
        spark, step.centres, AXES, n=step.sizes, moved=step.moved
    )


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the grid centroids until none moves more than 0.01, for at most 30 iterations."""
    fit = clustering.kmeans(
        _load_finite_points(spark, data_dir),
        AXES,
        build_grid_centres(),
        30,
        tolerance=0.01,
    )
    centroids = clustering.centres_table(
        spark, fit.last.centres, AXES, n=fit.last.sizes
    )
    return centroids.withColumns(
        {"rounds": lit(fit.iterations), "converged": lit(fit.converged)}
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations for each k from 2 to 8.

    Return the number of non-empty clusters, the largest cluster size and the cost for each k.
    """
    k_values = range(2, 9)
    initial_centroids = [clustering.equal_start(k, len(AXES)) for k in k_values]
    fits = clustering.kmeans_sweep(
        _load_finite_points(spark, data_dir), AXES, initial_centroids, 10
    )
    final_steps = [fit.last for fit in fits]
    summary = {
        "k": k_values,
        "filled": [(step.sizes > 0).sum() for step in final_steps],
        "largest": [step.sizes.max() for step in final_steps],
        "cost": [step.cost for step in final_steps],
    }
    summary_df = create_local_df(
        spark, summary, "k int, filled int, largest bigint, cost double"
    )
    return summary_df.filter(col("filled") > 0)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score and cost of the tenth iteration's clusters for k from 2 to 8."""
    initial_centroids = [clustering.equal_start(k, len(AXES)) for k in range(2, 9)]
    with cached(_load_finite_points(spark, data_dir).select(*AXES)) as points:
        models = [
            fit.last.centres
            for fit in clustering.kmeans_sweep(points, AXES, initial_centroids, 9)
        ]
        scores = materialize(clustering.silhouettes(points, AXES, models))
    return scores.select((col("model") + 2).alias("k"), "filled", "cost", "silhouette")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten points per cluster farthest from their centroid after three iterations."""
    points = _load_finite_points(spark, data_dir)
    centroids = clustering.kmeans(points, AXES, build_grid_centres(), 3).last.centres
    assignments = clustering.assign_clusters(points, AXES, centroids).drop(*AXES)
    return top_k_per_group(assignments, "cluster", [desc("distance"), "point_id"], 10)


def point_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 12-cluster model from scratch, then return each cluster's size and cost."""
    points_path = table_path(data_dir, "points")
    model_path = new_output_path(spark)
    jobs.learn_point_centres(spark, points_path, model_path, 12)
    return jobs.score_points(spark, points_path, model_path)


def point_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact three nearest neighbours of each point, excluding the point itself."""
    neighbours = nearest_others_in_plane(
        _load_finite_points(spark, data_dir), "point_id", 3
    )
    return neighbours.withColumnRenamed("neighbour_point_id", "neighbour_id")


def stream_moving_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-means over all points and return the nine final centroids."""
    return stream_centres(
        spark, table_pattern(data_dir, "points"), new_output_path(spark)
    ).wait()


def _load_finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.filter_finite_points(read_table(spark, data_dir, "points"))
