"""Queries on handwritten digits. Unlabelled or incomplete bitmaps are skipped unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tallymill.jobs import digits as jobs
from tallymill.jobs.run import write_table
from tallymill.operators import classify, scaling
from tallymill.operators.aggregates import majority_vote
from tallymill.operators.clustering import assign_clusters, learn_centres
from tallymill.operators.neighbours import approximate_nearest_others, knn_join
from tallymill.plans.scratch import cached, materialize
from tallymill.plans.shaping import create_empty_df, repartition_if_small
from tallymill.queries.inputs import restore_bitmap_folder, new_output_path
from tallymill.sources.bitmaps import parse_bitmaps
from tallymill.sources.records import get_valid_records
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming import records


def digit_error_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-NN error rate on the test files for each k from 1 to 20."""
    return jobs.error_sweep(
        spark, *_restore_bitmap_folders(spark, data_dir), new_output_path(spark)
    )


def load_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all training and test files as labelled vectors, flagging invalid ones."""
    return jobs.load_bitmaps(
        spark, *_restore_bitmap_folders(spark, data_dir), new_output_path(spark)
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature of the training bitmaps to the range [0, 1]."""
    scaled = scaling.min_max_scale(_load_train(spark, data_dir), "features")
    return scaled.withColumnRenamed("features", "scaled")


def scale_by_stored_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the training feature ranges, then use them to scale the test bitmaps."""
    ranges = scaling.feature_ranges(_load_train(spark, data_dir), "features")
    stored_ranges = write_table(ranges, new_output_path(spark))
    test = _load_test(spark, data_dir).filter(lit(not stored_ranges.isEmpty()))
    scaled = scaling.scale_by_ranges(test, "features", stored_ranges)
    return scaled.withColumnsRenamed({"file_name": "test_file", "features": "scaled"})


def digit_leave_one_out_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out error rate on the training set for each k from 1 to 20."""
    return classify.leave_one_out_sweep(_load_train(spark, data_dir), "file_name")


def digit_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 20 nearest training bitmaps for each test bitmap."""
    train = _load_train(spark, data_dir).toDF("train_file", "train_label", "features")
    test = _load_test(spark, data_dir).select(
        col("file_name").alias("test_file"), "features"
    )
    return knn_join(test, train, 20, "test_file", "train_file")


def digit_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test bitmap by majority vote of its five nearest training bitmaps."""
    return _classify_with_knn(spark, data_dir, 5).withColumnRenamed(
        "file_name", "test_file"
    )


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the k-NN classifier with k=3."""
    return classify.confusion_matrix(_classify_with_knn(spark, data_dir, 3))


def digit_nearest_centre_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test bitmap by its nearest class centroid, as a cheap baseline."""
    return _predict_with_model(
        spark, data_dir, materialize(classify.label_means(_load_train(spark, data_dir)))
    )


def digit_classifier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a compact prototype model, then classify each test bitmap."""
    model = write_table(
        classify.train_prototypes(_load_train(spark, data_dir)), new_output_path(spark)
    )
    return _predict_with_model(spark, data_dir, model).drop("distance")


def digit_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training bitmaps into 20 clusters and label each with its most frequent digit."""
    with cached(_load_train(spark, data_dir)) as train:
        centroids = learn_centres(train, "features", 20, min_gain=0.02)
        if not len(centroids):
            return create_empty_df(
                spark, "file_name string, label int, cluster int, cluster_label int"
            )
        clustered = assign_clusters(train, "features", centroids)
        assignments = materialize(clustered.select("file_name", "label", "cluster"))
    votes = majority_vote(assignments, "cluster", "label", rank="label")
    labels = votes.select("cluster", col("label").alias("cluster_label"))
    return assignments.join(broadcast(labels), "cluster").select(
        *assignments.columns, "cluster_label"
    )


def approx_digit_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each training bitmap, with high recall."""
    neighbours = approximate_nearest_others(
        _load_train(spark, data_dir).drop("label"), "file_name", 5
    )
    return neighbours.withColumnRenamed("neighbour_file_name", "neighbour_file")


def stream_digit_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all test files, including invalid ones, and return the final predictions table."""
    source = restore_bitmap_folder(spark, data_dir, "test_bitmaps")
    train_path = table_path(data_dir, "train_bitmaps")
    return records.stream_digit_predictions(
        spark, source, train_path, new_output_path(spark)
    ).wait()


def _restore_bitmap_folders(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        restore_bitmap_folder(spark, data_dir, table)
        for table in ("train_bitmaps", "test_bitmaps")
    ]


def _load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(
        parse_bitmaps(
            repartition_if_small(read_table(spark, data_dir, "train_bitmaps"))
        )
    )


def _load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(parse_bitmaps(read_table(spark, data_dir, "test_bitmaps")))


def _classify_with_knn(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return classify.knn_classify(
        _load_train(spark, data_dir), _load_test(spark, data_dir), "file_name", k
    )


def _predict_with_model(
    spark: SparkSession, data_dir: str, model: DataFrame
) -> DataFrame:
    predictions = classify.prototype_classify(
        model, _load_test(spark, data_dir), "file_name"
    )
    return predictions.withColumnRenamed("file_name", "test_file")
