"""Jobs for digit bitmaps. Each ``<label>_<anything>`` file contains 32 lines of 32 digits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tallymill.arguments import require_positive
from tallymill.functions.bitmaps import digits_to_vector
from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.classify import (
    knn_error_sweep,
    prototype_classify,
    train_prototypes,
)
from tallymill.operators.relational import union_all
from tallymill.plans.scratch import checkpoint, materialize
from tallymill.sources.bitmaps import read_bitmaps
from tallymill.sources.outputs import write_key_value
from tallymill.sources.records import get_bad_records, get_valid_records


def error_sweep(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    *,
    max_k: int = 20,
    strict: bool = False,
) -> DataFrame:
    """Compute the k-NN classification error rate for each k from 1 to ``max_k``.

    Writes one integer percentage per line, ordered by k.
    """
    require_positive(max_k=max_k)
    with JobRun(spark, [train, test], output, strict) as run:
        train_df = run.store(read_bitmaps(spark, train))
        test_df = run.store(read_bitmaps(spark, test))
        error_rates = knn_error_sweep(train_df, test_df, "file_name", max_k)
        error_rates = checkpoint(error_rates.orderBy("k").limit(max_k))
        write_key_value(error_rates, output, "error_pct", None)
    return error_rates


def load_bitmaps(
    spark: SparkSession, train: str, test: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load training and test directories into one Parquet table of labelled vectors.

    Only valid files are written to the table. The result includes all files, with a ``valid`` flag.
    """
    with JobRun(spark, [train, test], output, strict) as run:
        datasets = [
            read_bitmaps(spark, path).select(lit(name).alias("dataset"), "*")
            for name, path in [("train", train), ("test", test)]
        ]
        bitmaps = materialize(union_all(*datasets))
        bitmaps = bitmaps.withColumn("features", digits_to_vector("features"))
        run.set_aside(get_bad_records(bitmaps))
        valid_df = write_table(get_valid_records(bitmaps), output)
    invalid_df = bitmaps.filter(isnotnull("reason")).select(*valid_df.columns)
    return union_all(
        valid_df.withColumn("valid", lit(True)),
        invalid_df.withColumn("valid", lit(False)),
    )


def train_digit_model(
    spark: SparkSession, train: str, model: str, *, strict: bool = False
) -> DataFrame:
    """Train a prototype classifier on a directory of labelled bitmaps and save it as Parquet."""
    with JobRun(spark, [train], model, strict) as run:
        return write_table(
            train_prototypes(run.store(read_bitmaps(spark, train))), model
        )


def predict_digits(
    spark: SparkSession, model: str, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Classify a directory of bitmaps with a saved model. File names do not need a label."""
    with JobRun(spark, [model, source], output, strict) as run:
        bitmaps = run.store(
            read_bitmaps(spark, source, labelled=False), ["file_name", "features"]
        )
        predictions = prototype_classify(
            spark.read.parquet(model), bitmaps, "file_name"
        )
        return write_table(predictions, output)
