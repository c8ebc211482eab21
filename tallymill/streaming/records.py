"""Stateless streaming jobs that transform incoming records and append them to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallymill.jobs.employees import HIGH_SALARY
from tallymill.jobs.run import REJECTED_DIR, REJECTED_SCHEMA
from tallymill.operators.classify import knn_classify
from tallymill.operators.joins import join_prepared_lookup, deduplicate_lookup
from tallymill.plans.scratch import cached, materialize
from tallymill.plans.shaping import repartition_if_small
from tallymill.sources import tables
from tallymill.sources.bitmaps import parse_bitmaps
from tallymill.sources.files import empty_files, stream_files
from tallymill.sources.layouts import EMPLOYEE_WITH_TEXT_ID
from tallymill.sources.records import get_bad_records, get_valid_records
from tallymill.sources.text import load_lines
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.feed import AVAILABLE_NOW, Feed, Pace, start_foreach_batch

_EMPTY_FILES = "_empty_files"


def stream_high_earners(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    min_salary: int = HIGH_SALARY,
    pace: Pace = AVAILABLE_NOW,
) -> Feed:
    """Append high earners from incoming employee files to a table and quarantine malformed lines."""
    table = VersionedTable(
        spark, output, "emp_id string, dept_id string, salary bigint"
    )
    rejected_table = VersionedTable(spark, f"{output}/{REJECTED_DIR}", REJECTED_SCHEMA)

    def write_batch(parsed_df: DataFrame, version: int) -> None:
        with cached(
            parsed_df.filter(isnotnull("reason") | (col("salary") >= min_salary))
        ) as filtered_df:
            rejected_table.append(get_bad_records(filtered_df), version)
            table.append(get_valid_records(filtered_df), version)

    employees_df = EMPLOYEE_WITH_TEXT_ID.parse(load_lines(pace.reader(spark), source))
    return Feed(
        [start_foreach_batch(employees_df, table, write_batch, pace)],
        table,
        rejected_table,
    )


def stream_product_lookup(
    spark: SparkSession,
    source: str,
    codes: str,
    output: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> Feed:
    """Enrich a Parquet stream of products with code descriptions and append them to a table.

    ``known_code`` indicates whether the product's code exists in the static lookup table ``codes``.
    """
    schema = f"{tables.PRODUCTS_SCHEMA}, description string, known_code boolean"
    table = VersionedTable(spark, output, schema)
    lookup_df = materialize(
        deduplicate_lookup(spark.read.parquet(codes), "code", "description")
    )

    def write_batch(products_df: DataFrame, version: int) -> None:
        enriched_df = join_prepared_lookup(
            products_df, lookup_df, "code", "description", found="known_code"
        )
        table.append(enriched_df, version)

    stream_df = pace.reader(spark).schema(tables.PRODUCTS_SCHEMA).parquet(source)
    return Feed([start_foreach_batch(stream_df, table, write_batch, pace)], table)


def stream_digit_predictions(
    spark: SparkSession,
    source: str,
    train: str,
    output: str,
    *,
    k: int = 3,
    pace: Pace = AVAILABLE_NOW,
) -> Feed:
    """Classify incoming bitmap files by majority vote of their k nearest training bitmaps.

    ``train`` is a Parquet table of ``file_name`` and ``content``. Every input file produces a row,
    with a null prediction if its bitmap is invalid.
    """
    table = VersionedTable(spark, output, "test_file string, predicted int")
    train_df = materialize(
        get_valid_records(
            parse_bitmaps(repartition_if_small(spark.read.parquet(train)))
        )
    )

    def write_batch(files_df: DataFrame, version: int) -> None:
        # Spark's file source emits no rows for empty files, so find them by listing the directory.
        seen_empty_df = table.latest_attachment(_EMPTY_FILES, "file_name string")
        new_empty_df = (
            empty_files(spark, source).select("file_name").subtract(seen_empty_df)
        )
        attachments = {_EMPTY_FILES: seen_empty_df.union(new_empty_df)}
        with cached(
            parse_bitmaps(files_df).select("file_name", "features")
        ) as bitmaps_df:
            classified_df = knn_classify(train_df, bitmaps_df.dropna(), "file_name", k)
            file_names_df = bitmaps_df.select("file_name").union(new_empty_df)
            predictions_df = file_names_df.join(classified_df, "file_name", "left")
            table.append(
                predictions_df.withColumnRenamed("file_name", "test_file"),
                version,
                attachments,
            )

    stream_df = stream_files(pace.reader(spark), source)
    return Feed([start_foreach_batch(stream_df, table, write_batch, pace)], table)
