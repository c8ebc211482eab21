"""Jobs for dispatch files with lines in the format ``region,month/day/year,vehicles,trips``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, when

from tallymill.functions.dates import parse_mdy, weekday_label
from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.aggregates import weekday_totals
from tallymill.operators.ordering import sort_by_key
from tallymill.plans.shaping import select_without_pushdown
from tallymill.sources.layouts import TRIP
from tallymill.sources.outputs import read_tuples, write_key_value, write_tuples

KEYS = ["region", "weekday"]
MEASURES = ["trips", "vehicles"]
TOTALS_SCHEMA = "region string, weekday string, trips bigint, vehicles bigint"


def weekday_trips(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Sum trips and vehicles by region and weekday.

    Writes ``region,weekday<TAB>trips,vehicles`` sorted by key in byte order. Lines without exactly
    four fields are skipped.
    """
    with JobRun(spark, [source], output, strict) as run:
        reports = replace(TRIP, skip_miscounted=True).read(spark, source)
        totals = run.combine(reports, region_weekday_keys(), *sum_measures())
        write_key_value(sort_by_key(totals, KEYS, as_text=True), output, KEYS, MEASURES)
    return totals


def weekday_trip_tuples(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write totals to a new directory as ``((region,weekday),(trips,vehicles))`` lines.

    Input lines may have extra fields. Lines with fewer than four fields are rejected.
    """
    template = "(({region},{weekday}),({trips},{vehicles}))"
    with JobRun(spark, [source], output, strict, replace=False) as run:
        reports = replace(TRIP, exact=False).read(spark, source)
        write_tuples(
            run.combine(reports, region_weekday_keys(), *sum_measures()),
            output,
            template,
        )
    return read_tuples(spark, output, template, TOTALS_SCHEMA)


def load_trips(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load dispatch files into a Parquet table with parsed dates, quarantining bad records."""
    with JobRun(spark, [source], output, strict) as run:
        return write_table(run.accept(TRIP.read(spark, source)), output)


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add a parsed ``date`` and a rejection ``reason``, which is null for valid reports."""
    parsed_df = select_without_pushdown(
        reports, "*", parse_mdy("trip_date").alias("date")
    )
    has_null = greatest(*map(isnull, ["region", "trip_date", *MEASURES]))
    reason = when(has_null, "missing_value").when(isnull("date"), "bad_date")
    return parsed_df.withColumn("reason", reason)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have all required values and a valid ``date``."""
    return validate_reports(reports).filter(isnull("reason")).drop("reason")


def total_by_weekday(reports: DataFrame) -> DataFrame:
    """Sum trips and vehicles by region and the weekday of ``date``."""
    return weekday_totals(reports, "region", "date", MEASURES)


def region_weekday_keys() -> list[Column]:
    """Return the grouping keys: region and the weekday of ``date``."""
    return [col("region"), weekday_label("date").alias("weekday")]


def sum_measures() -> list[Column]:
    """Return aggregate expressions that sum trips and vehicles."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]
