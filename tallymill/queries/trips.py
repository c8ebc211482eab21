"""Queries on dispatch reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tallymill.functions.dates import WEEKDAYS, weekday_name
from tallymill.jobs import corrections, deliveries
from tallymill.jobs import trips as jobs
from tallymill.jobs.run import read_rejected
from tallymill.operators.aggregates import reduce_by_key
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.relational import replicate_rows
from tallymill.plans.scratch import create_scratch_path
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.archive import restore_delivery
from tallymill.sources.tables import read_table, table_path, table_pattern
from tallymill.streaming import totals

# Sentinel weekday for invalid reports, whose region must still appear in the output.
_UNKNOWN_DAY_INDEX = -1


def weekday_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips and vehicles by region and weekday from the dispatch files."""
    return jobs.weekday_trips(
        spark, restore_text_folder(spark, data_dir, "trips"), new_output_path(spark)
    )


def weekday_trips_tuples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday totals with their tuple-formatted output lines, allowing extra input fields."""
    return jobs.weekday_trip_tuples(
        spark, restore_text_folder(spark, data_dir, "trips"), new_output_path(spark)
    )


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dispatch files and return the quarantined lines with their rejection reasons."""
    output = new_output_path(spark)
    jobs.load_trips(spark, restore_text_folder(spark, data_dir, "trips"), output)
    return read_rejected(spark, output)


def merge_weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dispatch files into the stored totals by region and weekday."""
    source = restore_text_folder(spark, data_dir, "trips")
    history_path = table_path(data_dir, "daily_trips")
    return deliveries.merge_weekday_totals(
        spark, source, new_output_path(spark), history=history_path
    )


def merge_corrected_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries in order and return totals based on the latest version of each file."""
    archive = read_table(spark, data_dir, "dispatch_deliveries")
    totals_path = new_output_path(spark)
    for (delivery_no,) in (
        archive.select("delivery_no").distinct().orderBy("delivery_no").collect()
    ):
        source = create_scratch_path(spark, "delivery")
        restore_delivery(archive.filter(col("delivery_no") == delivery_no), source)
        corrections.merge_corrected_delivery(spark, source, totals_path, delivery_no)
    return corrections.open_corrected_totals_table(spark, totals_path).read()


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips and vehicles by region and weekday from the valid stored reports."""
    return jobs.total_by_weekday(
        jobs.filter_valid_reports(read_table(spark, data_dir, "daily_trips"))
    )


def region_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all seven weekdays per region, zero-filling days without valid reports."""
    reports = jobs.validate_reports(
        read_table(spark, data_dir, "daily_trips").dropna(subset="region")
    )
    day_index = when(isnull("reason"), weekday("date")).otherwise(_UNKNOWN_DAY_INDEX)
    reports_with_day = reports.withColumn("day", day_index)
    day_totals = reduce_by_key(
        reports_with_day, ["region", "day"], jobs.MEASURES, count="reports"
    )

    measures = ["reports", *jobs.MEASURES]
    weekday_map = map_from_entries(collect_list(struct("day", struct(*measures))))
    totals_by_region = day_totals.groupBy("region").agg(weekday_map.alias("week"))
    day_measures = try_element_at("week", col("day_index"))
    return replicate_rows(totals_by_region, len(WEEKDAYS), "day_index").select(
        "region",
        "day_index",
        weekday_name("day_index").alias("weekday"),
        *(coalesce(day_measures[name], lit(0)).alias(name) for name in measures),
    )


def busiest_weekday_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's weekday with the most trips, along with its trips per vehicle.

    Ties are broken by the earliest weekday.
    """
    day_totals = weekday_totals(spark, data_dir)
    weekday_order = array_position(lit(list(WEEKDAYS)), col("weekday"))
    busiest_days = top_k_per_group(
        day_totals, "region", [desc("trips"), weekday_order], 1
    ).drop("place")
    return busiest_days.withColumn("trips_per_vehicle", try_divide("trips", "vehicles"))


def stream_weekday_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the final totals by region and weekday."""
    source = table_pattern(data_dir, "daily_trips")
    return totals.stream_weekday_trips(spark, source, new_output_path(spark)).wait()
