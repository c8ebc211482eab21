"""Incremental aggregation of delivered files into stored totals, without reprocessing history.

Files are identified by name and ingested at most once, so new content needs a new file name. A run
commits all new files in one table version, so an interruption never leaves a file partly applied.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from tallymill.functions.numbers import unordered_checksum
from tallymill.jobs import films, trips
from tallymill.jobs.run import (
    REJECTED_DIR,
    REJECTED_SCHEMA,
    require_disjoint_paths,
    require_no_bad_records,
)
from tallymill.plans.scratch import materialize
from tallymill.plans.skew import many_to_one_join
from tallymill.sources.layouts import RATING, TRIP
from tallymill.sources.records import (
    Layout,
    aggregate_with_errors,
    get_valid_records,
    split_valid_and_errors,
)
from tallymill.sources.text import read_file_metadata, read_lines_since
from tallymill.sources.versioned import KeyedTable

# Tracks each merged file's last seen metadata and a checksum of its ingested lines.
_LEDGER = "_ledger"
_LEDGER_SCHEMA = (
    "file_name string, bytes bigint, modified bigint, checksum decimal(38, 0)"
)

_log = logging.getLogger(__name__)


class RunningTotals:
    """A keyed table of running totals with a ledger of ingested files."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark = spark
        self.table = KeyedTable(
            spark, path, f"{schema}, outcome string, version int", keys
        )

    def start(self, totals: DataFrame) -> None:
        """Initialize the table with ``totals``, unless it is already initialized."""
        initial_totals = totals.withColumns(
            {"outcome": lit("unchanged"), "version": lit(0)}
        )
        self.table.replace(initial_totals, 0)

    def merge(
        self,
        source: str,
        layout: Layout,
        aggregate: Callable[[DataFrame], DataFrame],
        strict: bool = False,
    ) -> None:
        """Aggregate the records of new files in ``source`` and add them to the totals.

        Files older than the earliest new or modified file are skipped without being opened.
        """
        require_disjoint_paths(self.spark, [source], self.table.path)
        ledger = self.table.latest_attachment(_LEDGER, _LEDGER_SCHEMA)
        file_metadata = read_file_metadata(self.spark, source)
        known_checksums = ledger.select("file_name", struct("checksum").alias("known"))
        new_or_modified_files = file_metadata.join(
            ledger, file_metadata.columns, "left_anti"
        )
        pending_files = materialize(
            new_or_modified_files.join(known_checksums, "file_name", "left")
        )
        is_new = isnull("known")
        min_modified, has_new_files = pending_files.agg(
            F.min("modified"), bool_or(is_new)
        ).first()
        if min_modified is None:
            return

        parsed_df = layout.parse(read_lines_since(self.spark, source, min_modified))
        aggregated_df = aggregate_with_errors(
            parsed_df, ["file_name"], [unordered_checksum("line").alias("found")]
        )
        checksums, bad_records = split_valid_and_errors(materialize(aggregated_df))
        new_files = pending_files.filter(is_new).select("file_name")
        pending_files = pending_files.join(checksums, "file_name", "left")
        _warn_changed_files(pending_files.filter(~is_new))
        if not has_new_files:
            return
        bad_records = many_to_one_join(bad_records, new_files, "file_name")
        if strict:
            require_no_bad_records(bad_records)

        checksum = when(is_new, col("found")).otherwise(col("known.checksum"))
        entries = pending_files.select(*file_metadata.columns, checksum)
        ledger = ledger.join(
            pending_files.select("file_name"), "file_name", "left_anti"
        ).union(entries)
        new_records = many_to_one_join(
            get_valid_records(parsed_df), new_files, "file_name"
        )
        updated_totals = self.table.plus(materialize(aggregate(new_records)))
        version = max(self.table.latest(), 0) + 1
        outcome = when(col("was_stored"), "updated").otherwise("inserted")
        updated_totals = updated_totals.withColumns(
            {"outcome": outcome, "version": lit(version)}
        )
        self.table.upsert(
            updated_totals, version, {_LEDGER: ledger, REJECTED_DIR: bad_records}
        )

    def read(self) -> DataFrame:
        """Return the totals with the last merge's ``outcome``: inserted, updated or unchanged."""
        is_latest_version = col("version") == self.table.latest()
        outcome = when(is_latest_version, col("outcome")).otherwise("unchanged")
        return self.table.read().withColumn("outcome", outcome).drop("version")

    def rejected(self) -> DataFrame:
        """Return the rejected lines from all merged files."""
        return self.table.attachments(REJECTED_DIR, REJECTED_SCHEMA)


def merge_weekday_totals(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    history: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge new dispatch files into stored totals per region and weekday.

    A new table is initialized from ``history``, a Parquet table of historical reports.
    """
    totals = open_weekday_totals_table(spark, table)
    if history is not None:
        totals.start(
            trips.total_by_weekday(
                trips.filter_valid_reports(spark.read.parquet(history))
            )
        )
    totals.merge(source, TRIP, trips.total_by_weekday, strict)
    return totals.read().drop("outcome")


def merge_movie_means(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    history: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge new rating files into each movie's stored rating count and sum.

    A new table is initialized from ``history``, a Parquet table of historical ratings.
    """
    totals = open_movie_totals_table(spark, table)
    if history is not None:
        totals.start(films.rating_totals(spark.read.parquet(history)))
    totals.merge(source, RATING, films.rating_totals, strict)
    avg_rating = (col("rating_sum") / col("n")).alias("avg_rating")
    return totals.read().select("movie_id", "n", "rating_sum", avg_rating, "outcome")


def open_weekday_totals_table(spark: SparkSession, path: str) -> RunningTotals:
    """Open the table maintained by ``merge_weekday_totals``."""
    return RunningTotals(spark, path, trips.TOTALS_SCHEMA, trips.KEYS)


def open_movie_totals_table(spark: SparkSession, path: str) -> RunningTotals:
    """Open the table maintained by ``merge_movie_means``."""
    return RunningTotals(spark, path, films.RATING_TOTALS_SCHEMA, ["movie_id"])


def _warn_changed_files(known_files: DataFrame) -> None:
    changed_files = known_files.filter(~col("found").eqNullSafe(col("known.checksum")))
    for (file_name,) in changed_files.select("file_name").toLocalIterator():
        _log.warning(
            "%s has changed since it was merged, and is not added again", file_name
        )
