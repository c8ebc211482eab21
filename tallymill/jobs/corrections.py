"""Incremental dispatch totals where a redelivered file supersedes its previous version.

Per-file contributions are stored alongside the totals. A new file version adds its contribution
and retracts the old one, so earlier deliveries never need to be reread. The totals are committed
atomically with a ledger that identifies each file's active contribution. Contributions orphaned
by an interrupted merge are not referenced by any ledger and are ignored.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallymill.jobs import trips
from tallymill.jobs.run import (
    REJECTED_DIR,
    REJECTED_SCHEMA,
    require_disjoint_paths,
    require_no_bad_records,
)
from tallymill.operators.aggregates import reduce_by_key
from tallymill.plans.scratch import materialize
from tallymill.plans.skew import many_to_one_join
from tallymill.sources.files import empty_files
from tallymill.sources.layouts import TRIP
from tallymill.sources.records import aggregate_with_errors, split_valid_and_errors
from tallymill.sources.text import read_file_metadata
from tallymill.sources.versioned import KeyedTable, VersionedTable

_MEASURES = ["reports", *trips.MEASURES]
_TOTALS_SCHEMA = (
    "region string, weekday string, reports bigint, trips bigint, vehicles bigint"
)
_CONTRIBUTIONS_SCHEMA = f"file_name string, merge_id string, {_TOTALS_SCHEMA}"

_LEDGER = "_ledger"
_LEDGER_SCHEMA = "file_name string, delivery_no bigint, merge_id string"


def merge_corrected_delivery(
    spark: SparkSession,
    source: str,
    table: str,
    delivery_no: int,
    *,
    strict: bool = False,
) -> DataFrame:
    """Merge a numbered delivery of dispatch files into stored totals per region and weekday.

    For each file, only the version from the highest-numbered delivery is used, even if it is empty
    or entirely invalid. Merges are idempotent. Keys with no remaining reports are deleted.
    """
    require_disjoint_paths(spark, [source], table)
    totals_table = open_corrected_totals_table(spark, table)
    ledger = totals_table.latest_attachment(_LEDGER, _LEDGER_SCHEMA)
    non_empty_df = read_file_metadata(spark, source)
    empty_df = empty_files(spark, source)
    delivered_files = non_empty_df.select("file_name").union(
        empty_df.select("file_name")
    )
    up_to_date_files = ledger.filter(col("delivery_no") >= delivery_no).select(
        "file_name"
    )
    pending_files = materialize(delivered_files.subtract(up_to_date_files))
    if pending_files.isEmpty():
        return totals_table.read()

    group_keys = ["file_name", *trips.region_weekday_keys()]
    measures = [count("*").alias("reports"), *trips.sum_measures()]
    aggregated_df = materialize(
        aggregate_with_errors(TRIP.read(spark, source), group_keys, measures)
    )
    additions, bad_records = (
        many_to_one_join(df, pending_files, "file_name")
        for df in split_valid_and_errors(aggregated_df)
    )
    if strict:
        require_no_bad_records(bad_records)

    contributions = VersionedTable(spark, f"{table}/_shares", _CONTRIBUTIONS_SCHEMA)
    old_entries = ledger.join(pending_files, "file_name", "left_semi")
    retractions = contributions.read().join(
        old_entries, ["file_name", "merge_id"], "left_semi"
    )
    changes = additions.select(*trips.KEYS, *_MEASURES).union(
        retractions.select(*trips.KEYS, *(-col(measure) for measure in _MEASURES))
    )
    deltas = materialize(reduce_by_key(changes, trips.KEYS, _MEASURES))

    merge_id = lit(uuid.uuid4().hex)
    contributions.append(
        additions.withColumn("merge_id", merge_id), contributions.latest() + 1
    )
    new_entries = pending_files.select("file_name", lit(delivery_no), merge_id)
    attachments = {
        _LEDGER: ledger.join(pending_files, "file_name", "left_anti").union(
            new_entries
        ),
        REJECTED_DIR: bad_records,
    }
    totals_table.upsert(
        totals_table.plus(deltas), max(totals_table.latest(), 0) + 1, attachments
    )
    return totals_table.read()


def open_corrected_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by ``merge_corrected_delivery``."""
    return KeyedTable(spark, path, _TOTALS_SCHEMA, trips.KEYS, exists="reports > 0")


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the rejected lines from every file version merged into the corrected totals table."""
    return open_corrected_totals_table(spark, path).attachments(
        REJECTED_DIR, REJECTED_SCHEMA
    )
