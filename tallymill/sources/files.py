"""Read folders of many small files as rows of ``file_name`` and ``content``.

Spark ignores files whose names start with ``_`` or ``.``. Such files are stored as
``file_name=<percent-encoded name>``, and the original name is restored on read.
"""

import math

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, substr, when
from pyspark.sql.streaming import DataStreamReader

from tallymill import storage
from tallymill.plans.shaping import estimated_bytes, create_local_df, task_slots
from tallymill.sources.text import NAME_PREFIX, percent_decode

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 128 << 10


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one row per file, including empty files.

    Partitions are coalesced by size, as Spark would otherwise start a task per 32 tiny files.
    """
    scan_df = _scan(spark.read, folder)
    listing = storage.list_folder(spark, folder)
    scan_cost_bytes = estimated_bytes(scan_df) + listing.entries * _FILE_OPEN_COST_BYTES
    num_partitions = max(
        task_slots(spark),
        math.ceil(scan_cost_bytes / spark._jconf.filesMaxPartitionBytes()),
    )
    return (
        _select_file_contents(scan_df)
        .unionByName(_build_empty_file_rows(spark, listing))
        .coalesce(num_partitions)
    )


def stream_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream files with the same schema as ``read_files``. Spark emits no rows for empty files."""
    return _select_file_contents(_scan(reader, folder))


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per empty file in a folder."""
    return _build_empty_file_rows(spark, storage.list_folder(spark, folder))


def _scan(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)


def _select_file_contents(scan_df: DataFrame) -> DataFrame:
    file_name = _decode_file_name(percent_decode("_metadata.file_name"))
    return scan_df.select(file_name, col("content").cast("string"))


def _build_empty_file_rows(spark: SparkSession, listing: storage.Listing) -> DataFrame:
    names_df = create_local_df(spark, {"name": listing.empty_files}, "name string")
    return names_df.select(_decode_file_name(col("name")), lit("").alias("content"))


def _decode_file_name(stored_name: Column) -> Column:
    decoded = percent_decode(substr(stored_name, lit(len(NAME_PREFIX) + 1)))
    return (
        when(stored_name.startswith(NAME_PREFIX), decoded)
        .otherwise(stored_name)
        .alias("file_name")
    )
