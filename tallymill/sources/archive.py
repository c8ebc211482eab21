"""Restore files from archive tables for use as job input.

Writes are distributed across tasks. Data is never collected to one node, regardless of file size.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from tallymill import storage
from tallymill.plans.shaping import repartition_if_small
from tallymill.sources.text import NAME_PREFIX

_SAFE_FILE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def restore_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line`` values as text to a new folder, partitioned by ``file_name``."""
    # Readers strip a byte-order mark (BOM) at the start of a file, so sort BOM-prefixed lines last.
    sorted_df = lines.sortWithinPartitions(
        "file_name", col("line").startswith("\ufeff")
    )
    sorted_df.select("file_name", "line").write.partitionBy("file_name").text(folder)


def restore_delivery(lines: DataFrame, folder: str) -> None:
    """Like ``restore_lines``, but skip null lines and restore all-null files as empty files."""
    restore_lines(lines.filter(isnotnull("line")), folder)
    line_counts = lines.groupBy("file_name").agg(count("line").alias("lines"))
    _write_file_rows(
        line_counts.filter(col("lines") == 0).withColumn("content", lit("")), folder
    )


def restore_files(files: DataFrame, folder: str) -> None:
    """Write rows of ``file_name`` and ``content`` to a new folder, one file per row.

    Spark's writers cannot set file names, so tasks write through the Arrow filesystem API. Task
    retries are idempotent: they write the same bytes to the same paths.
    """
    if storage.exists(files.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    _write_file_rows(repartition_if_small(files), folder)


def _write_file_rows(files: DataFrame, folder: str) -> None:
    file_system, root = FileSystem.from_uri(
        storage.arrow_uri(files.sparkSession, folder)
    )
    file_system.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{_encode_file_name(row['file_name'])}"
                with file_system.open_output_stream(path, compression=None) as out:
                    out.write(row["content"].encode())
            yield batch.select(["file_name"])

    written_df = files.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def _encode_file_name(name: str) -> str:
    return (
        name
        if _SAFE_FILE_NAME_PATTERN.fullmatch(name)
        else NAME_PREFIX + quote(name, safe="")
    )
