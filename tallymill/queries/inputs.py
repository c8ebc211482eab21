"""Prepare input and output paths for running jobs on the files archived in a data directory.

The ``input_lines`` table has one row per line of each text file. The bitmap tables have one row
per file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.plans.scratch import create_scratch_path
from tallymill.sources.archive import restore_files, restore_lines
from tallymill.sources.tables import read_table


def read_archived_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the ``file_name`` and ``line`` rows of one archived folder."""
    archive = read_table(spark, data_dir, "input_lines")
    return archive.filter(col("folder") == folder).drop("folder")


def restore_text_folder(
    spark: SparkSession, data_dir: str, folder: str, file_filter: Column | None = None
) -> str:
    """Restore an archived folder, optionally filtered on ``file_name``, and return its path."""
    lines = read_archived_lines(spark, data_dir, folder)
    path = create_scratch_path(spark, folder)
    restore_lines(lines if file_filter is None else lines.filter(file_filter), path)
    return path


def restore_bitmap_folder(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore a bitmap table as a folder with one file per row and return its path."""
    path = create_scratch_path(spark, table_name)
    restore_files(read_table(spark, data_dir, table_name), path)
    return path


def new_output_path(spark: SparkSession) -> str:
    """Return a scratch output path that does not exist yet."""
    return create_scratch_path(spark, "output")
