"""Read bitmap files as labelled feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from tallymill.functions.bitmaps import GRID_SIDE, grid_to_digits, label_from_name
from tallymill.plans.shaping import select_without_pushdown
from tallymill.sources.files import read_files


def parse_bitmaps(
    files: DataFrame,
    height: int = GRID_SIDE,
    width: int = GRID_SIDE,
    labelled: bool = True,
) -> DataFrame:
    """Parse ``file_name`` and ``content`` into ``label`` and ``features`` columns.

    ``features`` is a string of ``height * width`` digits. As with text records, ``line`` holds the
    raw text and ``reason`` is null for a valid file. Otherwise it is ``bad_grid`` for a malformed
    grid, or ``bad_label`` if ``labelled`` is set and the label cannot be parsed.
    """
    parsed_df = select_without_pushdown(
        files.withColumnRenamed("content", "line"),
        "*",
        label_from_name("file_name").alias("label"),
        grid_to_digits("line", height, width).alias("features"),
    )
    reason = when(isnull("features"), "bad_grid")
    if labelled:
        reason = reason.when(isnull("label"), "bad_label")
    return parsed_df.withColumn("reason", reason)


def read_bitmaps(
    spark: SparkSession,
    folder: str,
    height: int = GRID_SIDE,
    width: int = GRID_SIDE,
    labelled: bool = True,
) -> DataFrame:
    """Read and parse a folder with one bitmap in each file."""
    return parse_bitmaps(read_files(spark, folder), height, width, labelled)
