"""Read text files as rows of ``file_name`` and ``line``.

A file too large for one task to write may be stored as a ``file_name=<name>`` partition directory,
as produced by ``partitionBy("file_name")``. Its part files are read as one logical file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    lit,
    replace,
    size,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymill.arguments import ColumnOrName, as_column

NAME_PREFIX = "file_name="

_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files or folders as one row per line, skipping names that start with ``_`` or ``.``.

    A filter on ``file_name`` prunes whole files before they are opened.
    """
    return load_lines(spark.read, paths if isinstance(paths, str) else list(paths))


def load_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Like ``read_lines``, but use a preconfigured batch or streaming reader."""
    return _scan_with_file_name(
        reader.format("text"), paths, "value"
    ).withColumnRenamed("value", "line")


def read_lines_since(spark: SparkSession, path: str, since_micros: int) -> DataFrame:
    """Read lines from files modified at or after epoch ``since_micros``, pruning older files."""
    scan_df = _scan_with_file_name(
        spark.read.format("text"), path, "value", _MODIFICATION_TIME_COLUMN
    )
    recent_df = scan_df.filter(
        col("file_modification_time") >= timestamp_micros(lit(since_micros))
    )
    return recent_df.select("file_name", col("value").alias("line"))


def read_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``bytes`` and ``modified`` (epoch microseconds) per non-empty file.

    No files are opened. A partition directory uses the modification time of its oldest part file.
    """
    part_files = _scan_with_file_name(
        spark.read.format("binaryFile"), path, "length", _MODIFICATION_TIME_COLUMN
    )
    modified = unix_micros(F.min("file_modification_time")).alias("modified")
    return part_files.groupBy("file_name").agg(F.sum("length").alias("bytes"), modified)


def percent_decode(name: ColumnOrName) -> Column:
    """Decode a percent-encoded name, preserving literal plus signs."""
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(contains(name, lit("%")), decoded).otherwise(as_column(name))


def route_by_filename(
    lines: DataFrame,
    rules: Mapping[str, str],
    default: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Add a ``relation`` column based on file name, for folders with multiple record types.

    ``rules`` maps a file name substring (or the full name if ``exact``) to a relation. The first
    match wins. Unmatched files get ``default``, or are dropped if it is None.
    """
    file_name = col("file_name")
    matches = [
        when(file_name == pattern if exact else file_name.contains(pattern), relation)
        for pattern, relation in rules.items()
    ]
    routed_df = lines.withColumn("relation", coalesce(*matches, lit(default)))
    return routed_df.filter(col("relation").isNotNull())


def route_by_arity(
    records: DataFrame, fields_col: str, rules: Mapping[int, str]
) -> DataFrame:
    """Add a ``relation`` column based on field count. It is null if no rule matches."""
    matches = [
        when(size(fields_col) == count, relation) for count, relation in rules.items()
    ]
    return records.withColumn("relation", coalesce(*matches))


def _scan_with_file_name(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], *columns: str
) -> DataFrame:
    """Load ``columns`` plus ``file_name``, taken from the partition column or file metadata."""
    scan_df = reader.load(paths)
    if "file_name" not in scan_df.columns:
        return scan_df.select(
            percent_decode("_metadata.file_name").alias("file_name"), *columns
        )
    if dict(scan_df.dtypes)["file_name"] != "string":
        # Partition type inference parsed the names as numbers or dates (e.g. 007). Force strings.
        schema = StructType([*scan_df.drop("file_name").schema]).add(
            "file_name", "string"
        )
        scan_df = reader.schema(schema).load(paths)
    return scan_df.select(coalesce("file_name", lit("")).alias("file_name"), *columns)
