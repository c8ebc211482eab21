"""File system utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"

# Write option that forces a success marker even on clusters that disable markers.
_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Name prefixes of the files and directories left behind by an interrupted write.
_PARTIAL_WRITE_PREFIXES = ("part-", "_temporary", ".spark-staging")


class Listing(NamedTuple):
    """A directory's entry count and the names of its non-hidden, zero-byte files."""

    entries: int
    empty_files: list[str]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow file system URI, for tasks that open files directly."""
    return re.sub(r"^s3[an]:", "s3:", quote(qualify_path(spark, path), safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the success marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def matching(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return a lazy iterator over the absolute paths matching a glob, in reverse name order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return (statuses[i].getPath().toString() for i in reversed(range(len(statuses))))


def list_folder(spark: SparkSession, pattern: str) -> Listing:
    """Count entries and find empty files across the files or directories matching a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    entry_count, empty_names = 0, []
    for match in file_system.globStatus(hadoop_path) or []:
        statuses = file_system.listStatus(match.getPath())
        empty_statuses = (
            statuses[i]
            for i, size in enumerate(_get_file_sizes(spark, statuses))
            if not size
        )
        empty_names += [
            status.getPath().getName() for status in empty_statuses if status.isFile()
        ]
        entry_count += len(statuses)
    return Listing(
        entry_count, [name for name in empty_names if not name.startswith(("_", "."))]
    )


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small metadata file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small metadata file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def save(df: DataFrame, path: str, file_format: str, mode: str) -> None:
    """Write a DataFrame with a success marker, refusing to overwrite anything but job output.

    This makes a mistyped output path fail the job instead of deleting unrelated files.
    """
    spark = df.sparkSession
    if mode == "overwrite" and exists(spark, path) and not is_committed(spark, path):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        if not all(name.startswith(_PARTIAL_WRITE_PREFIXES) for name in names):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier job"
            )
    df.write.format(file_format).mode(mode).option(
        _SUCCESS_MARKER_CONF_KEY, "true"
    ).save(path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new directory that Hadoop deletes when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{parent}/{name} already exists")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def _get_file_sizes(spark: SparkSession, listed: JavaObject) -> list[int]:
    """Collect file sizes in the JVM, since a Py4J call per entry is slower than reading the files."""
    commons = spark._jvm.org.apache.commons.collections4
    get_length = commons.TransformerUtils.invokerTransformer("getLen")
    lengths = commons.CollectionUtils.collect(
        commons.IteratorUtils.getIterator(listed), get_length
    )
    return json.loads(lengths.toString())


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
