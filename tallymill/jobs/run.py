"""Shared batch job utilities: path validation and bad record handling."""

import logging
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull

from tallymill import storage
from tallymill.arguments import ColumnOrName
from tallymill.operators.relational import union_all
from tallymill.plans.scratch import materialize
from tallymill.sources.records import (
    get_bad_records,
    aggregate_with_errors,
    get_valid_records,
    split_valid_and_errors,
    select_with_errors,
)

# Spark ignores names starting with an underscore, so this can be nested in an output directory.
REJECTED_DIR = "_rejected"
REJECTED_SCHEMA = "file_name string, line string, reason string"

_log = logging.getLogger(__name__)


class BadRecordError(ValueError):
    """Raised when a job encounters a bad record in strict mode."""


class JobRun:
    """Context manager that validates a job's paths and quarantines its bad records.

    On entry, raises if the output overlaps an input, or if it already exists and ``replace`` is
    false. On successful exit, writes the quarantined records.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[str],
        output: str,
        strict: bool = False,
        replace: bool = True,
    ):
        self.spark = spark
        self.sources = sources
        self.output = output
        self.strict = strict
        self.replace = replace
        self._rejected: list[DataFrame] = []

    def __enter__(self) -> Self:
        require_disjoint_paths(self.spark, self.sources, self.output)
        if not self.replace and storage.exists(self.spark, self.output):
            raise FileExistsError(f"{self.output} already exists")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None or not self._rejected:
            return
        path = f"{self.output.rstrip('/')}/{REJECTED_DIR}"
        observation = Observation()
        rejected_df = union_all(*self._rejected).observe(
            observation, count("*").alias("records")
        )
        storage.save(rejected_df, path, "parquet", "overwrite")
        if observation.get["records"]:
            _log.warning(
                "bad records set aside in %s: %d", path, observation.get["records"]
            )

    def accept(self, parsed_df: DataFrame) -> DataFrame:
        """Return valid records without materializing them, for jobs that cannot reduce the data.

        Bad records are quarantined in a separate scan of the input.
        """
        self.set_aside(get_bad_records(parsed_df))
        return get_valid_records(parsed_df)

    def store(
        self,
        parsed_df: DataFrame,
        columns: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Filter and project valid records, materializing them together with the bad records."""
        if where is not None:
            parsed_df = parsed_df.filter(where | isnotnull("reason"))
        return self._stored(select_with_errors(parsed_df, columns))

    def combine(
        self, parsed_df: DataFrame, keys: Sequence[ColumnOrName], *measures: Column
    ) -> DataFrame:
        """Aggregate valid records, materializing the result and the bad records in one pass."""
        return self._stored(aggregate_with_errors(parsed_df, keys, measures))

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Queue bad records for quarantine on exit. In strict mode, fail fast if there are any."""
        if self.strict:
            require_no_bad_records(rejected_df)
        self._rejected.append(rejected_df)

    def _stored(self, df: DataFrame) -> DataFrame:
        valid_df, rejected_df = split_valid_and_errors(materialize(df))
        self.set_aside(rejected_df)
        return valid_df


def require_disjoint_paths(
    spark: SparkSession, sources: Sequence[str], output: str
) -> None:
    """Raise if the output equals, contains or is inside an input, which writing would corrupt."""
    output_prefix = storage.qualify_path(spark, output).rstrip("/") + "/"
    for source in sources:
        for path in list(storage.matching(spark, source)) or [
            storage.qualify_path(spark, source)
        ]:
            source_prefix = path.rstrip("/") + "/"
            if source_prefix.startswith(output_prefix) or output_prefix.startswith(
                source_prefix
            ):
                raise ValueError(f"the output {output} overlaps {source}")


def require_no_bad_records(rejected_df: DataFrame) -> None:
    """Raise ``BadRecordError`` for the first bad record found."""
    row = rejected_df.first()
    if row is not None:
        raise BadRecordError(f"{row.reason} in {row.file_name}: {row.line!r}")


def is_finished(spark: SparkSession, output: str) -> bool:
    """Return whether both the output and the rejected records, written last, are committed."""
    return all(
        storage.is_committed(spark, path)
        for path in (output, f"{output}/{REJECTED_DIR}")
    )


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``file_name``, ``line`` and ``reason`` of a job's rejected records."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{output}/{REJECTED_DIR}/part-*")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    storage.save(df, path, "parquet", "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
