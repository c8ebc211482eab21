"""Helpers for size estimation and physical plan tuning."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    count,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.arguments import ColumnOrName
from tallymill.plans.settings import TASK_ROWS


class TableSize(NamedTuple):
    """The measured size of a table."""

    rows: int
    bytes: int


def task_slots(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, num_rows: float) -> int:
    """Return a task count that uses all cores and bounds the number of rows per task.

    Adaptive query execution (AQE) sizes partitions by compressed bytes before any fan-out, and
    only coalesces them.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / TASK_ROWS.get(spark)),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes, so no job is triggered."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size(df: DataFrame) -> TableSize:
    """Count the rows and bytes of a DataFrame of primitives, strings and numeric arrays."""
    row_bytes = lit(8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += 8 * coalesce(array_size(name), lit(0))
    num_rows, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return TableSize(num_rows, total_bytes or 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a join side is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs large enough to fill a file split for half the cores are returned unchanged, so large
    datasets are never shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if estimated_bytes(df) >= cores * spark._jconf.filesMaxPartitionBytes() / 2:
        return df
    return df.repartition(cores)


def select_without_pushdown(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown from downstream filters.

    Spark pushes a filter through a projection by inlining the expressions, so a line would be
    parsed again for each filtered field. Filters cannot be pushed below the generator added here.
    """
    return df.select(*columns).select(inline(array(struct("*"))))


def create_local_df(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame held in the JVM, so that reading it starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.table(dict(columns), schema=to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
