"""Global sorting and row numbering that never put a whole table or a hot key in one task."""

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallymill.arguments import ColumnOrName, Names, as_names
from tallymill.functions.text import join_fields
from tallymill.plans.scratch import checkpoint
from tallymill.plans.skew import find_hot_keys


def sort_by_key(df: DataFrame, keys: Names, as_text: bool = False) -> DataFrame:
    """Sort by the keys. With ``as_text``, sort bytewise by ``"k1,k2"``, so 10,0 precedes 2,0."""
    keys = as_names(keys)
    return df.orderBy(join_fields(keys, ",")) if as_text else df.orderBy(*keys)


def secondary_sort(
    df: DataFrame, keys: Names, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort so that each key's rows are contiguous and in the given order.

    Rows are range-partitioned on the keys and sort columns together, so a hot key, or even a run
    of identical rows, spans consecutive partitions instead of skewing one.
    """
    with_partition_id = df.withColumn("_source", spark_partition_id())
    return with_partition_id.orderBy(*as_names(keys), *order, "_source").drop("_source")


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Add a global 1-based row number in the given order. The result is sorted in that order."""
    return _number_by_range(df, [], order, name)


def number_within_groups(
    df: DataFrame, keys: Names, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number per group. Each group's output rows are contiguous and in order.

    Regular keys use a window function. Hot keys are numbered across many tasks and come last.
    """
    keys = as_names(keys)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _number_by_window(df, keys, order, name)
    hot_keys = broadcast(hot_keys.select(*(col(key).alias(f"_{key}") for key in keys)))
    regular_rows = _number_by_window(
        df.join(hot_keys, _null_safe_join_conditions(keys), "left_anti"),
        keys,
        order,
        name,
    )
    hot_rows = _number_by_range(
        df.join(hot_keys, _null_safe_join_conditions(keys), "left_semi"),
        keys,
        order,
        name,
    )
    return regular_rows.unionByName(hot_rows)


def _number_by_window(
    df: DataFrame, keys: list[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn(name, row_number().over(window).cast("bigint"))
    # The window has already sorted the rows this way, so the explicit sort adds no cost.
    return numbered.sortWithinPartitions(*keys, *order)


def _number_by_range(
    df: DataFrame, keys: list[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number rows by range-partitioning, then offsetting local positions by the preceding rows.

    The offset table has one row per partition plus one per group, so ``df`` must have few groups.
    """
    sorted_df = secondary_sort(df, keys, order).withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    # Range boundaries are resampled on every evaluation, and both uses below need the same ones.
    sorted_df = checkpoint(sorted_df)

    join_keys = [*keys, "_range"]
    offsets = _compute_partition_offsets(sorted_df, keys).withColumnsRenamed(
        {key: f"_{key}" for key in join_keys}
    )
    with_offsets = sorted_df.join(
        broadcast(offsets), _null_safe_join_conditions(join_keys)
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias(name)
    )


def _compute_partition_offsets(sorted_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the offset from ``_position`` to the row number for each group and partition."""
    runs = sorted_df.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    sorted_runs = runs.toArrow().sort_by("_first")
    offsets = []
    # Compare keys by repr because NaN equals itself in Spark but not in Python.
    for _, group_runs in groupby(
        sorted_runs.to_pylist(), lambda run: [repr(run[key]) for key in keys]
    ):
        preceding_rows = 0
        for run in group_runs:
            offsets.append(preceding_rows + 1 - run["_first"])
            preceding_rows += run["_rows"]
    table = sorted_runs.append_column("_shift", pa.array(offsets, pa.int64()))
    return sorted_df.sparkSession.createDataFrame(table)


def _null_safe_join_conditions(keys: list[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
