"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tallymill.arguments import Names, as_names

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# A frequent-items sketch that tracks m items has a maximum error of 3.5 / m of the total count.
_FREQUENT_ITEMS_ERROR = 3.5

# 2**14 registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14


def frequent_items(df: DataFrame, item: str, share: float, error: float) -> DataFrame:
    """Return items in at least the fraction ``share`` of rows, with ``estimate`` and ``total``.

    Estimates are within ``error`` times the total, and no item with a frequency below
    ``share - error`` is returned. These bounds are deterministic. Rare items are never shuffled.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, got error {error} and share {share}"
        )
    capacity = lit(math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2)))
    cutoff = share - error / 2

    items = df.select(item).filter(isnotnull(item))
    agg_exprs = [
        call_function("approx_top_k_accumulate", col(item), capacity).alias("sketch"),
        count("*").alias("total"),
    ]
    sketches = items.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(*agg_exprs)
    # Spark's merge fails on a partition with no sketches, so move the few partial sketches to a
    # single partition and always include an empty sketch.
    sketches = sketches.select("sketch", "total").union(items.limit(0).agg(*agg_exprs))
    merged = sketches.repartition(1).agg(
        call_function("approx_top_k_combine", col("sketch"), capacity).alias("sketch"),
        F.sum("total").alias("total"),
    )
    max_items = lit(math.ceil(1 / (share - error)))
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), least(max_items, capacity)
    )
    estimates = merged.select(inline(top_items).alias(item, "estimate"), "total")
    return estimates.filter(col("estimate") >= cutoff * col("total"))


def distinct_estimate(value: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the distinct count of integers or strings."""
    return hll_sketch_estimate(hll_sketch_agg(value, _LOG_REGISTERS))


def percentile_cutoffs(
    df: DataFrame,
    keys: Names,
    value: str,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the approximate percentile ``cutoff`` and group size ``n`` per group and ``pct``.

    Each cutoff is an actual value from the group, with a rank error of at most ``rank_error * n``.
    """
    fractions = [percent / 100 for percent in percents]
    grouped = df.groupBy(*as_names(keys)).agg(
        count(value).alias("n"),
        percentile_approx(value, fractions, math.ceil(1 / rank_error)).alias("cutoffs"),
    )
    pairs = inline(arrays_zip(lit(list(percents)), "cutoffs")).alias("pct", "cutoff")
    return grouped.select("*", pairs).select(*as_names(keys), "pct", "n", "cutoff")
