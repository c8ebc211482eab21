"""Equi-joins between two large DataFrames whose join keys may be skewed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from tallymill.arguments import Names, as_names
from tallymill.operators.aggregates import partial_sums
from tallymill.plans.skew import key_counts, many_to_many_join, many_to_one_join


def inner_join(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Return every matching pair of rows. Duplicate keys fan out, and null keys never match."""
    on = as_names(on)
    return many_to_many_join(left.dropna(subset=on), right.dropna(subset=on), on)


def join_audit(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Report join cardinality using only per-key row counts.

    Keys are grouped by ``match`` type: ``null_key``, ``left_only``, ``right_only``, ``single``
    right row or ``repeated`` right rows. Each type reports its number of ``keys``, ``left_rows``
    and ``right_rows``, and the ``joined_rows`` an inner join would produce.
    """
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    has_null = reduce(or_, map(isnull, as_names(on)))
    match_type = (
        when(has_null, "null_key")
        .when(right_rows == 0, "left_only")
        .when(left_rows == 0, "right_only")
        .when(right_rows == 1, "single")
        .otherwise("repeated")
    )
    by_match_type = key_counts(left, right, on).groupBy(match_type.alias("match"))
    return by_match_type.agg(
        count("*").alias("keys"),
        F.sum(left_rows).alias("left_rows"),
        F.sum(right_rows).alias("right_rows"),
        F.sum(when(has_null, 0).otherwise(left_rows * right_rows)).alias("joined_rows"),
    )


def lookup_join(
    left: DataFrame, lookup: DataFrame, on: Names, value: str, default: object = ""
) -> DataFrame:
    """Left join ``value`` from the lookup table, returning each left row exactly once.

    Missing or null values are replaced with ``default``.
    """
    return join_prepared_lookup(
        left, deduplicate_lookup(lookup, on, value), on, value, default
    )


def merge_lookup_join(
    left: DataFrame, lookup: DataFrame, on: Names, value: str, default: object = ""
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, so neither side has to fit in memory."""
    return join_prepared_lookup(
        left, deduplicate_lookup(lookup, on, value), on, value, default, merge=True
    )


def deduplicate_lookup(lookup: DataFrame, on: Names, value: str) -> DataFrame:
    """Deduplicate by key, keeping the maximum value so the result is independent of row order."""
    return lookup.groupBy(*as_names(on)).agg(F.max(value).alias(value))


def join_prepared_lookup(
    left: DataFrame,
    lookup: DataFrame,
    on: Names,
    value: str,
    default: object = "",
    found: str | None = None,
    merge: bool = False,
) -> DataFrame:
    """Run ``lookup_join`` against the output of ``deduplicate_lookup``, so it can be reused.

    ``found`` optionally names an output column that flags whether the key exists in the lookup.
    """
    joined = many_to_one_join(
        left, lookup.withColumn("_found", lit(True)), on, "left", merge
    )
    flag = [isnotnull("_found").alias(found)] if found else []
    return joined.select(
        *left.columns, coalesce(value, lit(default)).alias(value), *flag
    )


def join_aggregate(
    dim: DataFrame, facts: DataFrame, on: Names, value: str, default: float = 0.0
) -> DataFrame:
    """Add the count ``n`` and mean ``avg_<value>`` of matching non-null facts to each ``dim`` row.

    Facts are aggregated before the join, which reduces each hot key to a single row.
    """
    totals = partial_sums(facts.filter(isnotnull(value)), on, value)
    return join_totals(dim, totals, on, value, default)


def join_totals(
    dim: DataFrame, totals: DataFrame, on: Names, value: str, default: float = 0.0
) -> DataFrame:
    """Run ``join_aggregate`` on facts pre-aggregated to one row per key by ``partial_sums``."""
    mean = coalesce(try_divide(f"{value}_sum", "n"), lit(default))
    return dim.join(totals, as_names(on), "left").select(
        *dim.columns, coalesce("n", lit(0)).alias("n"), mean.alias(f"avg_{value}")
    )
