"""Top-k operators. Each task keeps only its local top rows, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
)

from tallymill.arguments import ColumnOrName, Names, as_names, require_positive
from tallymill.functions.numbers import round_half_up
from tallymill.operators.aggregates import (
    count_and_sum,
    distinct_rows,
    merge_partial_means,
)
from tallymill.operators.joins import join_aggregate
from tallymill.operators.relational import explode_field, filter_contains

# Floating-point sums depend on addition order, so means equal to this many decimals count as ties.
TIE_DECIMALS = 9


def top_k(
    df: DataFrame, by: ColumnOrName, k: int, tie_break: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the k highest-scoring rows, with their 1-based rank as ``place``.

    Ties are broken by ascending ``tie_break`` values. Nulls rank last and duplicates are kept.
    """
    require_positive(k=k)
    order = [desc_nulls_last(by), *map(asc_nulls_last, tie_break)]
    top_rows = df.orderBy(*order).limit(k)
    # The k rows are in a single partition, so the generated ids are consecutive from 0.
    rank = (monotonically_increasing_id() + 1).cast("int").alias("place")
    return top_rows.coalesce(1).sortWithinPartitions(*order).select(rank, "*")


def top_k_distinct(
    df: DataFrame, by: str, k: int, tie_break: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the ``top_k`` rows after deduplication.

    Only rows with one of the k highest scores can qualify, so only those are shuffled for
    deduplication.
    """
    return top_k(distinct_rows(df.filter(is_top_k_score(df, by, k))), by, k, tie_break)


def is_top_k_score(df: DataFrame, by: str, k: int) -> Column:
    """Return a predicate that matches the k highest distinct scores in ``df``."""
    require_positive(k=k)
    scores = df.select(by).distinct().orderBy(desc_nulls_last(by)).take(k)
    threshold = scores[-1][by] if scores else None
    return lit(True) if threshold is None else col(by) >= threshold


def top_k_per_group(
    df: DataFrame, keys: Names, order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first k rows of each group, with their 1-based rank as ``place``.

    Each map task shuffles at most k rows per group, so hot keys do not cause skew.
    """
    require_positive(k=k)
    keys = as_names(keys)
    other_cols = [name for name in df.columns if name not in keys]
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark does not limit groups before the shuffle, so do it explicitly.
        with_partition_id = df.withColumn("_source", spark_partition_id())
        df = _top_k_by_window(with_partition_id, [*keys, "_source"], order, k).select(
            *df.columns
        )
    return _top_k_by_window(df, keys, order, k).select(*keys, "place", *other_cols)


def top_groups_by_mean(
    df: DataFrame,
    group: str,
    value: str,
    k: int,
    split_on: str | None = None,
    digits: int | None = None,
) -> DataFrame:
    """Return the top k groups by mean, as ``place``, the group column, ``n`` and ``avg_<value>``.

    With ``split_on``, the group column is split on that delimiter and a row counts towards each
    resulting group. ``digits`` rounds the mean after ranking. Ties are broken by ascending group key.
    """
    rows = df.select(group, value)
    if split_on is not None:
        rows = explode_field(rows, group, split_on, group)
    totals = rows.groupBy(group).agg(*count_and_sum(value))
    return top_groups_by_totals(totals, group, value, k, digits=digits)


def top_groups_by_totals(
    totals: DataFrame,
    group: str,
    value: str,
    k: int,
    split_on: str | None = None,
    digits: int | None = None,
) -> DataFrame:
    """Compute ``top_groups_by_mean`` from rows pre-aggregated per group with ``count_and_sum``."""
    mean_col = f"avg_{value}"
    if split_on is None:
        means = totals.withColumn(mean_col, try_divide(f"{value}_sum", "n"))
    else:
        means = merge_partial_means(
            explode_field(totals, group, split_on, group), group, value
        )
    ranked = top_k(
        means.select(group, "n", mean_col), F.round(mean_col, TIE_DECIMALS), k, [group]
    )
    return (
        ranked
        if digits is None
        else ranked.withColumn(mean_col, round_half_up(mean_col, digits))
    )


def top_rated(
    items: DataFrame, ratings: DataFrame, on: str, tags: str, substring: str, k: int
) -> DataFrame:
    """Return the top k items by mean ``rating`` among those whose tags contain ``substring``.

    Unrated items are ranked with a mean of 0.
    """
    candidates = filter_contains(items, tags, substring).drop(tags)
    return rank_by_avg_rating(join_aggregate(candidates, ratings, on, "rating"), on, k)


def rank_by_avg_rating(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top k rows by ``avg_rating``, rounding it to one decimal after ranking.

    Ties are broken by the smaller key.
    """
    ranked = top_k(df, "avg_rating", k, [key])
    return ranked.withColumn("avg_rating", round_half_up("avg_rating", 1))


def reverse_ranking(ranked: DataFrame) -> DataFrame:
    """Return a top-k result in reverse rank order, as a single partition."""
    return ranked.coalesce(1).sortWithinPartitions(desc("place"))


def _top_k_by_window(
    df: DataFrame, keys: list[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)
