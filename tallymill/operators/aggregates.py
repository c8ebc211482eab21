"""Grouped aggregations. All use map-side partial aggregation, so skewed keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    min_by,
    posexplode,
    product,
    struct,
    try_divide,
    when,
)

from tallymill.arguments import ColumnOrName, Names, as_column, as_names
from tallymill.functions.dates import WEEKDAYS, weekday_label
from tallymill.operators.relational import explode_field
from tallymill.plans.shaping import task_slots


def tag_count(
    df: DataFrame, tags: str, sep: str, item: str = "tag", count: str = "count"
) -> DataFrame:
    """Count the occurrences of each tag in a delimited column, including repeats within a row."""
    exploded = explode_field(df.select(tags), tags, sep, item)
    return exploded.groupBy(item).agg(F.count("*").alias(count))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Count ``occurrences`` per ``word``. Splitting on single spaces can produce empty words."""
    return tag_count(df, text, " ", "word", "occurrences")


def weekday_totals(
    df: DataFrame,
    keys: Names,
    date: str,
    measures: Names,
    labels: Sequence[str] = WEEKDAYS,
) -> DataFrame:
    """Sum each measure by key and ``weekday``."""
    grouped = df.groupBy(*as_names(keys), weekday_label(date, labels).alias("weekday"))
    return grouped.agg(
        *(F.sum(measure).alias(measure) for measure in as_names(measures))
    )


def group_mean(df: DataFrame, keys: Names, value: str) -> DataFrame:
    """Compute the count ``n`` and mean ``avg_<value>`` of the non-null values in each group."""
    return df.groupBy(*as_names(keys)).agg(
        F.count(value).alias("n"), avg(value).alias(f"avg_{value}")
    )


def partial_sums(df: DataFrame, keys: Names, values: Names) -> DataFrame:
    """Compute partial aggregates to store and merge: row count ``n`` and each ``<value>_sum``."""
    sums = (F.sum(value).alias(f"{value}_sum") for value in as_names(values))
    return df.groupBy(*as_names(keys)).agg(F.count("*").alias("n"), *sums)


def count_and_sum(value: str) -> list[Column]:
    """Return aggregate expressions for the non-null count ``n`` and the sum ``<value>_sum``."""
    return [F.count(value).alias("n"), F.sum(value).alias(f"{value}_sum")]


def merge_partial_means(partials: DataFrame, keys: Names, values: Names) -> DataFrame:
    """Roll ``partial_sums`` up to coarser keys: ``summaries``, ``n`` and each ``avg_<value>``.

    Sums are added before dividing, so each partial aggregate is weighted by its row count.
    """
    n = F.sum("n")
    means = [
        try_divide(F.sum(f"{v}_sum"), n).alias(f"avg_{v}") for v in as_names(values)
    ]
    return partials.groupBy(*as_names(keys)).agg(
        F.count("*").alias("summaries"), n.alias("n"), *means
    )


def reduce_by_key(
    df: DataFrame, keys: Names, values: Names, op: str = "sum", count: str | None = None
) -> DataFrame:
    """Compute the ``sum`` or ``product`` of each value column per key.

    ``count`` names an optional row count column. Products are doubles because they quickly overflow
    64-bit integers.
    """
    reducers = {"sum": F.sum, "product": _product}
    if op not in reducers:
        raise ValueError(f"op must be 'sum' or 'product', got {op!r}")
    count_exprs = [F.count("*").alias(count)] if count else []
    value_exprs = [reducers[op](value).alias(value) for value in as_names(values)]
    return df.groupBy(*as_names(keys)).agg(*count_exprs, *value_exprs)


def distinct_rows(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. ``copies`` names an optional row count column."""
    if copies is None:
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count("*").alias(copies))


def majority_vote(
    df: DataFrame, keys: Names, label: str, rank: ColumnOrName, max_k: int | None = None
) -> DataFrame:
    """Return each group's most frequent label, its ``votes`` and the group's ``total_votes``.

    Each row is one vote. Ties are broken by lowest ``rank``, then by smallest label. If ``max_k``
    is set, a result is returned for each ``k`` up to ``max_k``, using the rows ranked at most k.
    """
    keys = as_names(keys)
    by_label = df.groupBy(*keys, label)
    best_rank = F.min(rank).alias("_rank")
    if max_k is None:
        vote_counts = by_label.agg(F.count("*").alias("votes"), best_rank)
    else:
        counts = array(*(count_if(as_column(rank) <= k) for k in range(1, max_k + 1)))
        vote_counts = _explode_votes_by_k(
            by_label.agg(counts.alias("_counts"), best_rank), keys
        )
        keys = [*keys, "k"]
    return vote_counts.groupBy(*keys).agg(
        min_by(label, struct(-col("votes"), "_rank", label)).alias(label),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )


def _explode_votes_by_k(vote_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by the group keys, then explode ``_counts`` into rows of ``k`` and ``votes``."""
    # An explicit partition count stops AQE from coalescing small partitions that later fan out.
    by_group = vote_counts.repartition(task_slots(vote_counts.sparkSession), *keys)
    exploded = by_group.select("*", posexplode("_counts").alias("k", "votes")).drop(
        "_counts"
    )
    return exploded.filter(col("votes") > 0).withColumn("k", col("k") + 1)


def _product(value: str) -> Column:
    """Compute the product. A zero factor gives 0 even if the others overflow to infinity."""
    return when(bool_or(col(value) == 0), 0.0).otherwise(product(value))
