"""Selection, projection and row expansion. None of these operators triggers a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, posexplode, sequence, size

from tallymill.arguments import ColumnOrName, as_column, require_positive
from tallymill.functions.text import split_fields


def select_where(
    df: DataFrame, predicate: Column, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Filter rows by a predicate and select the given columns. Duplicates are kept."""
    return df.filter(predicate).select(*columns)


def has_arity(fields: ColumnOrName, count: int, exact: bool = False) -> Column:
    """Check whether an array has at least ``count`` fields, or exactly that many if ``exact``."""
    return size(fields) == count if exact else size(fields) >= count


def filter_arity(
    df: DataFrame, fields: ColumnOrName, count: int, exact: bool = False
) -> DataFrame:
    """Keep records with at least ``count`` fields, or exactly that many if ``exact``."""
    return df.filter(has_arity(fields, count, exact))


def filter_contains(df: DataFrame, column: ColumnOrName, substring: str) -> DataFrame:
    """Filter rows by a case-sensitive substring match. This does not test list membership."""
    return df.filter(as_column(column).contains(substring))


def rekey(
    df: DataFrame, keys: Mapping[str, ColumnOrName], values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Derive named key and value columns from each row, and drop all other columns."""
    return df.select(
        *(as_column(value).alias(name) for name, value in {**keys, **values}.items())
    )


def explode_field(
    df: DataFrame, column: str, sep: str, output_col: str, position: str | None = None
) -> DataFrame:
    """Explode a delimited field into one row per token, using ``split_fields``.

    Duplicate tokens are kept. ``output_col`` holds the token and replaces ``column``. If given,
    ``position`` names a column for the token's zero-based index.
    """
    other_cols = [name for name in df.columns if name != column]
    tokens = split_fields(column, sep)
    if position is None:
        return df.select(*other_cols, explode(tokens).alias(output_col))
    return df.select(*other_cols, posexplode(tokens).alias(position, output_col))


def replicate_rows(df: DataFrame, n: int, index: str) -> DataFrame:
    """Replicate each row n times, numbering the copies from 0 to n - 1 in column ``index``."""
    require_positive(n=n)
    return df.withColumn(index, explode(sequence(lit(0), lit(n - 1))))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union all inputs by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), others, first)
