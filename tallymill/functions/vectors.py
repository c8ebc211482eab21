"""Column expressions for numeric arrays."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    forall,
    lit,
    size,
    split,
    sqrt,
    when,
    zip_with,
)

from tallymill.arguments import ColumnOrName
from tallymill.functions.numbers import all_finite, is_finite

# The name of one vector column, or the names of several numeric columns.
Features = str | Sequence[str]


def as_vector(features: Features) -> Column:
    """Return the features as one vector column, or null where a scalar feature is not finite."""
    if isinstance(features, str):
        return col(features)
    return when(all_finite(features), array(*features).cast("array<double>"))


def vector_literal(values: Iterable[float]) -> Column:
    """A constant ``array<double>``, sent to the JVM in one call however long it is."""
    serialized = ",".join(repr(float(value)) for value in values)
    return array_remove(split(lit(serialized), ","), "").cast("array<double>")


def is_complete(vector: ColumnOrName, dimension: int) -> Column:
    """Return whether an array has exactly ``dimension`` elements, all non-null and finite."""
    elements_finite = forall(
        vector, lambda element: element.isNotNull() & is_finite(element)
    )
    return (size(vector) == dimension) & elements_finite


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two arrays, or null if their lengths differ."""
    diffs = zip_with(
        a, b, lambda left, right: left.cast("double") - right.cast("double")
    )
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
