"""Argument normalization and validation shared by functions and operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Normalize a column or column name to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_positive(**counts: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, count in counts.items():
        if count < 1:
            raise ValueError(f"{name} must be at least 1, got {count}")
