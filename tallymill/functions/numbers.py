"""Strict number parsing, rounding rules and overflow-checked arithmetic."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    raise_error,
    try_divide,
    try_multiply,
    try_sum,
    when,
    xxhash64,
)

from tallymill.arguments import ColumnOrName, as_column

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_OVERFLOW = "arithmetic overflow: the result does not fit in 64 bits"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(as_column(value).cast("double")) < math.inf


def all_finite(values: Sequence[ColumnOrName]) -> Column:
    """Return true if none of the values is null, NaN or infinite."""
    return reduce(and_, map(is_finite, values))


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as an ``int``, ``bigint`` or finite ``double``, or return null if it is invalid.

    Stricter than a cast, which also accepts padding, ``NaN``, ``1.5d`` and hexadecimal.
    """
    text = as_column(text)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if data_type == "double":
        value = when(text.rlike(_DECIMAL), text.try_cast(data_type))
        return when(is_finite(value), value)
    raise ValueError(f"cannot parse text as {data_type}")


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round with ties towards positive infinity: -0.25 rounds to -0.2, not -0.3."""
    scale = 10.0**decimals
    value = as_column(value)
    may_have_fraction = F.abs(value * scale) < 2.0**52
    return when(may_have_fraction, floor(value * scale + 0.5) / scale).otherwise(value)


def truncated_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a truncated percentage using doubles. Floating-point error gives 28 for 29/100."""
    return (try_divide(numerator, denominator) * 100).cast("int")


def checked_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two non-null values. Overflow fails the job regardless of ANSI mode."""
    return coalesce(try_multiply(left, right), raise_error(_OVERFLOW))


def checked_sum(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group. Overflow fails the job regardless of ANSI mode."""
    return coalesce(try_sum(value), raise_error(_OVERFLOW))


def unordered_checksum(*columns: ColumnOrName) -> Column:
    """Aggregate rows into an order-independent checksum. Duplicate rows affect the result."""
    return F.sum(xxhash64(*columns).cast("decimal(28, 0)"))
