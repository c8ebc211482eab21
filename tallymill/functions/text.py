"""Splitting and joining delimited text. Quotes have no special meaning."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    replace,
    reverse,
    right,
    size,
    split,
    try_element_at,
    when,
)

from tallymill.arguments import ColumnOrName, as_column

# Space, tab, line feed, carriage return and form feed.
WHITESPACE = " \t\n\r\f"

# All characters from U+0000 through U+0020 (space).
_PADDING = "".join(map(chr, range(ord(" ") + 1)))


def split_all(text: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator, left to right, keeping all empty fields."""
    return split(text, re.escape(sep))


def split_fields(text: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator, left to right, and drop trailing empty fields.

    Leading and interior empty fields are preserved. An empty string yields one empty field, while
    a string containing only separators yields no fields.
    """
    fields = split_all(text, sep)
    last_non_empty = try_element_at(array_remove(fields, ""), lit(-1))
    num_fields = (
        size(fields) + 1 - array_position(reverse(fields), last_non_empty).cast("int")
    )
    truncated_fields = F.slice(fields, 1, coalesce(num_fields, lit(0)))
    return when(as_column(text).endswith(sep), truncated_fields).otherwise(fields)


def tokenize(text: ColumnOrName, delimiters: str = WHITESPACE) -> Column:
    """Split text on any of the delimiter characters and drop empty tokens."""
    # Splitting on a single character bypasses the regex engine.
    sep, *other_delimiters = delimiters
    for delimiter in other_delimiters:
        text = replace(text, lit(delimiter), lit(sep))
    return array_remove(split_all(text, sep), "")


def trim_field(text: ColumnOrName) -> Column:
    """Strip spaces and control characters (all up to U+0020) from both ends."""
    text = as_column(text)
    is_padded = (F.ascii(text) <= ord(" ")) | (F.ascii(right(text, lit(1))) <= ord(" "))
    return when(is_padded, btrim(text, lit(_PADDING))).otherwise(text)


def join_fields(fields: Sequence[ColumnOrName], sep: str) -> Column:
    """Concatenate values with a separator. Nulls become empty fields to preserve positions."""
    return concat_ws(
        sep, *(coalesce(as_column(field).cast("string"), lit("")) for field in fields)
    )
