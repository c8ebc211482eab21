"""Parsing for bitmaps stored as digit grids, one per file, with the label in the file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tallymill.arguments import ColumnOrName, as_column

GRID_SIDE = 32


def label_from_name(file_name: ColumnOrName) -> Column:
    """Parse the text before the first ``.`` or ``_`` as an integer. Null unless 1 to 9 digits."""
    digits = regexp_extract(file_name, r"\A([0-9]{1,9})(?:[._]|\z)", 1)
    return nullif(digits, lit("")).cast("int")


def grid_to_digits(
    grid: ColumnOrName, height: int = GRID_SIDE, width: int = GRID_SIDE
) -> Column:
    """Flatten a grid to a row-major digit string, ignoring extra lines and columns.

    Returns null unless the first ``height`` lines each start with ``width`` digits. The vector
    operators accept this string in place of an array, at an eighth of the size.
    """
    row_pattern = rf"(?>[0-9]{{{width},}}[^\n]*)"
    is_valid = as_column(grid).rlike(
        rf"\A{row_pattern}(?:\n{row_pattern}){{{height - 1}}}"
    )
    # Fast path: most grids need no cropping, and removing newlines is faster than regex extraction.
    flattened = replace(grid, lit("\n"))
    rows = F.slice(
        regexp_extract_all(grid, lit(f"(?dm)^[0-9]{{{width}}}"), 0), 1, height
    )
    digits = when(octet_length(flattened) == height * width, flattened)
    return when(is_valid, digits.otherwise(array_join(rows, "")))


def digits_to_vector(digits: ColumnOrName) -> Column:
    """A string of digits as an ``array<double>``."""
    return split(digits, "").cast("array<int>").cast("array<double>")


def grid_to_vector(
    grid: ColumnOrName, height: int = GRID_SIDE, width: int = GRID_SIDE
) -> Column:
    """A grid's digits, row by row, as an ``array<double>``, or null if the grid is unusable."""
    return digits_to_vector(grid_to_digits(grid, height, width))
