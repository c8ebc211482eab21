"""Jobs for matrix files in the format ``row column value``, with zero-based indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallymill import storage
from tallymill.arguments import require_positive
from tallymill.functions.numbers import checked_sum
from tallymill.jobs.run import JobRun, is_finished, require_disjoint_paths, write_table
from tallymill.operators.matrix import matrix_multiply, partial_products, sum_cells
from tallymill.operators.ordering import sort_by_key
from tallymill.plans.scratch import materialize
from tallymill.sources.layouts import CELL, CELL_SINGLE_SPACED
from tallymill.sources.outputs import (
    read_key_value,
    read_tuples,
    write_key_value,
    write_tuples,
)
from tallymill.sources.records import reject_where
from tallymill.sources.text import read_lines, route_by_filename

# Exact file names of the two multiplication operands in a shared input directory.
FACTOR_FILES = {"matrix_a": "a", "matrix_b": "b"}

_CELL_KEYS = ["i", "j"]


def add_matrices(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Sum all matrix files in a directory. Writes ``i,j<TAB>v`` sorted bytewise by key."""
    with JobRun(spark, [source], output, strict) as run:
        total = _sum_cells(run, CELL.read(spark, source))
        write_key_value(
            sort_by_key(total, _CELL_KEYS, as_text=True), output, _CELL_KEYS, "v"
        )
    return total


def multiply_matrices(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Multiply the ``matrix_a`` and ``matrix_b`` files in a directory. Writes ``i,j<TAB>v``."""
    with JobRun(spark, [source], output, strict) as run:
        product = matrix_multiply(
            *_read_factor_matrices(spark, run, source), stored=True
        )
        write_key_value(product, output, _CELL_KEYS, "v")
    return _read_cells(spark, output)


def multiply_in_stages(
    spark: SparkSession,
    source: str,
    partials: str,
    output: str,
    *,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Multiply ``matrix_a`` and ``matrix_b`` in two phases, saving the partial products.

    Overwrites ``partials`` and ``output``, and quarantines invalid lines under ``partials``. With
    ``resume``, the first phase is skipped if it has already completed.
    """
    require_disjoint_paths(spark, [source, partials], output)
    if not (resume and is_finished(spark, partials)):
        with JobRun(spark, [source], partials, strict) as run:
            partials_df = partial_products(
                *_read_factor_matrices(spark, run, source), stored=True
            )
            write_key_value(partials_df, partials, _CELL_KEYS, "v")
    return sum_partial_products(spark, partials, output)


def sum_partial_products(spark: SparkSession, partials: str, output: str) -> DataFrame:
    """Sum a directory of partial products as the second phase of a staged multiplication.

    Writes ``i,j<TAB>v`` sorted bytewise by key. The result also includes each cell's number of
    partial products in ``terms``.
    """
    if not storage.is_committed(spark, partials):
        raise FileNotFoundError(f"{partials} does not hold a finished first phase")
    with JobRun(spark, [partials], output):
        product = materialize(sum_cells(_read_cells(spark, partials), count="terms"))
        write_key_value(
            sort_by_key(product, _CELL_KEYS, as_text=True), output, _CELL_KEYS, "v"
        )
    return product


def multiply_sized(
    spark: SparkSession,
    matrix_a: str,
    matrix_b: str,
    m: int,
    k: int,
    n: int,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Multiply an m x k matrix by a k x n matrix and write ``(i j,v)`` lines to a new directory.

    Writes all m x n cells and rejects input lines whose outer index is out of range. Inner indices
    only need to match each other, so they are not validated against k.
    """
    require_positive(m=m, k=k, n=n)
    template = "({i} {j},{v})"
    with JobRun(spark, [matrix_a, matrix_b], output, strict, replace=False) as run:
        factors = []
        for path, outer_index_col, size in [(matrix_a, "i", m), (matrix_b, "j", n)]:
            is_out_of_range = ~col(outer_index_col).between(0, size - 1)
            parsed_df = reject_where(
                CELL_SINGLE_SPACED.read(spark, path), is_out_of_range, "out_of_range"
            )
            factors.append(_sum_cells(run, parsed_df))
        write_tuples(
            matrix_multiply(*factors, shape=(m, n), stored=True), output, template
        )
    return read_tuples(spark, output, template, "i bigint, j bigint, v bigint").drop(
        "out_line"
    )


def load_matrices(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load matrix files into one Parquet table, with each file's name as the ``matrix_name``."""
    with JobRun(spark, [source], output, strict) as run:
        cells = run.accept(CELL.read(spark, source))
        return write_table(cells.withColumnRenamed("file_name", "matrix_name"), output)


def _read_factor_matrices(
    spark: SparkSession, run: JobRun, source: str
) -> list[DataFrame]:
    lines = route_by_filename(read_lines(spark, source), FACTOR_FILES, exact=True)
    cells = _sum_cells(run, CELL.parse(lines), "relation")
    return [
        cells.filter(col("relation") == relation) for relation in FACTOR_FILES.values()
    ]


def _sum_cells(run: JobRun, parsed_df: DataFrame, *keys: str) -> DataFrame:
    return run.combine(
        parsed_df, [*keys, *_CELL_KEYS], checked_sum(coalesce("v", lit(0))).alias("v")
    )


def _read_cells(spark: SparkSession, path: str) -> DataFrame:
    return read_key_value(spark, path, "i bigint, j bigint", "v bigint")
