"""Queries on matrix files and the ``matrix_cells`` table, with its square matrices A, B and C."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs import matrices as jobs
from tallymill.jobs import sorting
from tallymill.operators import matrix
from tallymill.operators.aggregates import reduce_by_key
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.tables import read_table, table_path, table_pattern
from tallymill.streaming import totals

SQUARE_MATRICES = ["a", "b", "c"]

# Nominal dimensions (m, k, n) of the two dense matrix files. Only m and n are enforced.
DENSE_SIZES = (12, 10_000, 8)


def matrix_add_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of all matrix files."""
    return jobs.add_matrices(
        spark, restore_text_folder(spark, data_dir, "matrices"), new_output_path(spark)
    )


def matrix_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the matrices in the ``matrix_a`` and ``matrix_b`` files."""
    source = restore_text_folder(spark, data_dir, "matrices")
    return jobs.multiply_matrices(spark, source, new_output_path(spark))


def matrix_multiply_staged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply two matrix files via staged partial products, counting the terms per cell."""
    source = restore_text_folder(spark, data_dir, "matrices")
    return jobs.multiply_in_stages(
        spark, source, new_output_path(spark), new_output_path(spark)
    )


def matrix_multiply_sized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the two dense matrix files and return every cell, including zeros."""
    a_path, b_path = (
        restore_text_folder(spark, data_dir, "dense", col("file_name") == name)
        for name in jobs.FACTOR_FILES
    )
    return jobs.multiply_sized(
        spark, a_path, b_path, *DENSE_SIZES, new_output_path(spark)
    )


def load_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matrix files into a table of entries."""
    return jobs.load_matrices(
        spark, restore_text_folder(spark, data_dir, "matrices"), new_output_path(spark)
    )


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``A + B + C``."""
    return matrix.matrix_add(_load_cells(spark, data_dir, *SQUARE_MATRICES))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product ``A @ B``."""
    return matrix.matrix_multiply(*_load_named_matrices(spark, data_dir, ["a", "b"]))


def matrix_cell_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of all non-null values per cell across the square matrices."""
    factors = _load_cells(spark, data_dir, *SQUARE_MATRICES).dropna(subset="v")
    products = reduce_by_key(factors, ["i", "j"], "v", "product", count="factors")
    return products.withColumnRenamed("v", "product")


def matrix_cells_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cells of A by key in both lexicographic and numeric order."""
    return sorting.order_cells(
        spark, table_path(data_dir, "matrix_cells"), "a", new_output_path(spark)
    )


def matrix_times_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the ``tall`` matrix by the ``small`` matrix, broadcasting the latter."""
    return matrix.matrix_multiply_broadcast(
        *_load_named_matrices(spark, data_dir, ["tall", "small"])
    )


def matrix_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions, sparsity and duplicate cells of each matrix."""
    return matrix.shape_audit(
        read_table(spark, data_dir, "matrix_cells"), "matrix_name"
    )


def matrix_multiply_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``A @ B + C``."""
    return matrix.matrix_multiply_add(
        *_load_named_matrices(spark, data_dir, SQUARE_MATRICES)
    )


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product ``A @ B @ C``."""
    return matrix.matrix_chain_product(
        *_load_named_matrices(spark, data_dir, SQUARE_MATRICES)
    )


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of A (the pairwise dot products of its columns)."""
    return matrix.matrix_gram(_load_cells(spark, data_dir, "a"))


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index weights after ten power iterations on A, to identify the dominant indices."""
    return matrix.power_iteration(_load_cells(spark, data_dir, "a"), 10)


def stream_matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all entries of the square matrices and return their final element-wise sum."""
    source = table_pattern(data_dir, "matrix_cells")
    output = new_output_path(spark)
    return totals.stream_matrix_sum(
        spark, source, output, matrices=SQUARE_MATRICES
    ).wait()


def _load_cells(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells").filter(
        col("matrix_name").isin(*names)
    )


def _load_named_matrices(
    spark: SparkSession, data_dir: str, names: list[str]
) -> list[DataFrame]:
    cells = read_table(spark, data_dir, "matrix_cells")
    return [cells.filter(col("matrix_name") == name) for name in names]
