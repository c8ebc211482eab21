"""Sparse matrix algebra in coordinate (COO) format: ``i`` (row), ``j`` (column), ``v`` (value).

Missing cells are 0, null values are ignored, and duplicate entries for a cell are summed. Results
include every cell with at least one contributing term, even if the terms sum to zero. Integer
arithmetic is exact in 64 bits, and overflow fails the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    try_multiply,
    when,
)
from pyspark.sql.types import IntegralType

from tallymill.arguments import require_positive
from tallymill.functions.numbers import checked_product, checked_sum
from tallymill.operators.relational import rekey, union_all
from tallymill.plans.scratch import cached, materialize
from tallymill.plans.settings import BROADCAST_BYTES
from tallymill.plans.skew import (
    GRID,
    key_counts,
    build_lookup_salt_grid,
    many_to_many_join,
    salt_left,
    salt_right,
)

# Estimated size of one cell in a broadcast hash table.
_CELL_BYTES = 64

# Even with 64-bit values, this many consecutive multiplications cannot overflow a double.
_NORMALIZATION_INTERVAL = 5


def matrix_add(*matrices: DataFrame) -> DataFrame:
    """Return the element-wise sum. Given a single matrix, sum its duplicate entries."""
    return sum_cells(union_all(*map(_non_null_entries, matrices)))


def sum_cells(terms: DataFrame, count: str | None = None) -> DataFrame:
    """Sum non-null terms by cell. ``count`` names an optional column for the number of terms."""
    count_columns = [F.count("*").alias(count)] if count else []
    return terms.groupBy("i", "j").agg(checked_sum("v").alias("v"), *count_columns)


def partial_products(a: DataFrame, b: DataFrame, stored: bool = False) -> DataFrame:
    """Return one row per term A(i, x) * B(x, j), keyed by (i, j), where both entries exist.

    Set ``stored`` to skip materialization if both inputs are already tables with one row per cell.
    """
    return _join_product_terms(
        *(map(_non_null_entries, (a, b)) if stored else _materialize_operands(a, b))
    )


def matrix_multiply(
    a: DataFrame,
    b: DataFrame,
    shape: tuple[int, int] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute A @ B by joining on the inner index and summing, without per-output-cell replication.

    If ``shape`` is given, every cell within it gets a row, with missing cells filled with 0.
    """
    terms = partial_products(a, b, stored)
    if shape is not None:
        num_rows, num_columns = shape
        flat_index = col("id")
        zeros = a.sparkSession.range(num_rows * num_columns).select(
            call_function("div", flat_index, lit(num_columns)).alias("i"),
            (flat_index % num_columns).alias("j"),
            lit(0).alias("v"),
        )
        terms = union_all(terms, zeros)
    return sum_cells(terms)


def matrix_multiply_add(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Compute A @ B + C, adding C in the aggregation that the product already requires."""
    return sum_cells(union_all(partial_products(a, b), _non_null_entries(c)))


def matrix_multiply_broadcast(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute A @ B by broadcasting B, without shuffling or materializing A.

    Counts B first and falls back to ``matrix_multiply`` if it exceeds the broadcast budget.
    """
    b = materialize(matrix_add(b))
    if b.count() * _CELL_BYTES > BROADCAST_BYTES.get(b.sparkSession):
        return matrix_multiply(a, b)
    pairs = _as_left_operand(_non_null_entries(a)).join(
        broadcast(_as_right_operand(b)), "x"
    )
    return sum_cells(pairs.select("i", "j", _product()))


def matrix_chain_product(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Compute A @ B @ C, starting with the pair that yields fewer partial products."""
    a, b, c = _materialize_operands(a, b, c)
    costs = union_all(
        _count_product_terms(a, b, "ab"), _count_product_terms(b, c, "bc")
    )
    term_counts = dict(costs.groupBy("pair").sum("terms").collect())
    if term_counts.get("ab", 0) <= term_counts.get("bc", 0):
        return sum_cells(
            _join_product_terms(materialize(sum_cells(_join_product_terms(a, b))), c)
        )
    return sum_cells(
        _join_product_terms(a, materialize(sum_cells(_join_product_terms(b, c))))
    )


def matrix_gram(a: DataFrame) -> DataFrame:
    """Return the upper triangle of A.T @ A: the dot product ``v`` of columns ``j1 <= j2``.

    ``shared_rows`` counts the rows in which both columns have an entry.
    """
    (a,) = _materialize_operands(a)
    pairs = many_to_many_join(_as_left_operand(transpose(a)), _as_right_operand(a), "x")
    upper_terms = pairs.filter(col("i") <= col("j")).select("i", "j", _product())
    sums = sum_cells(upper_terms, count="shared_rows")
    return sums.select(col("i").alias("j1"), col("j").alias("j2"), "shared_rows", "v")


def transpose(a: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return rekey(a, {"i": "j", "j": "i"}, {"v": "v"})


def power_iteration(a: DataFrame, iterations: int) -> DataFrame:
    """Run power iteration on the absolute values of A, starting from a vector of ones.

    Returns a ``weight`` for every index ``idx`` of A. The weights sum to 1 or are all 0. The matrix
    is shuffled once, with skewed columns salted; after that only the vector is shuffled.
    """
    require_positive(iterations=iterations)
    (a,) = _materialize_operands(a)
    indices = a.select(explode(array("i", "j")).alias("j")).distinct()
    edges = a.select("i", "j", F.abs(col("v").cast("double")).alias("v"))
    salt_grid = build_lookup_salt_grid(edges, "j")
    join_keys = ["j"]
    if salt_grid is not None:
        edges = salt_left(edges, salt_grid, "j")
        join_keys = join_keys + GRID

    vector = indices.withColumn("weight", lit(1.0))
    with cached(
        edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as edges:
        for step in range(1, iterations + 1):
            salted_vector = (
                vector if salt_grid is None else salt_right(vector, salt_grid, "j")
            )
            terms = edges.join(salted_vector.hint("merge"), join_keys)
            vector = terms.groupBy(col("i").alias("j")).agg(
                F.sum(col("v") * col("weight")).alias("weight")
            )
            # Scaling commutes with multiplication, so there is no need to normalize at every step.
            if step % _NORMALIZATION_INTERVAL == 0 or step == iterations:
                vector = _normalize_weights(materialize(vector))
    weights = indices.join(vector, "j", "left")
    return weights.select(
        col("j").alias("idx"), coalesce("weight", lit(0.0)).alias("weight")
    )


def shape_audit(entries: DataFrame, name_column: str) -> DataFrame:
    """Report the dimensions, density, nulls and duplicates of each matrix in ``name_column``."""
    cells = entries.groupBy(name_column, "i", "j").agg(
        F.count("*").alias("entries"), F.count("v").alias("values")
    )
    has_value = col("values") > 0
    row = when(has_value, col("i"))
    column = when(has_value, col("j"))
    audit = cells.groupBy(name_column).agg(
        F.sum("entries").alias("entries"),
        F.sum(col("entries") - col("values")).alias("null_entries"),
        count_if(has_value).alias("cells"),
        count_if(col("values") > 1).alias("repeated_cells"),
        count_distinct(row).alias("used_rows"),
        count_distinct(column).alias("used_columns"),
        F.max(row).alias("max_i"),
        F.max(column).alias("max_j"),
    )
    is_full = col("cells").eqNullSafe(try_multiply("used_rows", "used_columns"))
    return audit.withColumn("is_dense", (col("cells") > 0) & is_full)


def _non_null_entries(matrix: DataFrame) -> DataFrame:
    wide_type = (
        "bigint" if isinstance(matrix.schema["v"].dataType, IntegralType) else "double"
    )
    return matrix.filter(isnotnull("v")).select("i", "j", col("v").cast(wide_type))


def _materialize_operands(*matrices: DataFrame) -> list[DataFrame]:
    """Sum duplicate entries and materialize the matrices together, as a product reads each twice.

    Duplicate entries on both sides of the join would otherwise multiply the number of terms.
    """
    tagged = (
        _non_null_entries(m).withColumn("operand", lit(idx))
        for idx, m in enumerate(matrices)
    )
    cells = (
        union_all(*tagged).groupBy("operand", "i", "j").agg(checked_sum("v").alias("v"))
    )
    stored = materialize(cells)
    return [
        stored.filter(col("operand") == idx).drop("operand")
        for idx in range(len(matrices))
    ]


def _as_left_operand(matrix: DataFrame) -> DataFrame:
    return rekey(matrix, {"x": "j"}, {"i": "i", "left": "v"})


def _as_right_operand(matrix: DataFrame) -> DataFrame:
    return rekey(matrix, {"x": "i"}, {"j": "j", "right": "v"})


def _product() -> Column:
    return checked_product("left", "right").alias("v")


def _join_product_terms(a: DataFrame, b: DataFrame) -> DataFrame:
    return many_to_many_join(_as_left_operand(a), _as_right_operand(b), "x").select(
        "i", "j", _product()
    )


def _count_product_terms(a: DataFrame, b: DataFrame, pair_label: str) -> DataFrame:
    term_count = col("left_rows").cast("double") * col("right_rows")
    counts = key_counts(_as_left_operand(a), _as_right_operand(b), "x")
    return counts.select(lit(pair_label).alias("pair"), term_count.alias("terms"))


def _normalize_weights(vector: DataFrame) -> DataFrame:
    total = vector.agg(F.sum("weight")).first()[0]
    return vector.withColumn("weight", col("weight") / total) if total else vector
