"""Test sparse matrix operations against a NumPy reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.operators import matrix
from tests import helpers
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

MATRIX_SIZE = 5
CELLS_SCHEMA = "i bigint, j bigint, v int"

indices = st.integers(0, MATRIX_SIZE - 1)
entries = st.lists(
    st.tuples(indices, indices, st.none() | st.integers(-1000, 1000)), max_size=30
)


def dense(cells) -> np.ndarray:
    result = np.zeros((MATRIX_SIZE, MATRIX_SIZE), np.int64)
    for i, j, v in cells:
        result[i, j] += v or 0
    return result


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(entries, entries, entries)
def test_sparse_operations_match_dense_arithmetic(spark, a_cells, b_cells, c_cells):
    a, b, c = (
        make_df(spark, cells, CELLS_SCHEMA) for cells in (a_cells, b_cells, c_cells)
    )
    x, y, z = map(dense, (a_cells, b_cells, c_cells))
    for result_df, expected in [
        (matrix.matrix_add(a, b, c), x + y + z),
        (matrix.matrix_multiply(a, a), x @ x),
        (matrix.matrix_multiply_broadcast(a, b), x @ y),
        (matrix.matrix_multiply_add(a, b, c), x @ y + z),
        (matrix.matrix_chain_product(a, b, c), x @ y @ z),
        (matrix.matrix_gram(a).drop("shared_rows"), np.triu(x.T @ x)),
    ]:
        assert dense(collect_sorted_rows(result_df)).tolist() == expected.tolist()


def test_unmatched_cells_do_not_contribute_to_product(spark):
    a = make_df(spark, [(0, 0, 3), (1, 1, 0)], CELLS_SCHEMA)
    b = make_df(spark, [(1, 0, 7), (2, 1, 5)], CELLS_SCHEMA)
    assert_same_rows(matrix.matrix_multiply(a, b), [(1, 0, 0)])
    zero_filled_df = matrix.matrix_multiply(a, b, shape=(2, 3))
    assert_same_rows(zero_filled_df, [(i, j, 0) for i in range(2) for j in range(3)])


def test_products_are_exact_in_int64_and_raise_on_overflow(spark):
    max_int_df = make_df(spark, [(0, 0, 2**31 - 1)], CELLS_SCHEMA)
    assert_same_rows(
        matrix.matrix_multiply(max_int_df, max_int_df), [(0, 0, (2**31 - 1) ** 2)]
    )
    with pytest.raises(Exception, match="overflow"):
        matrix.matrix_chain_product(max_int_df, max_int_df, max_int_df).collect()


def test_multiply_supports_double_values(spark):
    df = make_df(spark, [(0, 0, 0.5), (0, 0, 1.0)], "i int, j int, v double")
    assert_same_rows(matrix.matrix_multiply(df, df), [(0, 0, 2.25)])


@pytest.mark.parametrize("budget", ["100", "100000"])
def test_matrix_is_broadcast_only_within_size_threshold(spark, strained, budget):
    square_df = make_df(
        spark, [(i, j, 1) for i in range(3) for j in range(3)], CELLS_SCHEMA
    )
    with helpers.settings(spark, {"spark.tallymill.broadcastBytes": budget}):
        product_df = matrix.matrix_multiply_broadcast(square_df, square_df)
    assert ("Broadcast" in helpers.get_query_plan(product_df)) == (budget == "100000")
    assert_same_rows(product_df, [(i, j, 3) for i in range(3) for j in range(3)])


def test_power_iteration_handles_all_weights_reaching_zero(spark):
    acyclic_df = make_df(spark, [(0, 1, -4), (1, 2, 2)], CELLS_SCHEMA)
    assert_same_rows(
        matrix.power_iteration(acyclic_df, 1), [(0, 2 / 3), (1, 1 / 3), (2, 0.0)]
    )
    assert_same_rows(
        matrix.power_iteration(acyclic_df, 3), [(0, 0.0), (1, 0.0), (2, 0.0)]
    )
