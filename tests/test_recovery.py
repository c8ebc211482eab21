"""Test that results stay exact after simulated executor loss drops shuffle files and caches."""

import pytest

from tallymill.queries import (
    films,
    films_sql,
    matrices,
    matrices_sql,
    points,
    points_sql,
)
from tests.helpers import assert_same_rows, losing_executors, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (films.movie_rating_history, films_sql.MOVIE_RATING_HISTORY),
        (films.user_favourite_genre, films_sql.USER_FAVOURITE_GENRE),
        (matrices.matrix_chain_product, matrices_sql.CHAIN_PRODUCT),
        (matrices.matrix_power_iteration, matrices_sql.DOMINANT_INDICES),
        (points.point_nearest_neighbours, points_sql.NEAREST_POINTS),
    ],
    ids=["numbering", "split lookup", "split join", "iteration", "neighbours"],
)
def test_query_recovers_from_executor_loss(spark, strained, awkward_dir, query, sql):
    with losing_executors(spark):
        assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))
