"""Tests that operators with a shuffle return the same results after shuffle files are lost."""

import pytest

from tallymill.llm import queries
from tests.helpers import assert_same_rows, losing_executors


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.archive_round_trip])
def test_query_recovers_from_executor_loss(spark, sample_dir, query):
    expected = query(spark, sample_dir).toArrow()
    with losing_executors(spark):
        assert_same_rows(query(spark, sample_dir), expected)
