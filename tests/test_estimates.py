"""Test that sketch-based queries match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallymill.operators.sketches import distinct_estimate, frequent_items
from tallymill.queries import employees, films, films_sql, text, text_sql
from tests.helpers import collect_sorted_rows, run_sql, settings


def test_frequent_words(spark, data_dir):
    exact_counts = {
        word: n
        for word, n in collect_sorted_rows(run_sql(text_sql.WORD_COUNTS, data_dir))
        if word
    }
    total = sum(exact_counts.values())
    rows = collect_sorted_rows(text.approx_frequent_words(spark, data_dir))
    assert {row[0] for row in rows} >= {
        word for word, n in exact_counts.items() if n >= 0.002 * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total and exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.001 * total


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    item_expr = (
        when(bucket < 10, -1)
        .when(bucket < 14, -2)
        .when(bucket < 347, -3)
        .otherwise(col("id"))
    )
    df = spark.range(400_000, numPartitions=300).select(item_expr.alias("item"))
    actual = collect_sorted_rows(frequent_items(df, "item", share=0.01, error=0.005))
    assert [(item, total) for item, _, total in actual] == [
        (-3, 400_000),
        (-1, 400_000),
    ]
    assert [estimate for _, estimate, _ in actual] == pytest.approx(
        [133_200, 4_000], abs=2_000
    )


@pytest.mark.parametrize("count", [0, 5])
def test_frequent_items_with_uncoalesced_empty_partitions(spark, count):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(count).select(lit("a").alias("item"))
        actual = collect_sorted_rows(frequent_items(df, "item", share=0.5, error=0.1))
    assert actual == [("a", count, count)][:count]


def test_genre_audience(spark, data_dir):
    exact_rows = collect_sorted_rows(run_sql(films_sql.EXACT_GENRE_AUDIENCE, data_dir))
    rows = collect_sorted_rows(films.approx_genre_audience(spark, data_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in exact_rows]
    assert [row[2] for row in rows] == pytest.approx(
        [row[2] for row in exact_rows], rel=0.05, abs=2
    )


def test_distinct_estimate_with_high_cardinality(spark):
    estimate = spark.range(3_000_000).agg(distinct_estimate("id")).first()[0]
    assert estimate == pytest.approx(3_000_000, rel=0.03)


def test_salary_cutoffs(spark, data_dir):
    sql = "SELECT dept_id, list(salary) FROM employees WHERE dept_id || salary NOTNULL GROUP BY 1"
    salaries_by_dept = dict(collect_sorted_rows(run_sql(sql, data_dir)))
    rows = collect_sorted_rows(employees.approx_salary_cutoffs(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (dept, pct) for dept in salaries_by_dept for pct in (50, 90, 99)
    ]
    for dept, pct, n, cutoff in rows:
        salaries = np.array(salaries_by_dept[dept])
        assert n == len(salaries) and cutoff in salaries
        assert (salaries < cutoff).sum() <= n * (pct + 1) / 100 + 1
        assert (salaries <= cutoff).sum() >= n * (pct - 1) / 100 - 1
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
