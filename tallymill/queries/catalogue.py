"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.run import JobRun, write_table
from tallymill.queries import (
    digits,
    employees,
    films,
    matrices,
    points,
    products,
    text,
    trips,
    vectors,
    videos,
)

_MODULES = [
    digits,
    employees,
    films,
    matrices,
    points,
    products,
    text,
    trips,
    vectors,
    videos,
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return a listing of each query's name and the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and write the result as a Parquet table."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    with JobRun(spark, [data_dir], output):
        return write_table(QUERIES[name](spark, data_dir), output)
