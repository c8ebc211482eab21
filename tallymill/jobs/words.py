"""Jobs for unstructured text."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.run import JobRun
from tallymill.operators.aggregates import word_count
from tallymill.sources.outputs import read_tuples, write_tuples
from tallymill.sources.text import read_lines

COUNTS_SCHEMA = "word string, occurrences bigint"


def word_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count words in UTF-8 text files and write ``(word,occurrences)`` lines to a new directory.

    Lines are split on single spaces. Case and punctuation are significant, and empty tokens are
    counted.
    """
    template = "({word},{occurrences})"
    with JobRun(spark, [source], output, replace=False):
        write_tuples(word_count(read_lines(spark, source), "line"), output, template)
    return read_tuples(spark, output, template, COUNTS_SCHEMA).drop("out_line")
