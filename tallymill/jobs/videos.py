"""Jobs for crawled video records."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.arguments import require_positive
from tallymill.functions.numbers import is_finite
from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.aggregates import count_and_sum, partial_sums
from tallymill.operators.ranking import reverse_ranking, top_groups_by_totals
from tallymill.plans.scratch import checkpoint
from tallymill.sources.layouts import TOPIC_SEP, VIDEO
from tallymill.sources.outputs import write_key_value

SUMMARY_COLUMNS = ["rating", "length_s"]


def top_categories(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    *,
    by_topic: bool = False,
    digits: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find the top k video categories by mean rating.

    Writes ``category<TAB>avg_rating`` in reverse rank order. ``by_topic`` splits categories such as
    "News & Sport" and ranks the individual topics. ``digits`` sets the rounding of the means.
    """
    require_positive(k=k)
    with JobRun(spark, [source], output, strict) as run:
        totals = run.combine(
            VIDEO.read(spark, source), ["category"], *count_and_sum("rating")
        )
        separator = TOPIC_SEP if by_topic else None
        top_k = checkpoint(
            top_groups_by_totals(totals, "category", "rating", k, separator, digits)
        )
        write_key_value(reverse_ranking(top_k), output, "category", "avg_rating")
    return top_k.drop("n")


def load_videos(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load video files into a typed Parquet table, rejecting only records with invalid ratings."""
    with JobRun(spark, [source], output, strict) as run:
        return write_table(
            run.accept(VIDEO.read(spark, source)).drop("file_name"), output
        )


def summarise_videos(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write partial aggregates (count, rating sum, length sum) by category and uploader.

    ``merge_partial_means`` rolls these up into means by either key without rescanning the videos.
    """
    with JobRun(spark, [table], output):
        videos = spark.read.parquet(table)
        valid_df = videos.dropna(subset=["category", "length_s"]).filter(
            is_finite("rating")
        )
        return write_table(
            partial_sums(valid_df, ["category", "uploader"], SUMMARY_COLUMNS), output
        )
