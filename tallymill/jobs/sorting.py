"""Jobs that globally sort a Parquet table and assign row numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, isnotnull

from tallymill.functions.text import join_fields
from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.matrix import matrix_add
from tallymill.operators.ordering import number_rows, number_within_groups
from tallymill.sources.outputs import write_key_value


def rating_history(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write ratings grouped by movie, newest first, with a per-movie row number ``seq``.

    The sort order is preserved across Parquet files when they are read in filename order.
    """
    order = [
        desc_nulls_last("rated_at"),
        asc_nulls_last("user_id"),
        asc_nulls_last("rating"),
    ]
    with JobRun(spark, [table], output):
        ratings = spark.read.parquet(table).filter(isnotnull("movie_id"))
        numbered_df = number_within_groups(ratings, "movie_id", order, "seq")
        history = numbered_df.select("movie_id", "seq", "rated_at", "user_id", "rating")
        return write_table(history, output)


def order_cells(
    spark: SparkSession, table: str, matrix_name: str, output: str
) -> DataFrame:
    """Write the named matrix as ``i,j<TAB>v`` lines, sorted by key in byte order.

    Returns each cell with its row number in byte order (``text_place``) and in numeric order
    (``number_place``).
    """
    with JobRun(spark, [table], output):
        cells = matrix_add(
            spark.read.parquet(table).filter(col("matrix_name") == matrix_name)
        )
        numeric_sorted_df = number_rows(cells, ["i", "j"], "number_place")
        text_sorted_df = number_rows(
            numeric_sorted_df, [join_fields(["i", "j"], ",")], "text_place"
        )
        write_key_value(text_sorted_df, output, ["i", "j"], "v")
    return text_sorted_df.select("i", "j", "v", "text_place", "number_place")
