"""Queries on free text and on the raw lines of delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    size,
    split,
    when,
)

from tallymill.functions.text import split_fields, tokenize
from tallymill.jobs import words as jobs
from tallymill.operators.aggregates import word_count
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sketches import frequent_items
from tallymill.plans.shaping import repartition_if_small
from tallymill.queries.inputs import (
    read_archived_lines,
    new_output_path,
    restore_text_folder,
)
from tallymill.sources.tables import read_table
from tallymill.streaming import totals

# Archived folders of delimited files, keyed by field separator.
DELIMITED_FOLDERS = {
    "|": ["employees", "relations", "videos"],
    "::": ["films"],
    ",": ["trips"],
    " ": ["matrices", "dense", "points"],
}


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the prose files."""
    return jobs.word_counts(
        spark, restore_text_folder(spark, data_dir, "prose"), new_output_path(spark)
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all prose files and return the final word counts."""
    source = restore_text_folder(spark, data_dir, "prose")
    return totals.stream_word_counts(spark, source, new_output_path(spark)).wait()


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across the lines of all documents."""
    texts = repartition_if_small(
        read_table(spark, data_dir, "documents").select("text")
    )
    return word_count(
        texts.select(explode(split("text", r"\r\n?|\n")).alias("line")), "line"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.2% in the prose files.

    Counts are approximate, with an error of at most 0.1% of the total word count.
    """
    lines = read_archived_lines(spark, data_dir, "prose")
    words = lines.select(explode(tokenize("line", " ")).alias("word"))
    frequent_words = frequent_items(words, "word", share=0.002, error=0.001)
    return frequent_words.withColumnRenamed("total", "total_words")


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language in the documents."""
    documents = repartition_if_small(
        read_table(spark, data_dir, "documents").select("lang", "text").dropna()
    )
    words = documents.select("lang", explode(tokenize("text", " \n\r")).alias("word"))
    counts = words.groupBy("lang", "word").agg(count("*").alias("occurrences"))
    return top_k_per_group(counts, "lang", [desc("occurrences"), "word"], 20)


def field_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per delimited file and field count, to show what field-count validation drops."""
    folder = col("folder")
    folder_names = [name for folders in DELIMITED_FOLDERS.values() for name in folders]
    field_counts = [
        when(folder.isin(folders), size(split_fields("line", sep)))
        for sep, folders in DELIMITED_FOLDERS.items()
    ]
    lines = read_table(spark, data_dir, "input_lines").filter(folder.isin(folder_names))
    return lines.groupBy(
        "folder", "file_name", coalesce(*field_counts).alias("field_count")
    ).agg(count("*").alias("line_count"), F.max(length("line")).alias("longest"))
