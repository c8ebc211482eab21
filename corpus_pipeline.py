"""Convert raw documents to token IDs after four cleaning stages.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage's output is
materialized as Parquet in the shared scratch directory, so losing an executor only requires
recomputing that executor's tasks for a single stage.

All stages treat null text as empty, pass through extra columns and nulls in other columns,
and return an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallymill import storage
from tallymill.llm.bpe import encode_texts
from tallymill.llm.decontamination import remove_leaks
from tallymill.llm.queries import (
    THRESHOLD,
    load_default_vocabulary,
    train_toxicity_model,
)
from tallymill.llm.rows import unique_column_name
from tallymill.llm.secret_scan import redact_secrets
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.toxicity import drop_toxic
from tallymill.plans.scratch import materialize
from tallymill.plans.shaping import repartition_if_small
from tallymill.session import build_session
from tallymill.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Empty documents and duplicates are retained."""
    return drop_toxic(
        repartition_if_small(docs), train_toxicity_model(spark, sf_dir), THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop documents that are mostly contaminated."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _transform_and_update_n_chars(
        docs, lambda df: remove_leaks(df, benchmark_df)
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text without dropping any rows."""
    return _transform_and_update_n_chars(docs, redact_secrets)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing the ``text`` column with ``token_ids`` and ``n_tokens``."""
    return encode_texts(docs, load_default_vocabulary()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _transform_and_update_n_chars(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and update ``n_chars`` for rows whose text length changed."""
    original_length_col = unique_column_name(docs, "_length")
    text_length = length("text")
    transformed_df = transform(docs.withColumn(original_length_col, text_length))
    n_chars = when(text_length != col(original_length_col), text_length).otherwise(
        col("n_chars")
    )
    return transformed_df.withColumn("n_chars", n_chars).drop(original_length_col)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    arguments = parser.parse_args()
    tokens = run(build_session("corpus pipeline"), arguments.data_dir)
    storage.save(tokens, arguments.output, "parquet", "errorifexists")
