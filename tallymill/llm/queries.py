"""Predefined reports over a directory of corpus tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Long values are returned as SHA-256 digests,
which makes two runs cheap to compare.
"""

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tallymill.llm.bpe import Vocabulary, encode_and_decode, read_vocabulary
from tallymill.llm.decontamination import find_leaks
from tallymill.llm.licences import scan_licences
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.llm.repetition import apply_repetition_rules
from tallymill.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tallymill.llm.warc import read_warc, resolve_revisits, write_warc
from tallymill.plans.scratch import create_scratch_path
from tallymill.plans.shaping import repartition_if_small
from tallymill.sources.tables import read_table

# Decision threshold: scores at or above this value are predicted as label 1.
THRESHOLD = 0.3

_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


class HoldoutFold(NamedTuple):
    """A fold of documents whose labels are excluded from training and reserved for evaluation."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return a predicate that is true when a row's ``doc_id`` is in the fold."""
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
            == self.remainder
        )


QUALITY_FOLD = HoldoutFold(5, 0)
TOXICITY_FOLD = HoldoutFold(4, 2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its line-level predictions."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, _read_training_labels(spark, data_dir, QUALITY_FOLD)
    )
    return _select_predictions(
        score_quality(repartition_if_small(docs), model), QUALITY_FOLD, "n_bad_lines"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, TOXICITY_FOLD)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of known-pattern matches."""
    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back, verify and report each record."""
    archive_dir = create_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        "stated_digest",
        col("page_key").cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("bytes"),
        sha1("payload").alias("digest"),
    )
    resolved = resolve_revisits(
        records,
        {"full_bytes": "bytes", "full_digest": "digest", "original_id": "page_id"},
    )
    is_revisit = col("record_type") == "revisit"
    return resolved.select(
        "page_id",
        when(is_revisit, col("full_bytes"))
        .otherwise(col("bytes"))
        .alias("payload_bytes"),
        when(is_revisit, col("full_digest"))
        .otherwise(col("digest"))
        .alias("payload_digest"),
        "record_type",
        col("original_id").alias("refers_to"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    best_match = get("licences", 0)
    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        array_join(sort_array("licences.licence"), ",").alias("all_licences"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded = encode_and_decode(
        _read_documents(spark, data_dir), load_default_vocabulary()
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word counts and matched items."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the rules."""
    n_words = col("n_words")
    base_failed = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    return apply_repetition_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        "repeat_chars",
        "longest_repeat",
        "broken_rule",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, TOXICITY_FOLD)
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {_VOCABULARY_FILE}"
        )
    return read_vocabulary(Path(tokenizer_dir, _VOCABULARY_FILE))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _read_training_labels(
    spark: SparkSession, data_dir: str, fold: HoldoutFold
) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~fold.held_out())


def _select_predictions(
    scored: DataFrame, fold: HoldoutFold, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", fold.held_out().alias("held_out"), "score", predicted, *extra_cols
    )
