"""Synthetic text data and helpers for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two WORDS",
    "a\x00b \x1c c\u00a0d\u2003e\u0085f",
    "İstanbul STRASSE Straße ÉCOLE école",
    "\ufeff😀 👩\u200d👩\u200d👧 漢字 かな 𝔘𝔫𝔦 e\u0301",
    "same line\nsame line\n\nsame line\r\n   \n   \nsame line",
    "again " * 300,
    "x" * 3000,
    "#*$%&|<> don't we'll 1234567890   \n\n  end  ",
]


def prose(num_words: int, seed: int = 0) -> str:
    """Generate multiline text from random syllables, with no long repeated substrings."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdgklmnprstv" for v in "aeiou"]
    vocabulary = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(3000)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2], k=num_words - 1)
    return "".join(
        rng.choice(vocabulary) + separator for separator in [*separators, "."]
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_in_doc_order(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
