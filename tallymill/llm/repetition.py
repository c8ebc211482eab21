"""Quality rules that reject repetitive texts, using metrics from a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallymill.arguments import require_positive
from tallymill.llm.rows import Columns, add_fields, sliced_udf, clean_text_col
from tallymill.llm.suffix_array import longest_repeats
from tallymill.llm.words import Lines, Words, byte_class, segment_max, segment_sum

_SYMBOL = byte_class(rb"[#*$%&|<>]")

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint,
    repeat_spans array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Rule thresholds. The repeat share is a fraction of word characters; lengths are in words."""

    min_words: int = 20
    max_repeat_share: float = 0.3
    max_longest_repeat: int = 200


def measure_repetition(
    docs: DataFrame, min_repeat: int = 8, text: str = "text"
) -> DataFrame:
    """Add the metrics used by the repetition rules. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``longest_repeat``: the length of the longest repeated word sequence, overlaps allowed.
    - ``repeat_spans``: the union, in code points, of all occurrences of the maximal repeats of at
      least ``min_repeat`` words. It covers ``n_repeat_words`` words of ``repeat_chars`` code points.

    A null or empty text gets zero counts and no spans. Rows are measured independently, so
    duplicate rows do not count as repetition. Existing columns with these names are replaced.
    """
    require_positive(min_repeat=min_repeat)
    metrics_udf = sliced_udf(
        lambda texts: _compute_metrics(texts, min_repeat), _METRICS_SCHEMA
    )
    return add_fields(docs, metrics_udf(clean_text_col(text)))


def apply_repetition_rules(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    min_repeat: int = 8,
    text: str = "text",
) -> DataFrame:
    """Add the ``measure_repetition`` metrics, the first ``broken_rule`` if any, and ``kept``.

    Limits are inclusive. A null or empty text fails as ``too_short``.
    """
    max_repeat_chars = limits.max_repeat_share * col("word_chars")
    broken_rule = (
        when(col("n_words") < limits.min_words, "too_short")
        .when(col("repeat_chars") > max_repeat_chars, "repeat_share")
        .when(col("longest_repeat") > limits.max_longest_repeat, "longest_repeat")
    )
    with_metrics = measure_repetition(docs, min_repeat, text)
    return with_metrics.withColumns(
        {"broken_rule": broken_rule, "kept": broken_rule.isNull()}
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words = Words(texts)
    lines = Lines(words)
    repeat_lengths = longest_repeats(words.numbered()[0], words.offsets)
    positions = np.arange(len(repeat_lengths))
    # A suffix of the repeat starting one word earlier is not maximal and adds no coverage.
    is_maximal = (repeat_lengths >= min_repeat) & (
        repeat_lengths >= np.roll(repeat_lengths, 1)
    )
    in_repeat = positions < np.maximum.accumulate(
        np.where(is_maximal, positions + repeat_lengths, 0)
    )
    word_lengths = words.characters(words.starts, words.ends)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sum(word_lengths, words.offsets),
        "n_symbols": words.count(_SYMBOL, words.bounds[:-1], words.bounds[1:]),
        "n_dup_lines": segment_sum(lines.is_repeat, lines.offsets),
        "n_repeat_words": segment_sum(in_repeat, words.offsets),
        "repeat_chars": segment_sum(word_lengths * in_repeat, words.offsets),
        "longest_repeat": segment_max(repeat_lengths, words.offsets),
        "repeat_spans": words.spans(in_repeat),
    }
