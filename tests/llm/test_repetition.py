"""Tests for repetition metrics computed with a suffix array."""

import re
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.repetition import (
    RepetitionLimits,
    apply_repetition_rules,
    measure_repetition,
)
from tallymill.llm.suffix_array import longest_repeats
from tallymill.llm.words import sizes_to_offsets
from tests.helpers import assert_same_rows
from tests.llm.brute_force import find_repeated_positions, split_words
from tests.llm.texts import collect_in_doc_order, numbered, prose


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_longest_repeats_match_brute_force(sequences):
    expected = [
        max(
            (len(commonprefix([s[i:], s[j:]])) for j in range(len(s)) if j != i),
            default=0,
        )
        for s in sequences
        for i in range(len(s))
    ]
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    assert (
        longest_repeats(symbols, sizes_to_offsets([*map(len, sequences)])).tolist()
        == expected
    )


def test_repetition_report_matches_brute_force(spark, corpus_dir, corpus):
    def build_expected_row(doc_id, text):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        n_repeat_words = len(find_repeated_positions(words, 8))
        char_counts = len("".join(words)), len(re.findall("[#*$%&|<>]", text))
        failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        return (
            doc_id,
            len(words),
            *char_counts,
            len(lines) - len(set(lines)),
            n_repeat_words,
            failed,
        )

    report_df = queries.repetition_verdicts(spark, corpus_dir)
    expected = [
        build_expected_row(doc_id, text or "") for doc_id, text in corpus.items()
    ]
    assert_same_rows(report_df.select(report_df.columns[:7]), expected)
    assert report_df.filter("base_failed and kept").isEmpty()


def test_repeat_spans_cover_all_occurrences(spark):
    text = "😀 é b c x é b c d y b c d"
    row = measure_repetition(numbered(spark, [text]), min_repeat=3).first()
    spans = [text[span.start : span.end] for span in row.repeat_spans]
    assert spans == ["é b c", "é b c d", "b c d"]
    assert (row.n_repeat_words, row.repeat_chars, row.longest_repeat) == (10, 10, 3)


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    limits = RepetitionLimits(min_words=4, max_repeat_share=0.5, max_longest_repeat=3)
    cases = {
        None: "too_short",
        "a b c": "too_short",
        "a b c d": None,
        "a b c d a b e f": None,
        "a b c d a b e": "repeat_share",
        f"a b c {prose(50)} a b c": None,
        f"a b c d {prose(50)} a b c d": "longest_repeat",
    }
    result_df = apply_repetition_rules(numbered(spark, cases), limits, min_repeat=2)
    assert collect_in_doc_order(result_df, "broken_rule") == list(cases.values())


def test_measures_long_repeats_without_truncation(spark):
    passage = prose(100_000)
    metrics_df = measure_repetition(
        numbered(spark, ["la " * 300_000, f"{passage} x {passage}"])
    )
    assert collect_in_doc_order(metrics_df, "longest_repeat") == [299_999, 100_000]
