"""Tests for detecting and removing benchmark contamination."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import queries, queries_sql
from tallymill.llm.decontamination import (
    AUTOMATON_BYTES,
    LeakThresholds,
    find_leaks,
    remove_leaks,
)
from tallymill.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows, make_df, run_sql, settings
from tests.llm.brute_force import measure_contamination
from tests.llm.texts import collect_in_doc_order, numbered, prose

ITEMS_SCHEMA = "item_id bigint, text string"


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_match_at_each_position(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = {
        end: length
        for end in range(1, len(text) + 1)
        for length in range(1, end + 1)
        if any(text[end - length : end] in item for item in items)
    }
    assert {
        end: length for end, _, length in automaton.matches(text.encode(), 1)
    } == expected


def test_leak_report_matches_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.BENCHMARK_LEAKS, corpus_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_leaks(spark, corpus_dir), expected)


@pytest.mark.parametrize("automaton_bytes", [400, 1 << 20])
@pytest.mark.parametrize("limits", [LeakThresholds(5), LeakThresholds(6, 0.5)])
def test_find_leaks_matches_brute_force_on_edge_case_items(
    spark, limits, automaton_bytes
):
    rng = random.Random(0)

    def make_random_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "é", "É", "😀1"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [(i % 17, make_random_text(3, 14)) for i in range(20)]
    items += [(None, "b b b"), (30, None), (31, "..."), (100, "solo"), *items[:3]]
    texts = [None, "", "Solo!", *(make_random_text(0, 60) for _ in range(200))] * 2
    with settings(spark, {AUTOMATON_BYTES.key: str(automaton_bytes)}):
        leaks_df = find_leaks(
            numbered(spark, texts), make_df(spark, items, ITEMS_SCHEMA), limits
        )
    expected = [
        (doc_id, *measure_contamination(text, items, limits.window))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        leaks_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_leaked_spans_and_drops_heavily_contaminated_documents(spark):
    item = " ".join(f"w{i}" for i in range(15))
    prefix = f"😀 {prose(100_000)}"
    items_df = make_df(spark, [(1, item)], ITEMS_SCHEMA)
    template = f"{prose(40)} w0 w1 w2 w3 w4 {{}} w5 w6 w7 w8 w9"
    texts = [f"{prefix} ({item.upper()})!", f"Only {item}", template.format(item), None]
    docs_df = numbered(spark, texts)
    assert collect_in_doc_order(find_leaks(docs_df, items_df), "longest_match") == [
        15,
        15,
        15,
        0,
    ]
    cleaned_df = remove_leaks(docs_df, items_df)
    assert_same_rows(
        cleaned_df, [(0, f"{prefix} (…)!"), (2, template.format("…")), (3, None)]
    )
    assert collect_in_doc_order(find_leaks(cleaned_df, items_df), "n_hit") == [0, 0, 0]


def test_empty_benchmark_produces_no_matches(spark):
    leaks_df = find_leaks(
        numbered(spark, ["some words"]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(leaks_df.select("n_words", "n_hit", "item_ids"), [(2, 0, [])])
