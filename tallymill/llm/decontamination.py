"""Detect and remove benchmark contamination in training texts using a suffix automaton.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each text is
tokenised and matched against an automaton built from the benchmark items. A match is a leak if it
reaches the length threshold, or covers a large enough fraction of a shorter item.

Each automaton is bounded in size and broadcast to avoid shuffling the corpus. Larger benchmarks are
sharded across several automata, each requiring one pass over the corpus. Their findings are joined
back on a digest of the text, using a skew-aware join to handle heavily duplicated texts.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tallymill.llm.arrays import replace_spans
from tallymill.llm.rows import (
    Columns,
    add_fields,
    quoted_col,
    pack_rows,
    broadcast_object,
    sliced_udf,
    clean_text_col,
    unique_column_name,
)
from tallymill.llm.suffix_automaton import SuffixAutomaton
from tallymill.llm.words import LETTER_OR_DIGIT, Words, segment_sum
from tallymill.operators.relational import union_all
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import Setting
from tallymill.plans.shaping import measure_size
from tallymill.plans.skew import many_to_one_join

# Approximate number of bytes of benchmark items per automaton.
AUTOMATON_BYTES = Setting("spark.tallymill.automatonBytes", 2 << 20)

_FINDINGS_SCHEMA = """
    n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,
    leaked_spans array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class LeakThresholds:
    """Minimum match length (``words``) or item fraction (``coverage``) that counts as a leak."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be at least 1, and coverage above 0 and at most 1"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum number of consecutive words of an item that count as a leak."""
        return max(1, min(self.words, math.ceil(self.coverage * item_words - 1e-9)))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add columns describing the benchmark leaks in each text.

    ``n_words`` is the word count and ``n_hit`` the number of leaked words. ``leaked_spans`` holds
    the leaked ranges as code point offsets, and ``item_ids`` the distinct keys of the matched items
    as sorted strings. ``longest_match`` is the word count of the longest match that ends in a leak.

    Null or empty texts and items have no words. Items that share a key count as one, and items with
    a null key are matched but not listed. Duplicate rows are preserved, and existing columns with
    the output names are overwritten.
    """
    spark = docs.sparkSession
    items = items.select(
        quoted_col(item_key).cast("string"), clean_text_col(item_text)
    ).toDF("key", "text")
    items = items.distinct()
    num_shards = measure_size(items).bytes // AUTOMATON_BYTES.get(spark) + 1

    def scan_shard(
        shard_id: int, column: str, prior_findings: Column | None = None
    ) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("key", "text"), lit(num_shards)) == shard_id
        )
        automaton = broadcast_object(
            spark, _ItemAutomaton(shard_items.toArrow(), thresholds)
        )
        scan_udf = sliced_udf(
            lambda texts, findings: automaton.value.scan(texts, findings),
            _FINDINGS_SCHEMA,
        )
        return scan_udf(
            clean_text_col(column),
            lit(prior_findings).cast(f"array<struct<{_FINDINGS_SCHEMA}>>"),
        )

    if num_shards == 1:
        return add_fields(docs, scan_shard(0, text))
    packed_df = pack_rows(docs, text).withColumn(
        "digest", unhex(sha2(clean_text_col("text"), 256))
    )
    leak_dfs = []
    for shard_id in range(1, num_shards):
        scanned_df = packed_df.select(
            "digest", explode(array(scan_shard(shard_id, "text"))).alias("found")
        )
        leak_dfs.append(
            materialize(scanned_df.filter(col("found.n_hit") > 0).distinct())
        )
    prior_df = (
        union_all(*leak_dfs).groupBy("digest").agg(collect_list("found").alias("found"))
    )
    joined_df = many_to_one_join(
        packed_df.drop("text"), materialize(prior_df), "digest", "left"
    )
    prior_col = unique_column_name(docs, "_found")
    with_prior_df = joined_df.select("row.*", col("found").alias(prior_col))
    return add_fields(with_prior_df, scan_shard(0, text, col(prior_col))).drop(
        prior_col
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_leaked_share: float = 0.5,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    gap: str = "…",
) -> DataFrame:
    """Remove the spans detected by ``find_leaks`` from each text, without adding columns.

    Rows whose fraction of leaked words exceeds ``max_leaked_share`` are dropped. Each span is
    replaced with ``gap``. The default placeholder is itself a word, so the text on either side
    cannot combine into a new leak. Texts without leaks, including null and empty ones, are unchanged.
    """
    findings_df = find_leaks(
        pack_rows(docs, text), items, thresholds, item_key=item_key, item_text=item_text
    )
    filtered_df = findings_df.filter(col("n_hit") <= max_leaked_share * col("n_words"))
    cleaned_text = replace_spans(clean_text_col("text"), col("leaked_spans"), gap)
    cleaned_col = unique_column_name(docs, "_cleaned")
    cleaned_df = filtered_df.select(
        "row.*", when(col("n_hit") > 0, cleaned_text).alias(cleaned_col)
    )
    return cleaned_df.withColumn(text, coalesce(cleaned_col, quoted_col(text))).drop(
        cleaned_col
    )


class _ItemAutomaton:
    """Suffix automaton over benchmark items that tracks the item windows ending at each state."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds):
        words = _tokenise(items["text"].combine_chunks())
        token_ids, self._vocabulary = words.numbered()
        sequences = [
            token_ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            [thresholds.words, *(thresholds.window(len(s)) for s in sequences if s)]
        )

        windows = defaultdict(set)
        for key, sequence in zip(items["key"].to_pylist(), sequences):
            window = thresholds.window(len(sequence)), key
            for state in automaton.window_states(sequence, window[0]):
                windows[state].add(window)
        self._windows = {state: tuple(entries) for state, entries in windows.items()}
        self._widths = {
            state: sorted({w for w, _ in entries}) for state, entries in windows.items()
        }
        # Nearest state with a window on each state's suffix link chain, itself included; 0 if none.
        self._nearest = [0] * len(automaton.link)
        for state in np.argsort(automaton.length)[1:].tolist():
            ancestor = self._nearest[automaton.link[state]]
            self._nearest[state] = state if state in windows else ancestor

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> Columns:
        """Scan a batch of texts for leaks, merging in each text's findings from other automata."""
        words = _tokenise(texts)
        token_ids = pc.index_in(
            words.strings(words.starts, words.ends), self._vocabulary
        )
        token_ids = token_ids.fill_null(-1).to_numpy()
        leak_mask = np.zeros(len(token_ids), bool)
        item_ids = []
        longest_matches = []
        for row, findings in enumerate(prior_findings.to_pylist()):
            row_slice = slice(words.offsets[row], words.offsets[row + 1])
            keys, longest = self._mark_leaks(
                memoryview(token_ids[row_slice]), leak_mask[row_slice]
            )
            for finding in findings or ():
                keys = keys | set(finding["item_ids"])
                longest = max(longest, finding["longest_match"])
                boundaries = [
                    offset
                    for span in finding["leaked_spans"]
                    for offset in span.values()
                ]
                char_offsets = words.characters(
                    words.bounds[row], words.starts[row_slice]
                )
                leak_mask[row_slice] |= (
                    np.searchsorted(boundaries, char_offsets, "right") % 2 == 1
                )
            item_ids.append(sorted(keys - {None}))
            longest_matches.append(longest)
        return {
            "n_words": np.diff(words.offsets),
            "n_hit": segment_sum(leak_mask, words.offsets),
            "longest_match": longest_matches,
            "item_ids": item_ids,
            "leaked_spans": words.spans(leak_mask),
        }

    def _mark_leaks(
        self, token_ids: Sequence[int], leak_mask: np.ndarray
    ) -> tuple[set, int]:
        """Flag one text's leaked words in place. Return the item keys and longest match length."""
        state_lengths, longest = {}, 0
        for end, state, match_length in self._automaton.matches(
            token_ids, self._shortest
        ):
            max_width = 0
            while state := self._nearest[state]:
                max_width = max(
                    [max_width, *(w for w in self._widths[state] if w <= match_length)]
                )
                state_lengths[state] = max(state_lengths.get(state, 0), match_length)
                state = self._automaton.link[state]
            if max_width:
                leak_mask[end - max_width : end] = True
                longest = max(longest, match_length)
        keys = {
            key
            for s, length in state_lengths.items()
            for w, key in self._windows[s]
            if w <= length
        }
        return keys, longest


def _tokenise(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), LETTER_OR_DIGIT)
