"""Suffix arrays and longest common prefix (LCP) arrays for batches of integer sequences."""

import numpy as np

from tallymill.llm.words import segment_ids


def longest_repeats(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position, within its own sequence.

    Suffixes that share a prefix are contiguous in the suffix array, so a suffix's longest repeat
    is the larger of its LCP values with its two neighbours.
    """
    sequence_ids = segment_ids(offsets)
    positions = np.arange(len(symbols)) + sequence_ids
    # Give each sequence its own alphabet and end sentinel so that matches cannot cross sequences.
    keys = -1 - np.arange(len(symbols) + len(offsets) - 1)
    keys[positions] = sequence_ids << 32 | symbols
    suffix_array, ranks = _build_suffix_array(keys)
    lcp = _build_lcp_array(suffix_array, ranks)
    repeat_lengths = np.zeros(len(keys), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    return repeat_lengths[positions]


def _build_suffix_array(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, with ranks for prefix lengths 1, 2, 4 and so on.

    Each pass sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    suffix_array = np.arange(len(keys))
    rank = np.zeros(len(keys), np.int32)
    tied, ranks = np.arange(len(keys)), []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32 | rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)
    return suffix_array, ranks


def _build_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length of each suffix and the next in sorted order by binary lifting."""
    candidates = np.flatnonzero(np.diff(ranks[0][suffix_array]) == 0)
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    prefix_lengths = np.zeros(len(candidates), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        rank = ranks[level]
        prefix_lengths[rank[left + prefix_lengths] == rank[right + prefix_lengths]] += (
            1 << level
        )
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    lcp[candidates] = prefix_lengths
    return lcp
