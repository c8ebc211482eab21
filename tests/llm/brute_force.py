"""Brute-force reference implementations of the operators, for small inputs."""

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_repeated_positions(words: list, ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(ngram_size)
    }


def compute_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[s : s + shingle_size]).encode(), 42)
        for s in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            for key, candidate in fingerprints.items():
                if (
                    key not in component_ids
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[key] = root
                    frontier.append(key)
    return component_ids


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def measure_contamination(
    text: str | None, items: list[tuple], get_window_size
) -> tuple[int, int, list[str]]:
    def tokenise(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        ngram_size = get_window_size(len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))
