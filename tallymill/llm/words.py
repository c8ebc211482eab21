"""Split a batch of texts into words, represented as offsets into a single byte buffer."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.rows import to_list_array


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table: 1 for each byte that matches the pattern, else 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_LINE_FEED = byte_class(rb"\n")


class Words:
    """The words (maximal runs of word bytes) in a batch of non-null texts.

    ``data`` holds the texts, each followed by a line feed, and text t begins at ``bounds[t]``. Word
    w is ``data[starts[w]:ends[w]]``, and text t has the words ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        encoded = texts.cast(pa.large_binary())
        self.data = b"\n".join([*encoded.to_pylist(), b""])
        self.bounds = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        boundaries = np.flatnonzero(np.diff(self.flags(word_bytes), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a byte class."""
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, table: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the bytes in each range that belong to a byte class."""
        positions = np.flatnonzero(self.flags(table))
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each byte range."""
        return ends - starts - self.count(_CONTINUATION, starts, ends)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract sorted, non-overlapping byte ranges as strings."""
        boundaries = np.append(np.column_stack([starts, ends]), len(self.data))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.strings(self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def spans(self, selected: np.ndarray) -> pa.Array:
        """Return each text's runs of selected words as ``start`` and ``end`` code point offsets."""
        text_ids = segment_ids(self.offsets)
        runs = np.where(selected, text_ids, -1)
        first_words = np.flatnonzero(selected & (np.diff(runs, prepend=-1) != 0))
        last_words = np.flatnonzero(selected & (np.diff(runs, append=-1) != 0))
        boundaries = np.array([self.starts[first_words], self.ends[last_words]])
        starts, ends = self.characters(self.bounds[text_ids[first_words]], boundaries)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return to_list_array(np.searchsorted(first_words, self.offsets), spans)


class Lines:
    """The lines that contain at least one word, in the same layout as ``Words``.

    Line l has the words ``word_offsets[l]`` to ``word_offsets[l + 1]``. ``filled`` is a mask that
    selects these lines from all lines, and ``all_offsets`` groups all lines by text.
    """

    def __init__(self, words: Words):
        ends = np.flatnonzero(words.flags(_LINE_FEED))
        starts = np.append(0, ends + 1)
        first_words = np.searchsorted(words.starts, starts)
        self.filled = np.diff(first_words) > 0
        self.all_offsets = np.searchsorted(starts, words.bounds)
        self.starts, self.ends = starts[:-1][self.filled], ends[self.filled]
        self.offsets = np.searchsorted(self.starts, words.bounds)
        self.word_offsets = np.append(first_words[:-1][self.filled], len(words.starts))
        line_codes = (
            words.strings(self.starts, self.ends).dictionary_encode().indices.to_numpy()
        )
        self.is_repeat = duplicate_mask(
            factorise_pairs(segment_ids(self.offsets), line_codes)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment."""
    return _segment_reduce(
        np.add, values.astype(np.result_type(values, np.int64)), offsets
    )


def segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or zero for an empty segment."""
    return _segment_reduce(np.maximum, values, offsets)


def factorise_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of small non-negative integers as codes, in order of first appearance."""
    keys = first.astype(np.int64) << 32 | second
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Mark duplicates of earlier elements. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros(len(non_empty), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced
