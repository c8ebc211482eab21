"""Byte-level BPE encoding and decoding, with a vocabulary loaded from a token rank file."""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallymill.llm.bpe_transducer import Transducer
from tallymill.llm.rows import (
    Columns,
    add_fields,
    to_list_array,
    quoted_col,
    broadcast_object,
    sliced_udf,
    clean_text_col,
)
from tallymill.llm.utf8_stream import Utf8StreamDecoder

# Standard byte-level pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. Pre-tokenization treats them as neither letters nor
# digits, because tiktoken follows Unicode 16.0 and token IDs must match its output.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CHARACTERS).split()) + "]"
)

_ENCODED = "token_ids array<int>, n_tokens bigint"
_DECODED = "decoded string"

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 40
_IDS_PER_CHUNK = 1 << 14


class Vocabulary(NamedTuple):
    """Token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a local file with one base64 token and rank per line. Only the driver needs the file."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens`` columns.

    A pattern match found in the vocabulary becomes a single token. Otherwise, the lowest-ranked
    pair is merged first, with ties going to the leftmost. There are no special tokens. Null or empty
    text yields no IDs. Duplicate rows are preserved, and columns with these names are overwritten.
    """
    encoder_bc = broadcast_object(docs.sparkSession, _Encoder(vocabulary))
    encode_udf = sliced_udf(lambda texts: encoder_bc.value.encode(texts), _ENCODED)
    return add_fields(docs, encode_udf(clean_text_col(text_col)))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into a ``decoded`` column, overwriting it if present.

    A null or empty list decodes to an empty string. Null or unknown IDs decode to U+FFFD, as does
    invalid UTF-8, such as a truncated multi-byte character.
    """
    lookup_bc = broadcast_object(df.sparkSession, _TokenLookup(vocabulary))
    decode_udf = sliced_udf(lambda id_lists: lookup_bc.value.decode(id_lists), _DECODED)
    return add_fields(df, decode_udf(quoted_col(ids_col)))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    codec_bc = broadcast_object(
        docs.sparkSession, (_Encoder(vocabulary), _TokenLookup(vocabulary))
    )

    def round_trip(texts: pa.Array) -> Columns:
        encoder, lookup = codec_bc.value
        encoded = encoder.encode(texts)
        return encoded | lookup.decode(encoded["token_ids"])

    return add_fields(
        docs,
        sliced_udf(round_trip, f"{_ENCODED}, {_DECODED}")(clean_text_col(text_col)),
    )


def decode_stream(
    chunks: Iterable[Sequence[int]], vocabulary: Vocabulary
) -> Iterator[str]:
    """Decode token IDs incrementally, yielding text after each chunk and on the final flush."""
    return _TokenLookup(vocabulary).stream(chunks)


class _Encoder(dict):
    """BPE encoder that caches packed IDs per text piece. The transducer runs only on a miss."""

    def __init__(self, vocabulary: Vocabulary):
        if any(bytes([byte]) not in vocabulary.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        self._ranks = vocabulary.ranks
        self._pieces = regex.compile(vocabulary.pattern)
        self._transducer = Transducer(vocabulary.ranks)

    def encode(self, texts: pa.Array) -> Columns:
        packed, byte_offsets = BytesIO(), [0]
        masked_texts = pc.replace_substring_regex(texts, _NEWER, "\ufffd")
        for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
            packed.writelines(map(self.__getitem__, self._split(text, masked_text)))
            byte_offsets.append(packed.tell())
        ids = np.frombuffer(packed.getbuffer(), np.intc)
        offsets = np.array(byte_offsets) // ids.itemsize
        return {"token_ids": to_list_array(offsets, ids), "n_tokens": np.diff(offsets)}

    def _split(self, text: str, masked_text: str) -> Iterator[str]:
        """Split ``text`` into pieces using the pattern's match offsets in ``masked_text``."""
        matches = self._pieces.finditer(masked_text, concurrent=False)
        if text == masked_text:
            return map(regex.Match.group, matches)
        return (text[match.start() : match.end()] for match in matches)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = [self._ranks[data]] if data in self._ranks else self._transducer.run(data)
        packed = array("i", ids).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class _TokenLookup:
    """Lookup table from token ID to bytes. Unknown IDs map to U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(rank, "\ufffd".encode())
            for rank in range(self._unknown + 1)
        ]
        self._bytes = pa.array(tokens, pa.binary())

    def decode(self, id_lists: pa.Array) -> Columns:
        chunked_rows = (
            _chunk_ids(row.values) if row.is_valid else () for row in id_lists
        )
        return {"decoded": ["".join(self.stream(chunks)) for chunks in chunked_rows]}

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        decoder = Utf8StreamDecoder()
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), self._unknown)
            tokens = self._bytes.take(ids)
            yield decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.close()


def _chunk_ids(ids: pa.Array) -> Iterator[np.ndarray]:
    values = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
    return (
        values[i : i + _IDS_PER_CHUNK] for i in range(0, len(values), _IDS_PER_CHUNK)
    )
