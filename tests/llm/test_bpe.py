"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.bpe import Vocabulary, decode_stream, decode_tokens, encode_texts
from tallymill.llm.bpe_transducer import Transducer
from tallymill.llm.utf8_stream import Utf8StreamDecoder
from tests.helpers import assert_same_rows, make_df
from tests.llm.brute_force import sha256
from tests.llm.texts import collect_in_doc_order, numbered

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"


def make_reference_encoder(vocabulary: Vocabulary):
    ranks, pattern = vocabulary
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def test_round_trip_report_matches_tiktoken(spark, corpus_dir, corpus, vocabulary):
    encode = make_reference_encoder(vocabulary)
    encoded = [
        (doc_id, text or "", encode(text or "")) for doc_id, text in corpus.items()
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_unicode_and_long_pretokens_round_trip(spark, vocabulary):
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{c}'s 1{c}. {c} x" for c in characters[i::64]) for i in range(64)
    ]
    texts += [
        "".join(rng.choices("etaoinsh", k=50_000)),
        "=" * 20_000,
        " " * 20_000 + "x",
    ]
    texts += ["<|endoftext|> is plain text", "漢" * 30_000]
    result = decode_tokens(encode_texts(numbered(spark, texts), vocabulary), vocabulary)
    result, encode = result.toArrow().to_pylist(), make_reference_encoder(vocabulary)
    assert [
        row["doc_id"] for row in result if row["token_ids"] != encode(row["text"])
    ] == []
    assert [row["doc_id"] for row in result if row["decoded"] != row["text"]] == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=30),
    st.text("abc", min_size=5, max_size=60),
    st.sampled_from([2, 1000]),
)
def test_transducer_matches_tiktoken_for_any_merge_order(merges, text, max_transitions):
    ranks = BYTE_VOCABULARY | {
        token.encode(): 256 + i for i, token in enumerate(merges)
    }
    expected = make_reference_encoder(Vocabulary(ranks, ".+"))(text)
    assert list(Transducer(ranks, max_transitions).run(text.encode())) == expected


def test_transducer_emits_tokens_with_bounded_lookahead(vocabulary):
    data = (
        b"a" * 5000 + bytes(random.Random(1).choices(b"etaoinsh", k=5000)) + b"-" * 5000
    )
    token_lengths = {rank: len(token) for token, rank in vocabulary.ranks.items()}
    byte_iter, emitted_bytes = iter(data), 0
    for token in Transducer(vocabulary.ranks).run(byte_iter):
        emitted_bytes += token_lengths[token]
        assert len(data) - byte_iter.__length_hint__() - emitted_bytes <= 2 * max(
            token_lengths.values()
        )
    assert emitted_bytes == len(data)


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decode_stream_emits_character_on_final_byte():
    chunks = [[byte] for byte in "é😀".encode() + b"\xe2"]
    expected = ["", "é", "", "", "", "😀", "", "\ufffd"]
    assert list(decode_stream(chunks, Vocabulary(BYTE_VOCABULARY))) == expected


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    token_id_lists = [None, [], [97, None, -1, 256, 10**12, 98], [0xC3]]
    tokens_df = make_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<bigint>"
    )
    expected = ["", "", "a" + "\ufffd" * 4 + "b", "\ufffd"]
    assert (
        collect_in_doc_order(
            decode_tokens(tokens_df, Vocabulary(BYTE_VOCABULARY)), "decoded"
        )
        == expected
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError):
        encode_texts(numbered(spark, []), Vocabulary({b"a": 0}))
