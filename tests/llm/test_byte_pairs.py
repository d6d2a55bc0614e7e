"""Byte-pair encoding against the tiktoken library, and round trips through the decoder."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.byte_pairs import RANKS_FILE, SPLIT_PATTERN, Decoder, Encoder, encoded, read_ranks


@pytest.fixture(scope="module")
def coders():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), encoding="ascii") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(ranks), Decoder(ranks), library


@given(st.lists(st.one_of(st.text(max_size=12), st.sampled_from(
    ["the", " The", "ing", "  ", "\n \n", " \t", "\x1c", "\x85", "don't", "ß", "éè", "漢字", "🙂", "a" * 40, "0042", "²Ⅷ"])),
    max_size=12).map("".join))
@settings(max_examples=400, deadline=None)
def test_ids_equal_the_library(coders, text):
    encoder, decoder, library = coders
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == library.encode_ordinary(text)
    assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == text


def test_long_pieces_are_written_on_the_way(coders):
    encoder, _, library = coders
    for text in ("ab" * 9000 + "tion" * 3000, "xyzzy" * 5000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_tokens_that_merging_never_builds():
    # Made up for the test: "abc" can't be built from single bytes, as neither "ab" nor "bc" is a token.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"cd": 257}
    library = tiktoken.Encoding("odd", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abc", "abcd", "xabc", "abcabc", "cdcd"):
        assert np.frombuffer(Encoder(ranks).encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_half_characters_wait_and_broken_ones_are_replaced(coders):
    _, decoder, library = coders
    first, *rest = library.encode_single_token("é".encode()[:1]), library.encode_single_token("é".encode()[1:])
    assert decoder.feed([first]) == ""
    assert decoder.feed(rest) == "é"
    assert decoder.feed([first]) + decoder.finish() == "�"


def test_rows_with_nulls_repeats_and_clashing_columns(spark, coders):
    rows = [(1, "The same", 5), (1, "The same", 5), (2, None, 6), (3, "", 7), (None, "word " * 30_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    found = encoded(docs, path).collect()
    assert sorted(len(r.ids) // 4 for r in found) == sorted(len(coders[2].encode_ordinary(t or "")) for _, t, _ in rows)
    assert sorted(r.decoded for r in found) == sorted(t or "" for _, t, _ in rows)
    assert encoded(docs.limit(0), path).count() == 0
