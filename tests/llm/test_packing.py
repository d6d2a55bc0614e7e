"""Packing: round trip of the tokens, no gaps, and few sequences."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starforge.llm import packing
from starforge.llm.packing import (WordTokenizer, pack, pack_rest, packed_documents, plan_packing, sequences, token_pieces,
                                   tokenizer_path)
from starforge.llm.staging import staged

SCHEMA = "doc_id long, text string, length string, rank int"


def _docs(spark, capacity):
    rng = random.Random(4)
    words = ["Straße", "don't", "café", "12,5", "naïve...", "you'll", "<|endoftext|>", " wide", "x" * 90, "áb"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " \n\n", "word " * (3 * capacity), "copy", "copy"]
    return [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])]


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def test_pieces_hold_the_tokens_of_each_text(spark):
    rows = _docs(spark, 128)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    found = {}
    for r in sorted(token_pieces(_frame(spark, rows[:-1]), tokenizer_path(), 128).collect(), key=lambda r: r.start):
        assert r.start == len(found.get(r.doc_id, [])) == 128 * r.piece and 0 < r.length <= 128
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert found == expected


def test_sequences_are_gapless_and_complete(spark):
    rows = _docs(spark, 128)
    packed = packed_documents(_frame(spark, rows), tokenizer_path(), 128).collect()
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
        total += at
    assert len(places) <= 1.1 * -(-total // 128)
    assert sum(r.doc_id == 7 and r.piece == 0 for r in packed) == 2


def test_sequences_can_be_read_whole(spark):
    pieces = pack(staged(token_pieces(_frame(spark, [(1, "one two"), (2, "three")]), tokenizer_path()), "test-pieces"))
    ids = {r.doc_id: r.ids for r in pieces.collect()}
    whole = sequences(pieces).collect()
    assert len(whole) == 1 and zlib.crc32(whole[0].ids) in {zlib.crc32(ids[1] + ids[2]), zlib.crc32(ids[2] + ids[1])}


def test_empty_table(spark):
    assert packed_documents(_frame(spark, []), tokenizer_path()).collect() == []


def test_plans_come_near_the_least_number_of_sequences():
    rng = np.random.default_rng(3)
    for scale in (1, 200):
        lengths = np.minimum(2048, rng.lognormal(6.2, 0.9, 3000).astype(int) + 1)
        counts = {int(n): int(c) * scale for n, c in zip(*np.unique(lengths, return_counts=True))}
        plan = plan_packing(counts)
        used = {int(s + k) for n, at in plan.items()
                for f, e, s in zip(at.first, [*at.first[1:], counts[n]], at.sequence) for k in range(e - f)}
        least = -(-sum(n * c for n, c in counts.items()) // 2048)
        assert len(used) <= 1.01 * least + 1


def test_best_fit_uses_every_length_once():
    groups = pack_rest({3: 10, 5: 7, 1: 100}, 10)
    used = {}
    for times, held in groups:
        assert sum(held) <= 10
        for n in held:
            used[n] = used.get(n, 0) + times
    assert used == {3: 10, 5: 7, 1: 100}


def test_long_words_are_not_remembered():
    with open(tokenizer_path(), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    first, again = (list(tokenizer.encode_all(["short " + "longword" * 500, "short"])) for _ in range(2))
    assert first == again and list(tokenizer.memo) == ["short"] and tokenizer.memo_bytes > 0


def _tokenizer():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return WordTokenizer(file.read())


def test_words_of_letters_go_straight_to_the_model():
    texts = ["Straße und Öfen", "ÉTÉ plain Words", "ªº µ ÿ"]
    expected = [_tokenizer().tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    tokenizer = _tokenizer()
    tokenizer.tokenizer = None
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode_all(texts)] == expected


def test_remembered_words_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(packing, "_MEMO_BYTES", 20_000)
    tokenizer = _tokenizer()
    text = " ".join(f"{chr(97 + i % 26)}{'xyz'[i % 3]}{chr(97 + i // 26)}!? it's ΟΔΟΣ" for i in range(500))
    ids, again = tokenizer.encode_all([text, text])
    assert ids == again
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(tokenizer.memo) + len(tokenizer.older) <= 20_000 / 190 + 2
