"""Byte-level BPE as a finite-state transducer, and its decoder as a UTF-8 state machine.

A sequence of tokens is the BPE encoding of its bytes exactly when each pair of neighbours is
the encoding of its own bytes.  That gives a nondeterministic transducer: it reads the bytes of
a token, writes the token, and goes on with any token that may follow.  A state of the
deterministic one holds every reading still open: the last token written, the bytes read since,
and the tokens the readings don't share yet.  States and moves are made when a text first needs
them; a token is written as soon as all open readings agree on it, which takes no more bytes
than the longest token has.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, kept, slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Texts are cut into these pieces before merging; no token crosses them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States, pairs and words that a worker remembers.
MOST_STATES = 200_000
MOST_PAIRS = 500_000
MOST_WORDS = 300_000
_REMEMBERED_LENGTH = 32
#: Bytes of one piece after which the tokens that are certain are written.
_LONG_PIECE = 4096
_NO_RANK = 1 << 40
#: A piece always starts at a space before another character, so texts are cut there first.
_WORD_START = re.compile(r" (?=\S)").split


def read_ranks(data: str) -> dict[bytes, int]:
    """Tokens and their ids from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, data.splitlines())}


class _State:
    """``readings``: (bytes since the last token as a node of the vocabulary's prefix tree, last token)."""

    __slots__ = ("moves", "readings")

    def __init__(self, readings: tuple[tuple[int, int], ...]):
        self.readings = readings
        #: Per byte: the token that ends with it in the encoding of all bytes so far, and the next state.
        self.moves: dict[int, tuple[int, _State]] = {}


class Encoder:
    """Ids of texts under ``ranks``, the same as merging the lowest rank first gives."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.neighbours: dict[int, bool] = {}
        self.steps: dict[int, list[tuple[int, bytes, bytes]]] = {}
        #: Prefix tree: node * 256 + byte gives the next node; nodes know their depth and token.
        self.tree: dict[int, int] = {}
        self.depth, self.token = [0], [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                after = self.tree.get(node << 8 | byte)
                if after is None:
                    after = self.tree[node << 8 | byte] = len(self.depth)
                    self.depth.append(self.depth[node] + 1)
                    self.token.append(-1)
                node = after
            self.token[node] = rank
        self._forget()

    def _forget(self) -> None:
        self.start = _State(((0, -1),))
        self.states = {self.start.readings: self.start}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        first, *others = _WORD_START(text)
        known = self.words
        learnt: dict[str, bytes] = {}
        for word in set(others).difference(known):
            ids = learnt[word] = self._encode_pieces(" " + word)
            if len(word) <= _REMEMBERED_LENGTH and len(known) < MOST_WORDS:
                known[word] = ids
        if learnt:
            found = [known[word] if word in known else learnt[word] for word in others]
        else:
            found = map(known.__getitem__, others)
        return self._encode_pieces(first) + b"".join(found)

    def _encode_pieces(self, text: str) -> bytes:
        ids = array("I")
        for piece in self.split(text):
            ids.extend(self.encode_piece(piece.encode()))
        return ids.tobytes()

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.states) > MOST_STATES:
            self._forget()
        ids: list[int] = []
        ends: list[int] = []
        state = self.start
        for byte in data:
            token, state = state.moves.get(byte) or self._move(state, byte)
            if token < 0:  # a vocabulary may hold tokens that merging never builds
                *_, (_, parts) = self._merges(data)
                return [self.ranks[part] for part in parts]
            ends.append(token)
            if len(ends) == _LONG_PIECE:
                shared = self._shared(state, ends)
                ids += self._walk(ends, shared)
                del ends[:shared]
        return ids + self._walk(ends, len(ends))

    def _shared(self, state: _State, ends: list[int]) -> int:
        """Up to which byte all open readings have the same tokens."""
        starts = {len(ends) - self.depth[node] for node, _ in state.readings}
        while len(starts) > 1:
            last = max(starts)
            starts.remove(last)
            starts.add(last - len(self.tokens[ends[last - 1]]))
        return starts.pop()

    def _walk(self, ends: list[int], at: int) -> list[int]:
        ids = []
        while at:
            ids.append(ends[at - 1])
            at -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _move(self, state: _State, byte: int) -> tuple[int, _State]:
        """Adds the move of ``state`` on ``byte``."""
        readings, ended = [], -1
        for node, last in state.readings:
            after = self.tree.get(node << 8 | byte)
            if after is not None:
                readings.append((after, last))
                token = self.token[after]
                if token >= 0 and ended < 0 and self._may_follow(last, token):
                    ended = token
        readings.append((0, ended))
        key = tuple(readings)
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = _State(key)
        state.moves[byte] = move = (ended, after)
        return move

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether the bytes of both tokens are encoded as these two tokens."""
        pair = last << 32 | token
        found = self.neighbours.get(pair)
        if found is None:
            if len(self.neighbours) > MOST_PAIRS:
                self.neighbours.clear()
            found = self.neighbours[pair] = self._stay_apart(last, token)
        return found

    def _stay_apart(self, last: int, token: int) -> bool:
        """Follows the merges within both tokens, lowest rank first, until the parts at their
        border would merge before the next of them, or none is left."""
        right = self._steps(token)
        if last < 0:
            return right[-1][1] == self.tokens[token]
        left = self._steps(last)
        i = j = 0
        while True:
            (next_left, _, part), (next_right, other, _) = left[i], right[j]
            across = self.ranks.get(part + other, _NO_RANK)
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == _NO_RANK:
                return i == len(left) - 1 and j == len(right) - 1
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _steps(self, token: int) -> list[tuple[int, bytes, bytes]]:
        """Before each merge within a token: its rank, the first and the last part; then no rank.
        A token that merging doesn't build gets a step that is never reached."""
        found = self.steps.get(token)
        if found is None:
            found = [(rank, parts[0], parts[-1]) for rank, parts in self._merges(self.tokens[token])]
            if found[-1][1] != self.tokens[token]:
                found.append(found[-1])
            self.steps[token] = found
        return found

    def _merges(self, data: bytes) -> Iterator[tuple[int, list[bytes]]]:
        """The definition of the encoding: the pair of lowest rank merges first, then the leftmost.
        Gives the parts before each merge with its rank, and at last the tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank = self.ranks.get
        while True:
            ranks = [rank(a + b, _NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(ranks, default=_NO_RANK)
            yield least, parts
            if least == _NO_RANK:
                return
            at = ranks.index(least)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]


class Decoder:
    """Text of ids that arrive bit by bit.  Its state is the beginning of a character whose last
    bytes are still to come, so no output ever holds half a character."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int]) -> str:
        """The characters that ``ids`` complete; bytes that are no UTF-8 become U+FFFD."""
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def finish(self) -> str:
        """What is left when no more ids come; the decoder can then start on another text."""
        left = self.characters.decode(b"", final=True)
        self.characters.reset()
        return left


def _coders(data: str) -> tuple[Encoder, Decoder]:
    ranks = read_ranks(data)
    return Encoder(ranks), Decoder(ranks)


def encoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` (doc_id, text) as rows doc_id, ids (little-endian 32-bit) and decoded, the text
    that the ids give back.  Null and empty texts have no ids; every row stays, repeated ones too."""
    with open(ranks_file, encoding="ascii") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = kept(_coders, vocabulary.value)
        for batch in slices(batches, 256, keep=_coders):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            texts = [decoder.feed(np.frombuffer(i, "<u4").tolist()) + decoder.finish() for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(texts)],
                                             ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encoded(corpus_table(spark, folder), ranks_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
