"""Packing of tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how to pack, and it has at most ``capacity``
entries at any corpus size.  Patterns of a few lengths that fill a sequence are enumerated,
non-negative least squares fits how often to repeat each so that together they use up the
histogram, and the counts are rounded down to what is there.  The lengths left over are
packed best fit, longest first.  The plan then names, for the k-th piece of each length, its
sequence and place; pieces are numbered per length in parallel and look their place up.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.staging import corpus_table, kept, slices, staged

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 0
#: Partners tried per length when patterns of three and four lengths are enumerated.
PARTNERS = 8
SWEEPS = 6
#: Bytes of words and ids that a worker remembers, and the longest word among them.
_MEMO_BYTES = 100_000_000
_MEMO_LENGTH = 64
#: What Python needs for an entry besides its characters and ids.
_ENTRY_BYTES = 190
_LETTERS = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿ]+")
_MARK = re.compile(r"[.,](?<=[^\W\d_][.,])(?=[ \n])")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Memo(dict):
    """Token ids of words; a word that is missing is looked up with ``learn``."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        return self.learn(word)


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering words already seen.

    The vocabulary's merges never cross white space, so a text's ids are its words' ids one
    after another.  Letters are also never merged with what follows them.  Latin ones go straight
    to the vocabulary's model, and anything else takes the whole tokenizer.  When half of the memory
    is full, the words learned become the older ones, of which only those seen again are kept.
    """

    def __init__(self, data: str):
        self.tokenizer = Tokenizer.from_str(data)
        self.model = self.tokenizer.model
        self.letters = str.maketrans({c: self._as_merged(c) for c in map(chr, range(256)) if c.isalpha()})
        self.memo = _Memo(self._learn)
        self.older: dict[str, bytes] = {}
        self.memo_bytes = 0

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(self.memo.__getitem__, _same_tokens(text).replace("\n", " ").split(" ")))

    def _as_merged(self, letter: str) -> str:
        """The letter as the vocabulary spells it: normalised, a character for each of its bytes."""
        normal = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _learn(self, word: str) -> bytes:
        data = self.older.get(word)
        if data is None:
            data = self._ids(word)
        if len(word) <= _MEMO_LENGTH:
            if self.memo_bytes > _MEMO_BYTES // 2:
                self.older, self.memo, self.memo_bytes = self.memo, _Memo(self._learn), 0
            self.memo[word] = data
            self.memo_bytes += _ENTRY_BYTES + 5 * len(word)
        return data

    def _ids(self, word: str) -> bytes:
        start = _LETTERS.match(word)
        if start and max(word) <= "\xff":
            if start.end() < len(word):
                return self.memo[start[0]] + self.memo[word[start.end():]]
            ids = [token.id for token in self.model.tokenize(word.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _same_tokens(text: str) -> str:
    """A text with the same tokens and fewer different words: Latin letters in lower case, and
    full stops and commas apart from the letter before them, as the vocabulary has both."""
    if "<|" in text:
        return text
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return _MARK.sub(r" \g<0>", text).lower()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``docs`` (doc_id, text) as token pieces: doc_id, piece, start, length and ids
    (little-endian 32-bit), each document closed by the end-of-text id and cut only where it
    is longer than ``capacity``.  Null texts hold the end-of-text id alone."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept(WordTokenizer, vocabulary.value)
        for batch in slices(batches, 256, keep=WordTokenizer):
            columns: list[list] = [[], [], [], [], []]
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode_all(texts), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    for column, value in zip(columns, (doc_id, piece, start, len(part) // 4, part), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                          pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def enumerate_patterns(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Fullest patterns of one to four of the given lengths, longest length first."""
    present = np.sort(lengths)

    def largest(room: int) -> int:
        at = int(np.searchsorted(present, room, side="right"))
        return int(present[at - 1]) if at else 0

    patterns: dict[tuple[int, ...], None] = {}
    for first in present[::-1].tolist():
        second = largest(capacity - first)
        patterns[(first, second) if second else (first,)] = None
        room = capacity - first
        smaller = present[present <= room]
        for partner in smaller[np.linspace(0, len(smaller) - 1, PARTNERS).astype(int)].tolist() if len(smaller) else ():
            third = largest(room - partner)
            patterns[tuple(sorted((first, partner, third) if third else (first, partner), reverse=True))] = None
            half = largest((room - partner) // 2)
            fourth = largest(room - partner - half) if half else 0
            if fourth:
                patterns[tuple(sorted((first, partner, half, fourth), reverse=True))] = None
    return sorted(patterns, key=lambda p: (-sum(p), len(p), p))


def fit_repeats(patterns: list[tuple[int, ...]], counts: Mapping[int, int]) -> np.ndarray:
    """Non-negative least squares by coordinate descent: repeats x >= 0 that bring the
    lengths used closest to ``counts``."""
    left = defaultdict(float, counts)
    repeats = np.zeros(len(patterns))
    uses = [[(n, p.count(n)) for n in set(p)] for p in patterns]
    norms = [sum(k * k for _, k in use) for use in uses]
    for _ in range(SWEEPS):
        for i, use in enumerate(uses):
            step = max(sum(k * left[n] for n, k in use) / norms[i], -repeats[i])
            if step:
                repeats[i] += step
                for n, k in use:
                    left[n] -= k * step
    return repeats


def pack_rest(counts: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit, longest first, for whole counts of lengths at a time: (repeats, lengths)."""
    open_bins: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            if room is None:
                each = min(capacity // length, left)
                bins, held, room = left // each, (), capacity
            else:
                bins, held = open_bins[room].pop()
                each = min(room // length, left)
                if left // each < bins:
                    open_bins[room].append((bins - left // each, held))
                    bins = left // each
            open_bins[room - each * length].append((bins, held + (length,) * each))
            left -= bins * each
    return [group for groups in open_bins.values() for group in groups]


@dataclass(frozen=True)
class Places:
    """For pieces of one length: from rank ``first[i]`` on, sequences from ``sequence[i]`` at
    ``offset[i]``."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_packing(counts: Mapping[int, int], capacity: int = CAPACITY) -> dict[int, Places]:
    """Place of the k-th piece of every length, from the histogram of lengths."""
    left = {n: c for n, c in counts.items() if c}
    groups: list[tuple[int, tuple[int, ...]]] = []
    patterns = enumerate_patterns(np.array(list(left), np.int64), capacity) if left else []
    repeats = fit_repeats(patterns, left)
    for i in np.argsort(-repeats, kind="stable").tolist():
        pattern = patterns[i]
        times = min([int(repeats[i]), *(left[n] // pattern.count(n) for n in set(pattern))])
        if times > 0:
            groups.append((times, pattern))
            for n in pattern:
                left[n] -= times
    groups += pack_rest({n: c for n, c in left.items() if c}, capacity)
    spans: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for times, pattern in groups:
        offset = 0
        for n in pattern:
            spans[n].append((used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return {n: Places(*np.array(rows, np.int64).T) for n, rows in spans.items()}


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: 0, 1, ... among the pieces of a length.  A length's pieces are dealt over
    several groups by hash, and the groups' sizes give each its first number."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start_rank")))
    within = Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns if c != "length"])
    return (dealt.withColumn("own_rank", F.row_number().over(within) - 1)
            .join(firsts, ["length", "part"])
            .withColumn("rank", F.col("start_rank") + F.col("own_rank"))
            .drop("part", "own_rank", "start_rank"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to staged ``pieces`` (doc_id, piece, length in
    1..``capacity``, ...).  Sequences are filled without gaps from 0; repeated rows get places
    of their own."""
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_packing(counts, capacity)
    ranked = _ranked(pieces)
    names = ranked.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(names.index("length")).to_numpy()
            ranks = batch.column(names.index("rank")).to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths).tolist():
                own = lengths == length
                at = places[length]
                span = np.searchsorted(at.first, ranks[own], side="right") - 1
                sequence[own] = at.sequence[span] + ranks[own] - at.first[span]
                offset[own] = at.offset[span]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    kinds = dict(ranked.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long").drop("rank")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of ``docs`` with a digest of their ids (ids_crc32) and their place."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack(staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                       "token-pieces"), capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole token sequences (sequence_id, ids) of packed pieces that still carry ids."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
                    .alias("ids")))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 2048 tokens."""
    return packed_documents(corpus_table(spark, folder), tokenizer_path())


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents handed over, packed into sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_path())
