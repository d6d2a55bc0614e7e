"""Phrases whose words occur together more often than chance, mined by partitioning.

A phrase with ``min_count`` occurrences in the corpus has at least ``min_count / SHARDS`` of them
in one of the shards.  So each shard is mined completely at that lower support, the phrases
found in any shard are united, and only these candidates are counted over the whole corpus.

Both passes count phrases first within a task.  What they hand on is packed: one row per bucket
of phrases (a bucket holds all occurrences of its phrases) instead of one per phrase.  The first
pass hands on 64-bit digests only; phrases of equal digest merely make an extra candidate.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, slices, staged

#: Above half of ``min_count`` shards, a local support of one would keep every phrase.
SHARDS = 3
#: Text that a task counts at once, and text per bucket of phrases.
CHUNK_BYTES = 12_000_000
BUCKET_BYTES = 32_000_000
_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
#: Between pieces stands a byte that no UTF-8 text holds.
_BREAK = b"\xff"
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_ZSTD = pa.Codec("zstd")


def phrase_counts(data: bytes, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``longest`` words within the pieces of ``data``, lower-cased text with
    ``_BREAK`` between pieces: the different phrases in order of their words, and their counts."""
    spaced = pa.array([data.replace(_BREAK, b" " + _BREAK + b" ")], pa.large_binary())
    words = pc.split_pattern(spaced, b" ").flatten().dictionary_encode()
    names = words.dictionary.to_numpy(zero_copy_only=False)
    order = np.argsort(names)
    codes = np.argsort(order)[words.indices.to_numpy()]
    names = names[order]
    codes = codes[codes > 0] if names[0] == b"" else codes
    base = len(names) + 1
    ends = codes == len(names) - 1 if names[-1] == _BREAK else np.zeros(len(codes), bool)  # the break sorts last
    at, phrases = np.flatnonzero(~ends), np.array([], object)
    last = codes[at].astype(np.int64)
    for length in range(1, longest + 1):
        if length > 1:
            inside = at + length - 1 < len(codes)
            at, last = at[inside], last[inside]
            inside = ~ends[at + length - 1]
            at, last = at[inside], last[inside]
            last = last * base + codes[at + length - 1]
        if not len(at):
            return
        keys, last, counts = np.unique(last, return_inverse=True, return_counts=True)
        phrases = names[keys] if length == 1 else phrases[keys // base] + b" " + names[keys % base]
        yield phrases, counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts (columns lang, text) joined per language, about ``CHUNK_BYTES`` at a time."""
    texts: dict[str, list[bytes]] = defaultdict(list)
    held = 0
    for batch in slices(batches, 500):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            texts[lang].append(text.encode().translate(_BYTES))
            held += len(texts[lang][-1])
        if held > CHUNK_BYTES:
            yield from ((lang, _BREAK.join(parts)) for lang, parts in texts.items())
            texts.clear()
            held = 0
    yield from ((lang, _BREAK.join(parts)) for lang, parts in texts.items())


def _digests(lang: str, phrases: np.ndarray) -> np.ndarray:
    own = pd.util.hash_array(np.array([lang], object))[0]
    return pd.util.hash_array(phrases, categorize=False) ^ own


def _dealt(digests: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of every bucket that has any, in their order."""
    bucket = (digests % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    yield from zip(bucket[order[starts]].tolist(), np.split(order, starts[1:]), strict=True)


def _packed(values: np.ndarray | bytes) -> bytes:
    data = values if isinstance(values, bytes) else values.tobytes()
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _row(bucket: int, *columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), *(pa.array([c]) for c in columns)],
                                      ["bucket", *"abc"[:len(columns)]])


def shard_candidates(texts: DataFrame, longest: int, min_count: int, buckets: int, shards: int = SHARDS) -> DataFrame:
    """Digests of the phrases that reach ``min_count / shards`` in a shard: bucket, a (packed).
    A shard is every ``shards``-th partition of ``texts`` (lang, text)."""
    support = math.ceil(min_count / shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for lang, data in _by_language(batches):
            for phrases, counts in phrase_counts(data, longest):
                digests = _digests(lang, phrases)
                for bucket, rows in _dealt(digests, buckets):
                    yield _row(bucket, shard, digests[rows].tobytes(), _packed(counts[rows].astype("<u4")))

    def mine(table: pa.Table) -> pa.Table:
        digests = np.frombuffer(b"".join(table["b"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(map(_unpacked, table["c"].to_pylist())), "<u4")
        found, at = np.unique(digests, return_inverse=True)
        kept = found[np.bincount(at, counts, len(found)) >= support]
        return pa.table({"bucket": table["bucket"][:1], "a": pa.array([kept.tobytes()], pa.binary())})

    return (texts.mapInArrow(count, "bucket long, a long, b binary, c binary")
            .groupBy("bucket", "a").applyInArrow(mine, "bucket long, a binary"))


def frequent_phrases(texts: DataFrame, longest: int, min_count: int, buckets: int, shards: int = SHARDS) -> DataFrame:
    """Phrases of ``texts`` (lang, text, no nulls) with at least ``min_count`` occurrences in a
    language: lang, phrase, words, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _by_language(batches):
            for phrases, counts in phrase_counts(data, longest):
                for bucket, rows in _dealt(_digests(lang, phrases), buckets):
                    yield _row(bucket, lang, _packed(b"\n".join(phrases[rows])), _packed(counts[rows].astype("<u4")))

    def total(candidates: pa.Table, counted: pa.Table) -> pa.Table:
        wanted = np.unique(np.frombuffer(b"".join(candidates["a"].to_pylist()), np.uint64))
        totals: Counter[tuple[str, bytes]] = Counter()
        rows: dict[str, list[tuple[bytes, bytes]]] = defaultdict(list)
        for lang, phrases, counts in zip(*(counted[c].to_pylist() for c in "abc"), strict=True):
            rows[lang].append((_unpacked(phrases), _unpacked(counts)))
        for lang, parts in rows.items():
            phrases = np.array(b"\n".join(p for p, _ in parts).split(b"\n"), object)
            digests = _digests(lang, phrases)
            own = wanted[np.searchsorted(wanted[:-1], digests)] == digests if len(wanted) else np.zeros(len(digests), bool)
            counts = np.frombuffer(b"".join(c for _, c in parts), "<u4")[own].tolist()
            for phrase, n in zip(phrases[own].tolist(), counts, strict=True):
                totals[lang, phrase] += n
        kept = [(lang, phrase.decode(), phrase.count(b" ") + 1, n)
                for (lang, phrase), n in totals.items() if n >= min_count]
        columns = list(zip(*kept, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()),
                                                        strict=True)], ["lang", "phrase", "words", "n"])

    candidates = shard_candidates(texts, longest, min_count, buckets, shards)
    counted = texts.mapInArrow(count, "bucket long, a string, b binary, c binary")
    return (candidates.groupBy("bucket").cogroup(counted.groupBy("bucket"))
            .applyInArrow(total, "lang string, phrase string, words int, n long"))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, covered_percent: int = 50,
                 best: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``best`` phrases of every language in ``docs`` (lang, text): lang, rank, phrase, a, l, r,
    n, score.

    A phrase of 2 to ``longest`` words scores how much more often it occurs (a) than its two
    parts (l, r) would meet by chance, in millionths, cut where that is least; n counts the
    words of the language.  Phrases that occur mostly (``covered_percent``) inside one longer
    phrase are left out.  Null languages are ``und`` and null texts empty; repeated rows count
    each time, and an empty table has no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = staged(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("n"),
                                             F.sum(F.octet_length("text")).alias("bytes")), "language-sizes")
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 0) / BUCKET_BYTES))
    counts = staged(frequent_phrases(texts, longest, min_count, buckets, shards), "phrase-counts")
    words = F.split("phrase", " ")
    long = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w"))
    part = counts.select(F.col("lang").alias("lang"), F.col("phrase").alias("part"), "n")

    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words")), " ").alias("rest"))
    rated = (cuts.join(part.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(part.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole["a"] * F.col("a").cast("decimal(12,0)"),
                            whole["l"] * whole["r"])
    scored = (rated.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    spans = long.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    spans = spans.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    covers = (spans.select("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(F.broadcast(sizes) if sizes.count() <= 10_000 else sizes, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n",
                    F.col("cut.score").cast("long").alias("score")))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in every language of the corpus."""
    return collocations(corpus_table(spark, folder))
