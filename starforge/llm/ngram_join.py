"""Similarity join of documents on the Jaccard index of their word n-grams.

The documents by n-grams incidence matrix M is sparse; ``M x M^T`` holds the overlap of
every pair.  The product is formed column block by column block (n-grams are dealt over
tasks by their hash) and only where it can matter:

1. *Which documents can have a partner.*  With overlap bounds derived from set sizes, two
   documents over the threshold share a known number of n-grams among the first
   ``n - ceil(t n) + k`` of each (in hash order).  N-grams of those heads are sorted over
   the cluster; a document with too few n-grams seen twice is finished.
2. *Columns.*  For the others, n-grams are ordered by frequency and only the rarest
   ``n - ceil(t n) + 1`` of a document enter the product, so text that many documents
   share costs nothing unless it makes up most of a document.
3. *Product.*  Equal sets are one row.  Each column first meets its most central document
   only (a number of products linear in the entries), which joins large groups of near
   copies.  Then the columns meet the pairs of documents that are still in different
   components.  Documents of one component, size and place in a column form a cell, and only
   cells after which enough n-grams remain for the overlap that their sizes ask for are
   multiplied out.  The pairs found get their exact overlap.

No pair in different components is left out, so components are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.staging import BROADCAST_ROWS, broadcast_ids, corpus_table, slices, staged

WORDS = 5
PERCENT = 75
#: Extra n-grams in a document's head, as a share of its set, that a partner must match.
HEAD_SHARE = 0.12
#: Pairs per matrix entry up to which the columns are multiplied out at once.
PAIRS_PER_ENTRY = 10
_MEMO_WORDS = 200_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def _required(n, percent: int):
    """ceil(n * percent / 100): the least overlap of a set of n with any partner."""
    return (n * percent + 99) // 100


def _slack(n):
    return np.maximum(1, np.ceil(np.asarray(n) * HEAD_SHARE)).astype(np.int64)


def shingle_set(text: bytes | None, words: int, memo: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text (A-Z lower-cased).

    A text with fewer words is one n-gram of all its words; without words the set is empty.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(memo) > _MEMO_WORDS:
        memo.clear()
    hashed = np.empty(len(tokens), np.uint64)
    for i, token in enumerate(tokens):
        value = memo.get(token)
        if value is None:
            value = xxhash.xxh64_intdigest(token)
            if len(token) < 64:
                memo[token] = value
        hashed[i] = value
    span = min(words, len(tokens))
    count = len(tokens) - span + 1
    grams = np.full(count, span, np.uint64)
    for i in range(span):
        grams = grams * _MIX[i % 5] + hashed[i:i + count]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams * _MIX[1])


def _set_key(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def shingle_rows(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                 heads_only: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, set_key (equal for equal sets) and
    grams: the whole set, or only its head with values cut to 48 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[bytes, int] = {}
        for batch in slices(batches):
            sets = [shingle_set(t, words, memo)
                    for t in batch.column(1).cast(pa.binary()).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = pa.array([_set_key(s) for s in sets], pa.binary())
            if heads_only:
                ends = sizes - _required(sizes, percent) + _slack(sizes)
                sets = [s[:e] >> np.uint64(16) for s, e in zip(sets, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), keys, _lists(sets)],
                ["doc_id", "n_shingles", "set_key", "grams"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, grams array<long>")


def _repeated_per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by n-gram: how many n-grams of a document a neighbouring row repeats.

    The first and last row of a partition count as repeated, as their neighbour may lie in
    the next one; this can only keep a document too many.
    """

    def hits(doc_ids: np.ndarray) -> pa.RecordBatch:
        ids, counts = np.unique(doc_ids, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["doc_id", "hits"])

    last, last_repeated = None, True
    for batch in batches:
        grams, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(grams):
            continue
        if last is not None:
            grams, ids = np.append(last[0], grams), np.append(last[1], ids)
        same = grams[1:] == grams[:-1]
        repeated = np.append(same, False) | np.append(last_repeated, same)
        yield hits(ids[:-1][repeated[:-1]])
        last, last_repeated = (grams[-1], ids[-1]), bool(repeated[-1])
    if last is not None:
        yield hits(np.array([last[1]], np.int64))


def _candidates(heads: DataFrame, percent: int) -> DataFrame:
    """One document (the first) of every distinct set that can have a different partner."""
    entries = heads.select(F.explode("grams").alias("gram"), "doc_id")
    hits = (entries.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram", "doc_id")
            .mapInArrow(_repeated_per_document, "doc_id long, hits long")
            .groupBy("doc_id").agg(F.sum("hits").alias("hits")))
    classes = heads.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    partner = F.floor((F.col("n_shingles") * percent + 99) / 100)
    needed = F.greatest(F.lit(1), F.ceil(partner * HEAD_SHARE))
    return (classes.join(hits, "doc_id").where(F.col("hits") >= needed)
            .select("doc_id", F.col("set_key").alias("class_key")))


def _columns(rows: DataFrame, percent: int) -> DataFrame:
    """Matrix entries (gram, row, n, own, place) of the rarest n-grams of each row; ``own`` is
    how many of its n-grams no other row has, ``place`` where the n-gram stands, from 0, in the
    row's order of frequency."""
    entries = rows.select("row", "n", F.explode("grams").alias("gram"))
    frequent = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = (entries.join(frequent, "gram").groupBy("row", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("shared")))
    own = F.col("n") - F.size("shared")
    taken = F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1 - own
    return (shared.withColumn("taken", taken.cast("int")).where("taken > 0")
            .select("row", "n", own.alias("own"),
                    F.posexplode(F.slice("shared", F.lit(1), F.col("taken"))).alias("at", "s"))
            .select(F.col("s.gram").alias("gram"), "row", "n", "own", (F.col("own") + F.col("at")).alias("place")))


def _fitting(percent: int):
    """Sizes that allow the threshold at all."""
    return (F.least("n", "m") * 100) >= (F.greatest("n", "m") * percent)


def _sets_of(rows: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """The rows that ``pairs`` name on one side; all rows when the names are too many to send."""
    named = staged(pairs.select(F.col(side).alias("row")).distinct(), "paired-rows")
    return rows.join(F.broadcast(named), "row", "left_semi") if named.count() <= BROADCAST_ROWS else rows


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b) those whose exact overlap reaches the threshold."""
    pairs = staged(pairs.select("a", "b"), "row-pairs")
    left = _sets_of(rows, pairs, "a").select(F.col("row").alias("a"), F.col("n").alias("na"), F.col("grams").alias("ga"))
    right = _sets_of(rows, pairs, "b").select(F.col("row").alias("b"), F.col("n").alias("nb"), F.col("grams").alias("gb"))
    overlap = F.size(F.array_intersect("ga", "gb"))
    return (pairs.join(right, "b").join(left, "a")
            .withColumn("overlap", overlap)
            .where(F.col("overlap") * 100 >= (F.col("na") + F.col("nb") - F.col("overlap")) * percent)
            .select("a", "b"))


def _central_pairs(entries: DataFrame, percent: int, salt: int) -> DataFrame:
    """Each row with the central row that most of its columns name: one product per row."""
    order = F.struct(F.col("own") / F.col("n") if salt == 0 else F.xxhash64(F.lit(salt), "row"),
                     F.col("row").alias("b"), F.col("n").alias("m"))
    central = (entries.groupBy("gram").agg(F.min(order).alias("c"))
               .select("gram", "c.b", "c.m"))
    counts = (entries.join(central, "gram").where((F.col("row") != F.col("b")) & _fitting(percent))
              .groupBy("row", "b").agg(F.count(F.lit(1)).alias("overlap")))
    return (counts.groupBy(F.col("row").alias("a"))
            .agg(F.max(F.struct("overlap", "b")).alias("best")).select("a", "best.b"))


def _open_entries(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Entries, with their row's component, of the columns that still hold several."""
    named = (entries.join(labels, "row", "left")
             .withColumn("component", F.coalesce("component", "row")))
    spread = named.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return named.join(spread.where("lo < hi").select("gram"), "gram")


_CELL = ["gram", "component", "n", "place"]
_OTHER_CELL = ["gram", "component_b", "m", "place_b"]


def _fitting_cells(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of cells of a column whose rows can reach the overlap that their sizes ask for, with
    the number of ``pairs`` of rows they stand for.  A cell holds the rows of a component that have
    the same size and place, so rows that cannot link never meet, however many share an n-gram.

    The rarest n-gram two rows share is followed by all others they share, so it stands early
    enough in both; where it would stand too late, the column does not name the pair.
    """
    cells = entries.groupBy(*_CELL).agg(F.count(F.lit(1)).cast("double").alias("k"))
    other = cells.toDF(*_OTHER_CELL, "k_b")
    most = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("place_b"))
    enough = most * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    return (cells.join(other, "gram").where((F.col("component") < F.col("component_b")) & enough)
            .select(*_CELL, *_OTHER_CELL[1:], (F.col("k") * F.col("k_b")).alias("pairs")))


def _open_columns(entries: DataFrame, labels: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, float]:
    """The entries that can still link two components, their pairs of cells, and how many pairs of
    rows these stand for."""
    spread = staged(_open_entries(entries, labels), "open-columns")
    cells = staged(_fitting_cells(spread, percent), "fitting-cells")
    used = cells.select(*_CELL).union(cells.select(*_OTHER_CELL)).distinct()
    return (staged(spread.join(used, _CELL, "left_semi").select(*spread.columns), "open-columns"), cells,
            cells.agg(F.sum("pairs")).first()[0] or 0.0)


def _all_pairs(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """All pairs of rows that the pairs of cells stand for."""
    a = entries.select(*_CELL, F.col("row").alias("a"))
    b = entries.select(*_CELL, F.col("row").alias("b")).toDF(*_OTHER_CELL, "b")
    return a.join(cells, _CELL).join(b, _OTHER_CELL).select("a", "b").distinct()


def link_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Components of documents linked by ``100 * intersection >= percent * union``.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable by links, itself
    included).  Null or empty texts have no n-grams and stay alone; repeated rows and equal
    sets are linked; an empty table gives an empty result.
    """
    every = staged(shingle_rows(docs, words, percent, heads_only=True), "shingle-heads")
    heads = every.where("n_shingles > 0")
    candidates = staged(_candidates(heads, percent), "join-candidates")
    sets = shingle_rows(docs.join(broadcast_ids(candidates), "doc_id", "left_semi"), words, percent)
    chosen = (sets.join(broadcast_ids(candidates), "doc_id").where("set_key = class_key")
              .dropDuplicates(["set_key"]))
    rows = staged(chosen.select(F.monotonically_increasing_id().alias("row"), "set_key",
                                F.col("n_shingles").alias("n"), "grams"), "shingle-sets")
    entries = staged(_columns(rows, percent), "join-columns")
    links = staged(_linked(_central_pairs(entries, percent, 0), rows, percent), "near-links")
    labels = connected_components(links)
    rest, cells, pairs = _open_columns(entries, labels, percent)
    salt = 0
    while pairs > PAIRS_PER_ENTRY * rest.count():
        salt, before = salt + 1, pairs
        more = staged(_linked(_central_pairs(rest, percent, salt), rows, percent), "near-links")
        links = links.unionByName(more)
        labels = connected_components(links)
        rest, cells, pairs = _open_columns(rest.drop("component"), labels, percent)
        if pairs > 0.8 * before:
            break
    last = staged(_linked(_all_pairs(rest, cells), rows, percent), "near-links")
    if not last.isEmpty():
        labels = connected_components(links.unionByName(last))
    return _components_of_documents(every, rows, labels)


def _components_of_documents(every: DataFrame, rows: DataFrame, labels: DataFrame) -> DataFrame:
    heads = every.where("n_shingles > 0").select("doc_id", "n_shingles", "set_key")
    classes = heads.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    named = (rows.select("row", "set_key").join(labels, "row", "left")
             .select("set_key", F.coalesce("component", "row").alias("component"))
             .join(classes, "set_key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("least_id"))
    classes = (classes.join(named.join(smallest, "component").select("set_key", "least_id"), "set_key", "left")
               .select("set_key", F.coalesce("least_id", "first_id").alias("component_id")))
    alone = every.where("n_shingles = 0").select("doc_id", "n_shingles",
                                                 F.col("doc_id").alias("component_id"))
    return (heads.join(classes, "set_key").select("doc_id", "n_shingles", "component_id")
            .unionByName(alone))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document of the corpus."""
    return link_documents(corpus_table(spark, folder))


def keep_one_per_component(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their near duplicates: the smallest doc_id of a component stays."""
    gone = (link_documents(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(broadcast_ids(staged(gone, "near-duplicates")), "doc_id", "left_anti").select(*docs.columns)
