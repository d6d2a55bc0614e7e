"""Incremental removal of lines that many documents repeat.

A line is known by a 128-bit key of its text without surrounding white space and with A-Z
lower-cased.  ``LineIndex`` holds two tables:

* ``counts`` (key, docs): in how many documents each line occurs, exactly;
* ``filters`` (shard, cells): per shard of the key space a cuckoo filter of the lines that
  reached the repeat limit.

``insert`` and ``delete`` add or take back the counts of a batch of documents; only lines
that cross the limit touch their shard's filter, and deletion is what cuckoo filters allow
beyond Bloom filters.  So an index after a deletion equals one that never saw the documents.

Cleaning probes the filters where the documents lie, which settles nearly all lines without
a shuffle, and checks the lines that pass against the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.ngram_join import link_documents
from starforge.llm.staging import broadcast_ids, corpus_table, slices, staged

MIN_DOCS = 10
#: Lines per filter shard; a shard's filter takes about 3 bytes a line.
SHARD_LINES = 200_000
#: Filters are sent to every task up to this size; beyond it all lines meet the exact counts.
FILTER_BYTES = 64 * 2**20
_SPACE = b" \t\n\x0b\x0c\r"
_SLOTS = 4
_KICKS = 500


def line_key(line: bytes) -> bytes | None:
    """Key of a line, None for a blank one."""
    line = line.strip(_SPACE).lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else None


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; a key's two buckets are known from either one.

    A filter that runs full answers "maybe" for every key from then on, which leaves the
    decision to the exact counts.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) * 1.3 / _SLOTS + 1))))
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        prints = (words[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (words[:, 0] % np.uint64(max(1, len(self.cells)))).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, fingerprint):
        return bucket ^ ((np.asarray(fingerprint, np.int64) * 0x5BD1E995) & (len(self.cells) - 1))

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not len(self.cells):
            return np.ones(len(keys), bool)
        prints, a, b = self._places(keys)
        return ((self.cells[a] == prints[:, None]) | (self.cells[b] == prints[:, None])).any(axis=1)

    def insert(self, keys: list[bytes]) -> None:
        if not keys or not len(self.cells):
            return
        for held, a, b in zip(*self._places(keys), strict=True):
            if not (self._put(a, held) or self._put(b, held) or self._displace(a, held)):
                self.cells = np.zeros((0, _SLOTS), np.uint16)
                return

    def _put(self, bucket: int, fingerprint: int) -> bool:
        free = np.flatnonzero(self.cells[bucket] == 0)
        if len(free):
            self.cells[bucket, free[0]] = fingerprint
        return bool(len(free))

    def _displace(self, bucket: int, fingerprint: int) -> bool:
        for kick in range(_KICKS):
            slot = kick % _SLOTS
            moved = self.cells[bucket, slot]
            self.cells[bucket, slot] = fingerprint
            bucket, fingerprint = int(self._other(bucket, moved)), moved
            if self._put(bucket, fingerprint):
                return True
        return False

    def delete(self, keys: list[bytes]) -> None:
        if not keys or not len(self.cells):
            return
        for held, a, b in zip(*self._places(keys), strict=True):
            for bucket in (a, b):
                found = np.flatnonzero(self.cells[bucket] == held)
                if len(found):
                    self.cells[bucket, found[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int


def document_lines(docs: DataFrame) -> DataFrame:
    """Distinct line keys (key) per row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            keys = [k for t in texts for k in {line_key(x) for x in (t or b"").split(b"\n")} if k]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], ["key"])

    return docs.select("text").mapInArrow(run, "key binary")


def _shard(shards: int):
    """Shard of a key: its last four bytes, as ``_shards_of`` reads them."""
    return (F.conv(F.hex(F.substring("key", 13, 4)), 16, 10).cast("long") % shards).cast("int")


def _shards_of(keys: list[bytes], shards: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u4").reshape(-1, 4)[:, 3].astype(np.int64) % shards


def _pass_filters(keys: list[bytes], filters: dict[int, CuckooFilter], shards: int) -> np.ndarray:
    """Which keys their shard's filter may hold."""
    own, maybe = _shards_of(keys, shards), np.zeros(len(keys), bool)
    for shard in np.unique(own):
        if shard in filters:
            at = np.flatnonzero(own == shard)
            maybe[at] = filters[shard].contains([keys[i] for i in at])
    return maybe


def _build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.sized_for(2 * len(rows))
        made.insert(rows["key"].tolist())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "cells": [made.to_bytes()]})

    return (repeated.select(_shard(shards).alias("shard"), "key").groupBy("shard")
            .applyInPandas(build, "shard int, cells binary"))


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """Index of a first set of documents."""
    counts = staged(document_lines(docs).groupBy("key").agg(F.count(F.lit(1)).alias("docs")),
                    "line-counts")
    repeated = counts.where(F.col("docs") >= min_docs)
    shards = repeated.count() // SHARD_LINES + 1
    return LineIndex(counts, staged(_build_filters(repeated, shards), "line-filters"),
                     shards, min_docs)


def _changed(index: LineIndex, docs: DataFrame, sign: int) -> LineIndex:
    change = document_lines(docs).groupBy("key").agg((F.count(F.lit(1)) * sign).alias("change"))
    both = (index.counts.select("key", F.col("docs").alias("old"), F.lit(0).cast("long").alias("change"))
            .unionByName(change.select("key", F.lit(0).cast("long").alias("old"), "change"))
            .groupBy("key").agg(F.sum("old").alias("old"), F.sum("change").alias("change")))
    both = staged(both.withColumn("docs", F.col("old") + F.col("change")), "line-changes")
    was, now = F.col("old") >= index.min_docs, F.col("docs") >= index.min_docs
    crossing = both.where(was != now).select(_shard(index.shards).alias("shard"), "key", now.alias("enters"))

    def update(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = (filters if len(filters) else keys)["shard"].iloc[0]
        held = (CuckooFilter.from_bytes(filters["cells"].iloc[0]) if len(filters)
                else CuckooFilter.sized_for(2 * len(keys)))
        held.delete(keys.loc[~keys["enters"].astype(bool), "key"].tolist())
        held.insert(keys.loc[keys["enters"].astype(bool), "key"].tolist())
        return pd.DataFrame({"shard": [shard], "cells": [held.to_bytes()]})

    filters = (index.filters.groupBy("shard").cogroup(crossing.groupBy("shard"))
               .applyInPandas(update, "shard int, cells binary"))
    return LineIndex(both.where("docs > 0").select("key", "docs"), staged(filters, "line-filters"),
                     index.shards, index.min_docs)


def insert(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after adding ``docs``."""
    return _changed(index, docs, 1)


def delete(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after taking back ``docs``, which it must hold."""
    return _changed(index, docs, -1)


def _maybe_repeated(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Lines (doc_id, key) that the shards' filters let pass."""
    size = index.filters.agg(F.sum(F.length("cells"))).first()[0] or 0
    cells = ({r.shard: r.cells for r in index.filters.collect()} if size <= FILTER_BYTES else None)
    shards = index.shards
    sent = docs.sparkSession.sparkContext.broadcast(cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = (None if sent.value is None else
                   {s: CuckooFilter.from_bytes(c) for s, c in sent.value.items()})
        for batch in slices(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(),
                                    batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                own = list({line_key(x) for x in (text or b"").split(b"\n")} - {None})
                ids += [doc_id] * len(own)
                keys += own
            if filters is not None and keys:
                maybe = _pass_filters(keys, filters, shards)
                ids = [i for i, m in zip(ids, maybe, strict=True) if m]
                keys = [k for k, m in zip(keys, maybe, strict=True) if m]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key binary")


def remove_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the lines dropped that the index counts in at least
    ``min_docs`` documents.

    Adds n_lines (before) and n_dropped; text keeps the other lines joined by newlines.  All
    columns of ``docs`` stay.  A null text is one empty line and comes back empty; blank lines
    always stay; repeated rows are cleaned alike.
    """
    exact = index.counts.where(F.col("docs") >= index.min_docs).select("key")
    drops = (_maybe_repeated(docs, index).join(exact, "key").groupBy("doc_id")
             .agg(F.collect_set("key").alias("_drop_keys")))
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.select("text", *names).join(drops, "doc_id", "left").select("text", "_drop_keys", *names)
    kinds = dict(joined.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in ["text", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column(0).cast(pa.binary()).to_pylist(),
                                  batch.column(1).to_pylist(), strict=True):
                own = (text or b"").split(b"\n")
                gone = set(keys or ())
                kept = [x for x in own if line_key(x) not in gone] if gone else own
                texts.append(b"\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[2:],
                 pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                ["text", *names, "n_lines", "n_dropped"])

    return joined.mapInArrow(run, f"{schema}, n_lines long, n_dropped long")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digest of every document after dropping lines of ten or more documents."""
    docs = corpus_table(spark, folder).select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, build_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _near_copies_counted_once(docs: DataFrame, index: LineIndex) -> LineIndex:
    """``index`` of ``docs`` with each repeated line counted once per group of near copies.

    Groups are formed among the documents that hold repeated lines.  The other lines have no
    count any more, so the result cleans ``docs`` but takes no further documents.
    """
    exact = index.counts.where(F.col("docs") >= index.min_docs).select("key")
    held = staged(_maybe_repeated(docs, index).join(exact, "key").select("doc_id", "key"), "repeated-lines")
    holders = staged(held.select("doc_id").distinct(), "line-holders")
    linked = link_documents(docs.join(broadcast_ids(holders), "doc_id", "left_semi"))
    copies = staged(linked.where("doc_id <> component_id").groupBy("doc_id")
                    .agg(F.min("component_id").alias("component_id")), "line-copies")
    groups = (held.join(broadcast_ids(copies), "doc_id", "left")
              .select("key", F.coalesce("component_id", "doc_id").alias("group")).distinct())
    counts = groups.groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
    return replace(index, counts=staged(counts, "line-counts"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them repeat.

    Near copies count as one document: copying a text does not make its lines boilerplate, and
    a text must survive in one of its copies.
    """
    cleaned = remove_repeated_lines(docs, _near_copies_counted_once(docs, build_index(docs)))
    return (cleaned.withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))
