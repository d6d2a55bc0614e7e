"""Exact duplicates by naming text blocks with integers.

Each text (A-Z lower-cased) is cut into blocks of a fixed size.  All blocks are sorted over
the cluster and equal blocks get the same integer, different ones different integers.  Then
neighbouring names are paired, the pairs are sorted and named the same way, and so on: after
log2(blocks) rounds every document has one integer.  Names stand for contents without
collisions, so equal names mean equal texts.

Blocks are sorted by a short digest before their content, which keeps the keys small that
Spark samples to deal the blocks out, and then by row.  Copies of a block therefore spread
over as many tasks as they need; only the first and last row of each task are compared
across tasks, to number the tasks through.  Contents alone decide on names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, slices, staged

BLOCK_BYTES = 4096
_END = -1


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (row, doc_id, place, blocks, sha256, content): the blocks of each normalised text.

    ``row`` names the input row as long as ``docs`` is read only once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns: list[list] = [[], [], [], [], [], []]
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         batch.column(2).cast(pa.binary()).to_pylist(), strict=True):
                text = (text or b"").lower()
                digest = hashlib.sha256(text).hexdigest()
                starts = range(0, max(1, len(text)), block_bytes)
                for place, start in enumerate(starts):
                    values = (row, doc_id, place, len(starts), digest if not place else None,
                              text[start:start + block_bytes])
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["row", "doc_id", "place", "blocks", "sha256", "content"])

    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(run, "row long, doc_id long, place long, blocks long, sha256 string, content binary"))


def named(rows: DataFrame) -> DataFrame:
    """Replaces ``content`` (binary) by ``name``: equal contents share an integer, others differ.

    Rows are sorted by content and numbered in their task; then one row per task gives the
    number each task starts from.  ``row`` and ``place`` break ties, so copies of one content
    may lie in several tasks.
    """
    names = [c for c in rows.columns if c != "content"]
    kinds = dict(rows.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names)

    def out(columns: list, numbers: np.ndarray, edge: list) -> pa.RecordBatch:
        task = np.full(len(numbers), TaskContext.get().partitionId(), np.int32)
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(task), pa.array(numbers, pa.int64()), pa.array(edge, pa.binary())],
            [*names, "_task", "_number", "_edge"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers rows by the changes of content before them.  The task's first content
        stays on its row, its last one on a closing row without other values."""
        last, changes, kept = None, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            content, kept = batch.column(1), batch.columns[2:]
            fresh = np.zeros(batch.num_rows, bool)
            fresh[0] = last is not None and content[0].as_py() != last
            if batch.num_rows > 1:
                fresh[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
            numbers = changes + np.cumsum(fresh)
            yield out(kept, numbers, [content[0].as_py() if last is None else None,
                                      *[None] * (batch.num_rows - 1)])
            last, changes = content[-1].as_py(), int(numbers[-1])
        if last is not None:
            yield out([pa.nulls(1, c.type) for c in kept], np.array([changes]), [last])

    ordered = (rows.select(F.unhex(F.sha2("content", 256)).alias("_digest"), "content", *names)
               .repartitionByRange("_digest", "row", "place")
               .sortWithinPartitions("_digest", "content", "row", "place"))
    numbered = staged(ordered.mapInArrow(number, f"{schema}, _task int, _number long, _edge binary"),
                      "block-names")
    return _through_numbered(numbered, names)


def _through_numbered(numbered: DataFrame, names: list[str]) -> DataFrame:
    edges = (numbered.where("_edge is not null").groupBy("_task")
             .agg(F.min_by("_edge", F.struct("_number", F.col("row").isNull())).alias("first"),
                  F.max_by("_edge", F.struct("_number", F.col("row").isNull())).alias("last"),
                  F.max("_number").alias("changes")))
    order = Window.orderBy("_task")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.lag("last").over(order) == F.col("first"), 0).otherwise(1)
    starts = (edges.withColumn("step", step)
              .withColumn("earlier", F.coalesce(F.lag("changes").over(order), F.lit(0)))
              .select("_task", F.sum(F.col("step") + F.col("earlier")).over(before).alias("_start")))
    return (numbered.where("row is not null").join(F.broadcast(starts), "_task")
            .select(*names, (F.col("_start") + F.col("_number")).alias("name")))


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, sha256 of the normalised text, and its identity as
    (rounds, name); rows have equal identities exactly when their texts are equal."""
    level = named(text_blocks(docs, block_bytes)).withColumn("rounds", F.lit(0))
    done = level.where("blocks = 1")
    level = level.where("blocks > 1")
    rounds = 0
    while not level.isEmpty():
        rounds += 1
        pairs = (level.groupBy("row", "doc_id", (F.col("place") / 2).cast("long").alias("place"), "blocks")
                 .agg(F.max("sha256").alias("sha256"),
                      F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right")))
        pairs = pairs.select(
            "row", "doc_id", "place", F.ceil(F.col("blocks") / 2).alias("blocks"), "sha256",
            F.encode(F.concat_ws(":", "left", F.coalesce("right", F.lit(_END))), "utf-8").alias("content"))
        level = named(pairs).withColumn("rounds", F.lit(rounds))
        done = done.unionByName(level.where("blocks = 1"))
        level = level.where("blocks > 1")
    return done.select("doc_id", "sha256", "rounds", "name")


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of equal texts (A-Z lower-cased; null is empty).

    Per row of ``docs``: doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256.  Repeated rows count in group_size and are kept or dropped together; other
    columns are ignored; an empty table gives an empty result.
    """
    names = document_names(docs, block_bytes)
    groups = names.groupBy("rounds", "name").agg(F.max("doc_id").alias("keep_id"),
                                                 F.count(F.lit(1)).alias("group_size"))
    return names.join(groups, ["rounds", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document of the corpus."""
    return exact_groups(corpus_table(spark, folder))
