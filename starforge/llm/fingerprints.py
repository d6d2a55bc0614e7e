"""Document fingerprints from content-defined chunks.

A gear hash rolls over the UTF-8 bytes of a text and a chunk ends where the hash meets a
mask: a strict one before the normal chunk length and a loose one after it, so lengths stay
near the normal one.  Boundaries depend on nearby bytes only; an insertion changes the
chunks it touches and no others.  The fingerprint is the sorted set of chunk digests with
their lengths, and the share of a text's length whose chunks another text also has measures
how far the other contains it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, slices

MIN_BYTES, NORMAL_BYTES, MAX_BYTES = 32, 80, 400
STRICT_BITS, LOOSE_BITS = 7, 5
#: Documents per block of neighbours, and blocks per shuffle partition at least.
BLOCK_DOCS, BLOCKS_PER_PARTITION = 2000, 4
_GEAR = np.random.default_rng(20240117).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: the last 32 bytes' table values, shifted by their distance."""
    hashes = _GEAR[data]
    step = 1
    while step < 32:
        hashes[step:] += hashes[:-step] << np.uint32(step)
        step *= 2
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """End offset of each chunk."""
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    ends, start = [], 0
    places = np.flatnonzero(hashes >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = (hashes[places] >> np.uint32(32 - STRICT_BITS) == 0).tolist()
    for place, is_strict in zip((places + 1).tolist(), strict, strict=True):
        while place - start > MAX_BYTES:
            start += MAX_BYTES
            ends.append(start)
        length = place - start
        if length >= NORMAL_BYTES or (is_strict and length >= MIN_BYTES):
            ends.append(place)
            start = place
    while len(data) - start > MAX_BYTES:
        start += MAX_BYTES
        ends.append(start)
    if len(data) > start:
        ends.append(len(data))
    return ends


def fingerprint(text: str) -> dict[int, int]:
    """Chunk digest to chunk length."""
    data = text.encode()
    chunks, start = {}, 0
    for end in chunk_ends(data):
        chunks[xxhash.xxh64_intdigest(data[start:end]) >> 12] = end - start
        start = end
    return chunks


def fingerprint_text(chunks: dict[int, int]) -> str:
    """13 hex digits of the digest and 3 of the length per chunk, in order of digests."""
    return "".join(f"{(d << 12) + n:016x}" for d, n in sorted(chunks.items()))


def containment(own: dict[int, int], other: dict[int, int]) -> float:
    """Share of the length of ``own``'s chunks that ``other`` also has; 1 for two empty texts."""
    if not own:
        return float(not other)
    return sum(n for d, n in own.items() if d in other) / sum(own.values())


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the document with the next smaller doc_id,
    for the smallest that of the largest.  Nulls count as empty; rows with equal doc_id
    follow each other in any order.

    Documents are dealt over blocks of neighbouring ids.  The first document of a block also
    goes to the block before it, so every text moves once and no task sees the whole order.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(BLOCKS_PER_PARTITION * parts, (rows or 0) // BLOCK_DOCS)
    width = ((high or 0) - (low or 0)) // blocks + 1
    docs = docs.withColumn("block", F.expr(f"doc_id div {width}L"))
    heads = docs.groupBy("block").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("block")
    heads = heads.select("doc_id", F.coalesce(F.lead("block").over(order), F.first("block").over(order))
                         .alias("guest_of"))
    places = F.array(F.struct(F.col("block"), F.lit(False).alias("guest")),
                     F.struct(F.col("guest_of").alias("block"), F.lit(True).alias("guest")))
    placed = (docs.join(F.broadcast(heads), "doc_id", "left")
              .select("doc_id", "text", F.explode(places).alias("at")).where("at.block is not null")
              .select("doc_id", "text", "at.*"))
    following = Window.partitionBy("block").orderBy("guest", F.col("doc_id").desc())
    return (placed.withColumn("next_text", F.lead("text").over(following))
            .where(~F.col("guest")).select("doc_id", "text", "next_text"))


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, and how far the edited and the next
    text contain it.  ``pairs`` has doc_id, text and next_text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[str | None, dict[int, int]] = (None, {})
        for batch in slices(batches):
            rows = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = known[1] if text == known[0] else fingerprint(text)
                known = (following, fingerprint(following))
                edited = edited_text(text, following)
                changed = fingerprint(edited)
                rows.append({
                    "doc_id": doc_id, "n_chars": len(text), "edited_text": edited,
                    "fingerprint": fingerprint_text(own), "edited_fingerprint": fingerprint_text(changed),
                    "near_edited": containment(own, changed), "near_next": containment(own, known[1])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return pairs.mapInArrow(run, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")


def edit_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to a half-replaced copy and to the
    next document."""
    compared = compare_with_edits(with_next_text(corpus_table(spark, folder)))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")
