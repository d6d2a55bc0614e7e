"""Prefix trie of conversations: what they share from their first turn on, and what that saves.

Different conversations are sorted by their turns and dealt into shards of neighbours.  A shard
writes its trie as balanced parentheses, one pair per node in depth-first order.  A node's
subtree lies between its two parentheses, so differences of running totals give the leaves and
savings below it.  Neighbouring shards share the nodes on the path at their border (the spine);
the border's own rows take back what both shards counted, and all rows of a node are summed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.staging import slices, staged

#: Turns per shard, and conversation ids per part of a digest.
SHARD_TURNS = 500_000
DIGEST_IDS = 4096
#: Parentheses per block whose least excess is known.
BLOCK = 512
_ROOT = hashlib.md5(b"", usedforsecurity=False).digest()
_WORD = r"[^\x20\x09-\x0D]+"
_NODES = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long")
_BORDER = "shard long, first array<binary>, last array<binary>, words array<long>"
_ARROW = pa.schema([("node", pa.binary()), ("parent", pa.binary()),
                    *((name, pa.int64()) for name in ("depth", "conv_id", "n_convs", "n_children", "n_leaves",
                                                      "saved_tokens", "shard")),
                    ("first", pa.list_(pa.binary())), ("last", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))])
_BATCH_NODES = 50_000


class Parentheses:
    """Balanced parentheses (``opens``: true for opening ones) with the least excess per block."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int32)
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(opens), BLOCK))
        #: Leaves, written "()", that begin before each place.
        leaf = opens[:-1] & ~opens[1:]
        self.leaves = np.concatenate(([0], np.cumsum(leaf), [leaf.sum()]))

    def find_close(self, at: int) -> int:
        """Place of the parenthesis that closes the one at ``at``."""
        outside = self.excess[at] - 1
        block = at // BLOCK
        within = np.flatnonzero(self.excess[at:(block + 1) * BLOCK] == outside)
        if len(within):
            return at + int(within[0])
        block += 1 + int(np.argmax(self.least[block + 1:] <= outside))
        return block * BLOCK + int(np.argmax(self.excess[block * BLOCK:(block + 1) * BLOCK] == outside))


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def shard_nodes(paths: Iterator[tuple[list[bytes], list[int], int, int]]) -> dict[str, list] | None:
    """Nodes of the trie of sorted, different ``paths`` (node per turn, words per turn, number of
    conversations, smallest id), counted as if no other shard had them."""
    opens = bytearray(b"\x01")
    nodes, parents, depths, words, ending, smallest = [_ROOT], [-1], [0], [0], [0], [None]
    path, spine = [], [0]
    for keys, sizes, convs, conv_id in paths:
        shared = _common(path, keys)
        opens += b"\x00" * (len(path) - shared)
        del spine[shared + 1:]
        for depth in range(shared, len(keys)):
            opens.append(1)
            parents.append(spine[-1])
            spine.append(len(nodes))
            nodes.append(keys[depth])
            depths.append(depth + 1)
            words.append(sizes[depth])
            ending.append(0)
            smallest.append(None)
        ending[spine[-1]], smallest[spine[-1]], path = convs, conv_id, keys
    if not any(ending):
        return None
    opens += b"\x00" * (len(path) + 1)
    trie = Parentheses(np.frombuffer(opens, np.bool_))
    starts = np.flatnonzero(np.frombuffer(opens, np.bool_))
    closes = np.array([trie.find_close(at) for at in starts.tolist()])
    first = np.arange(len(nodes))
    after = first + (closes - starts + 1) // 2

    def below(values: np.ndarray) -> np.ndarray:
        totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return totals[after] - totals[first]

    members = below(np.array(ending))
    for node in range(len(nodes) - 1, 0, -1):
        above = parents[node]
        if smallest[above] is None or smallest[node] < smallest[above]:
            smallest[above] = smallest[node]
    return {"node": nodes, "parent": [nodes[p] if p >= 0 else None for p in parents], "depth": depths,
            "conv_id": smallest, "n_convs": members,
            "n_children": np.bincount(np.array(parents[1:], np.int64), minlength=len(nodes)),
            "n_leaves": trie.leaves[closes] - trie.leaves[starts],
            "saved_tokens": below((members - 1) * np.array(words, np.int64))}


def _encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one partition of sorted paths, then a row with its first and last path."""
    ends: list[tuple] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ends[1 if ends else 0:] = [row]
                yield row

    found = shard_nodes(rows())
    if found is None:
        return
    # The only path of a shard is its first and its last one.
    border = {"shard": TaskContext.get().partitionId(), "first": ends[0][0], "last": ends[-1][0], "words": ends[-1][1]}
    for start in range(0, len(found["node"]), _BATCH_NODES):
        part = {name: pa.array(values[start:start + _BATCH_NODES], _ARROW.field(name).type) for name, values in found.items()}
        count = len(part["node"])
        yield pa.RecordBatch.from_arrays([part[f.name] if f.name in part else pa.nulls(count, f.type) for f in _ARROW],
                                         schema=_ARROW)
    yield pa.RecordBatch.from_pylist([border], _ARROW)


def _correct_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the nodes that two neighbouring shards share (last path of one with its words, first of
    the next): what both counted, to be added.  A shared node's words were taken off twice."""
    schema = pa.schema(list(_ARROW)[:8])
    for batch in batches:
        for last, sizes, following in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            shared, saved, rows = _common(last, following), 0, []
            for depth in range(shared, -1, -1):
                saved += sizes[depth - 1] if depth else 0
                rows.append({"node": last[depth - 1] if depth else _ROOT, "n_convs": 0, "n_children": -int(depth < shared),
                             "n_leaves": -int(shared == len(last)), "saved_tokens": saved})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _conversations(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """conv_id, path (the node after each turn), words per turn, and node, the last of the path."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text)))
    small = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words")).alias("t"))
    if others is not None:
        small = small.unionByName(others.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    listed = small.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            paths = []
            for digests in batch.column(1).to_pylist():
                path = [_ROOT]
                for digest in digests:
                    path.append(hashlib.md5(path[-1] + digest, usedforsecurity=False).digest())
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([path[1:] for path in paths], pa.list_(pa.binary())), batch.column(2),
                 pa.array([path[-1] for path in paths], pa.binary())], ["conv_id", "path", "words", "node"])

    return (listed.select(F.col("conv_id").cast("long"), "turns.digest", F.col("turns.words").cast("array<long>").alias("words"))
            .mapInArrow(run, "conv_id long, path array<binary>, words array<long>, node binary"))


def _ends(conversations: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node, ascending and joined by commas.

    A digest has to read its ids in order.  They are joined in parts of bounded size first, and
    the parts pass through one by one, so a node where very many end takes no memory.
    """
    parts = (conversations.groupBy("node", F.floor(F.col("conv_id") / DIGEST_IDS).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: bytes, state: object) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

        last, state = None, None
        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node != last:
                    if last is not None:
                        yield row(last, state)
                    last, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if last is not None:
            yield row(last, state)

    return (parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different beginning (role and text of the first turns) of the conversations in
    ``turns`` (conv_id, turn, role, text): conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens and ends_sha256.

    conv_id is the smallest conversation with that beginning, n_leaves counts the beginnings
    below it that nothing continues, and saved_tokens the words that storing shared turns once
    saves there.  ``others`` (conv_id) may name conversations without turns; they begin and end
    at the root.  Null roles and texts are empty.  Turns are ordered by number, null first, and
    by a digest where numbers repeat; repeated rows are turns of their own.  Rows without
    conv_id belong to no conversation, and an empty table has no nodes.  The digests of one
    conversation's turns (about 50 bytes each) have to fit into a row.
    """
    conversations = staged(_conversations(turns, others), "conversations")
    size = conversations.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / shard_turns))
    distinct = (conversations.groupBy("node")
                .agg(F.first("path").alias("path"), F.first("words").alias("words"),
                     F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("conv_id")).drop("node"))
    sorted_paths = distinct.repartitionByRange(shards, "path").sortWithinPartitions("path")
    encoded = staged(sorted_paths.mapInArrow(_encode_shard, f"{_NODES}, {_BORDER}"), "trie-shards")

    borders = (encoded.where("node IS NULL").select("last", "words", F.lead("first").over(Window.orderBy("shard")).alias("next"))
               .where("next IS NOT NULL").mapInArrow(_correct_borders, _NODES))
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = staged(encoded.where("node IS NOT NULL").select(*borders.columns).unionByName(borders).groupBy("node")
                   .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                        *(F.sum(c).alias(c) for c in counts)), "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(above, "parent", "left").join(_ends(conversations), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", *counts,
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
