"""The prefix trie against one built node by node in plain Python."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from starforge.llm.conversation_trie import Parentheses, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def by_hand(rows, others=()):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns[c])] for c in {*turns, *others} if c is not None}
    members = defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].add(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                      sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    # Chat turns made up for the test; few different ones, so that many beginnings are shared.
    draw = random.Random(5)
    made = [(conv, turn, draw.choice(["user", "assistant"]), draw.choice(["hello there", "yes", "no  thanks", ""]), "x")
            for conv in range(120) for turn in range(draw.randint(1, 6))]
    copies = [(conv, turn, "user", f"a long shared one {turn}", "x") for conv in range(200, 260) for turn in range(9)]
    odd = [(300, None, None, None, None), (300, 0, "", "", None), (301, 5, "user", "w " * 30_000, None), (-7, 1, "user", "yes", "x")]
    return [*made, *copies, *odd]


@pytest.mark.parametrize("shard_turns", [10, 60, 500_000])
def test_equals_brute_force(spark, rows, shard_turns):
    others = spark.createDataFrame([(7,), (500,), (501,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), others, shard_turns)
    assert rows_of(found) == by_hand(rows, (7, 500, 501))


def test_repeated_rows_are_turns_and_rows_without_conversation_are_left_out(spark):
    rows = [(1, 0, "user", "hi", "x"), (1, 0, "user", "hi", "x"), (2, 0, "user", "hi", "x")]
    found = rows_of(prefix_trie(spark.createDataFrame([*rows, (None, 0, "user", "hi", "x")], SCHEMA)))
    assert found == by_hand(rows)


def test_empty_table(spark):
    assert rows_of(prefix_trie(spark.createDataFrame([], SCHEMA))) == []


def test_parentheses_far_apart():
    draw = random.Random(2)
    opens, depth = [True], 1
    while len(opens) < 6000:
        opens.append(depth == 1 or draw.random() < 0.5)
        depth += 1 if opens[-1] else -1
    opens += [False] * depth
    trie, stack = Parentheses(np.array(opens)), []
    for at, is_open in enumerate(opens):
        if is_open:
            stack.append(at)
        else:
            assert trie.find_close(stack.pop()) == at
