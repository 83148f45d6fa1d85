"""Conversation prefixes against a plain tree of made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from millrace.llm.conversation_tree import prefix_nodes
from millrace.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn int, role string, text string, depth int, node string"


def test_radix_tree_lists_aligned_prefixes_in_order():
    draw = random.Random(1)
    keys = {bytes(draw.randrange(256) if i % 3 else draw.randrange(3) for i in range(4 * n))
            for n in (0, 1, 1, 2, 3, 5) for _ in range(300)}
    tree = RadixTree()
    for key in [*keys, *keys]:
        tree.insert(key, key)
    found = []
    for parent, part, value in tree.aligned(4):
        found.append((found[parent][0] if found else b"") + part)
        found[-1] = (found[-1], value)
    prefixes = {key[:n] for key in keys for n in range(0, len(key) + 1, 4)}
    assert [prefix for prefix, _ in found] == sorted(prefixes)
    assert all(value == (prefix if prefix in keys else None) for prefix, value in found)


def _plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = sorted(c for c in convs if tuple(talks[c]) == node)
        out.add((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below),
                 sum(not any(m[:-1] == n for m in nodes if m) for n in below),
                 sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [1, 500])
def test_nodes_equal_those_of_a_plain_tree(spark, block):
    """Small blocks put nearly every node on an edge between blocks and partitions."""
    draw = random.Random(block)
    say = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("user", "é" * 40)]
    talks = {c: draw.choices(say, weights=[6, 1, 1, 1], k=draw.choice([0, 1, 1, 2, 3, 4]))
             for c in range(120)}
    talks |= {c: [say[0], say[1], say[0]] for c in range(200, 240)}
    talks[500] = [say[0]] * 300
    talks[501] = [say[0]] * 299 + [say[3]]
    rows = [(c, t if t else None, r or None, x or None, 1, "") for c, turns in talks.items()
            for t, (r, x) in enumerate(turns)] + [(None, 1, "user", "no id", 1, "")]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    found = [tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, TURNS), ids, block)
             .collect()]
    want = _plain(talks)
    assert len(found) == len(want)
    assert set(found) == want


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
    ids = spark.createDataFrame([(7,), (3,)], "conv_id long")
    [root] = prefix_nodes(spark.createDataFrame([], TURNS), ids).collect()
    assert tuple(root)[:-1] == (3, 0, None, 2, 0, 1, 0)
    assert root["ends_sha256"] == hashlib.sha256(b"3,7").hexdigest()
