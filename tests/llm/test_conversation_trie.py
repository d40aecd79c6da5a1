"""The tree of shared beginnings against one built from dictionaries. The turns are made up for the test."""

import random
from collections import defaultdict

from depotflow.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def brute_force(turns, ids):
    talks = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, *_ in turns:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    nodes, ends = defaultdict(list), {}
    for conv, said in talks.items():
        path = tuple(x[2:] for x in sorted(said))
        ends[conv] = path
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    below = {path: [0, 0, 0] for path in nodes}
    for path in sorted(nodes, key=len, reverse=True):
        total = below[path]
        total[1] = total[1] or 1
        total[2] += (len(nodes[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            up = below[path[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + total[1], up[2] + total[2]
    rows = sorted((min(m), len(p), min(nodes[p[:-1]]) if p else -1, len(m), *below[p]) for p, m in nodes.items())
    return rows, {c: (min(nodes[p]), len(p)) for c, p in ends.items()}


def check(spark, turns, ids=()):
    given = spark.createDataFrame([(c, ) for c in ids], "conv_id long") if ids else None
    nodes, ends = conversation_trie(spark.createDataFrame(turns, SCHEMA), given)
    rows = nodes.collect()
    expected, expected_ends = brute_force(turns, ids)
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[4:]) for r in rows) == expected
    named = {tuple(r.node): (r.conv_id, r.depth) for r in rows}
    assert {r.conv_id: named[tuple(r.node)] for r in ends.collect()} == expected_ends


def test_random_conversations(spark):
    rng = random.Random(3)
    turns = [(conv, k, rng.choice(["user", "bot"]), rng.choice(["yes", "ça", "no no"]), "x", "y")
             for conv in range(60) for k in range(rng.randrange(7))]
    check(spark, turns, list(range(60)))


def test_long_chain_with_side_branches(spark):
    turns = [(conv, k, "user", "same" if k < length else f"own {conv}", None, None)
             for conv, length in ((5, 40), (6, 40), (7, 12), (8, 3)) for k in range(length + conv % 3)]
    check(spark, turns)


def test_nulls_and_repeated_rows(spark):
    turns = [(1, None, None, None, None, None), (1, 0, "", "a", None, None), (2, 0, "", "", None, None), (2, 1, None, "a", None, None),
             (3, 5, "user", "b", None, None), (3, 5, "user", "b", None, None)]
    check(spark, turns)
    check(spark, [], [4, 9])
    without_id = spark.createDataFrame([(None, 0, "user", "a", None, None)], SCHEMA)
    assert [t.count() for t in conversation_trie(without_id)] == [0, 0]
