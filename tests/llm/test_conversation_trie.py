"""The trie of conversations, against one built turn by turn."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from unfurl.llm.conversation_trie import conversation_trie, numbered_turns
from unfurl.llm.tree_totals import subtree_totals


def expected(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(n for n, _ in below) or 1, saved + sum(s for _, s in below)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        up = min(members[node[:-1]]) if node else None
        yield (min(convs), len(node), up, len(convs), len(children.get(node, [])), *totals[node], hashlib.sha256(ends.encode()).hexdigest())


def test_trie_matches_one_built_turn_by_turn(spark):
    """The turns are made up."""
    rng = random.Random(2)
    convs = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé"])) for _ in range(rng.randrange(1, 7))] for c in range(-20, 1200, 9)}
    convs |= {c: convs[-20] for c in range(5000, 5040)}
    convs[7000] = [("user", "hi")] + [("", str(i % 3)) for i in range(70)]
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    convs[9999] = []
    found = conversation_trie(df, spark.createDataFrame([(9999,), (5000,)], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(convs), key=str)


def test_ties_repeated_rows_and_empty_tables(spark):
    """The turns are made up."""
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = numbered_turns(df, "text").orderBy("place").collect()
    assert [(r.place, r.text) for r in turns] == [(0, ""), (1, "a"), (2, "a"), (3, "b")]
    assert conversation_trie(df).count() == 5
    assert conversation_trie(df.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "comb", "random", "star"])
def test_subtree_totals_of_any_shape(spark, shape):
    rng = random.Random(3)
    up = {"chain": lambda i: i - 1, "comb": lambda i: i - 1 if i % 2 else max(0, i - 2), "random": rng.randrange, "star": lambda i: 0}[shape]
    parent = {0: None} | {i: up(i) for i in range(1, 120)}
    depth = {0: 0}
    for i in range(1, 120):
        depth[i] = depth[parent[i]] + 1
    totals = {i: i for i in parent}
    for i in range(119, 0, -1):
        totals[parent[i]] += totals[i]
    nodes = spark.createDataFrame([(i, p, depth[i], i) for i, p in parent.items()], "node long, parent long, depth long, v long")
    assert {r.node: r.v for r in subtree_totals(nodes, ["v"]).collect()} == totals
