"""The trie of openings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tributary.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, k1 string"


def plain(rows: list[tuple], ids: set[int]) -> list[tuple]:
    turns = defaultdict(list, {i: [] for i in ids})
    for i, turn, role, text, *_ in rows:
        if i is not None:
            turns[i].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(turns):
        whole = tuple(t[2:] for t in sorted(turns[i]))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(i)
        ends[whole].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += node not in children
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("most", [prefix_trie.COMPONENT_TURNS, 40])
def test_trie_equals_a_plain_one(spark, most, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 7)
    rng = random.Random(2)
    # Chat turns made up for the test, with nulls, repeated turns and one long conversation.
    rows = [(i, None if rng.random() < 0.1 else t, rng.choice(["user", "bot", None]), rng.choice(["hi", "é日", "", None]), "x", "y")
            for i in range(-3, 40) for t in range(rng.randint(1, 7))]
    rows += [(77, t, "user", "again", "x", "y") for t in range(60)] + [(None, 1, "user", "lost", "x", "y")] + rows[:5]
    rows += [(i, 1, "user", "hello", "x", "y") for i in range(100, 140)]
    ids = {500, 501}
    named = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")
    found = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS), named, most=most)
    assert sorted(map(tuple, found.collect())) == plain(rows, ids)


def test_no_conversation(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_components_of_any_shape():
    rng = np.random.default_rng(1)
    for trial in range(100):
        n = int(rng.integers(1, 60))
        parent = np.array([i if i == 0 or rng.random() < 0.1 else rng.integers(0, i) if trial % 2 else i - 1 for i in range(n)])
        weight, value = rng.integers(1, 5, n), rng.integers(0, 9, n)
        total = value.copy()
        for i in range(n - 1, -1, -1):
            if parent[i] != i:
                weight[parent[i]] += weight[i]
                total[parent[i]] += total[i]
        assert (prefix_trie.finish(parent, weight, [value])[0] == total).all()
