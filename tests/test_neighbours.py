"""Suggestions, triangles and distances on small graphs made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from itertools import combinations

import pytest

from tributary.operators import neighbours as nb
from tributary.plans import graph as gp


def random_edges(n: int, users: int, seed: int) -> list[tuple[int, int]]:
    """Edges with repeats and self-follows; user 0 follows and is followed by most."""
    rng = random.Random(seed)
    edges = [(rng.randrange(users), rng.randrange(users)) for _ in range(n)]
    return edges + [(0, u) for u in range(users // 2)] + [(u, 0) for u in range(users)]


def distances(edges, targets):
    into = defaultdict(set)
    for s, d in edges:
        into[d].add(s)
    found = {}
    for t in targets:
        found[t, t], queue = 0, deque([t])
        while queue:
            at = queue.popleft()
            for s in into[at] - {u for u, x in found if x == t}:
                found[s, t] = found[at, t] + 1
                queue.append(s)
    return found


@pytest.mark.parametrize("paths_per_task", [nb.PATHS_PER_TASK, 20])
def test_suggestions_count_all_paths(spark, paths_per_task):
    pairs = {(s, d) for s, d in random_edges(300, 60, 1) if s != d}
    common = defaultdict(int)
    for a, v in pairs:
        for w, c in pairs:
            if v == w and a != c and (a, c) not in pairs:
                common[a, c] += 1
    want = []
    for user in range(60):
        ranked = sorted((-n, c) for (u, c), n in common.items() if u == user)[:10]
        want += [(user, i + 1, c, -n) for i, (n, c) in enumerate(ranked)]
    found = nb.suggest(spark.createDataFrame(sorted(pairs), "src long, dst long"), paths_per_task=paths_per_task)
    assert sorted(map(tuple, found.collect())) == want


def test_suggestions_through_an_account_that_follows_most(spark):
    # Account 0 follows everyone and has two followers, so its followees are dealt over tasks.
    pairs = [(0, u) for u in range(1, 200)] + [(1, 0), (2, 0), (2, 3)]
    found = nb.suggest(spark.createDataFrame(pairs, "src long, dst long"), k=3, paths_per_task=25)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 1), (1, 2, 3, 1), (1, 3, 4, 1), (2, 1, 1, 1), (2, 2, 4, 1), (2, 3, 5, 1)]


def test_busy_users_are_split_before_they_fill_a_task(spark, monkeypatch):
    # Users 0, 1 and 2 bring about 200 rows each to the count, more than an eighth of what a task takes.
    pairs = [(0, u) for u in range(1, 200)] + [(1, 0), (2, 0), (2, 3)]
    saved, save = {}, nb.save_table
    monkeypatch.setattr(nb, "save_table", lambda df, name: saved.setdefault(name, save(df, name)))
    nb.suggest(spark.createDataFrame(pairs, "src long, dst long"), paths_per_task=1000)
    assert {r.id: r.shares for r in saved["busy-users"].collect()} == {0: 2, 1: 2, 2: 2}


def test_no_pairs_give_no_suggestions(spark):
    assert nb.suggest(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_triangles_equal_a_count_of_all_triples(spark):
    edges = random_edges(250, 40, 2)
    links = {frozenset(e) for e in edges if e[0] != e[1]}
    near, count = defaultdict(set), defaultdict(int)
    for a, b in map(tuple, links):
        near[a].add(b)
        near[b].add(a)
    for triple in combinations(range(40), 3):
        if all(frozenset(p) in links for p in combinations(triple, 2)):
            for user in triple:
                count[user] += 1
    found = nb.triangles(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: (r.neighbours, r.triangles) for r in found.collect()} == {u: (len(near[u]), count[u]) for u in near}


def test_distances_to_several_targets(spark):
    # A long chain, a loop, an unreachable part and a target that nobody follows.
    edges = [(i, i + 1) for i in range(12)] + [(5, 2), (3, 3), (20, 21), (20, 21), (30, 12)]
    targets = [12, 2, 30]
    found = nb.hops_to(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(t,) for t in targets], "id long"))
    assert {(r.id, r.target): r.hops for r in found.collect()} == distances(edges, targets)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_distances_to_the_most_followed(spark, request, which):
    root = request.getfixturevalue(which)
    edges = [(r.src, r.dst) for r in gp.parse_follow_lines(spark, root).collect()]
    targets = [r.id for r in gp.top_followed_users(spark, root).collect()]
    assert {(r.id, r.target): r.hops for r in gp.hops_to_top_followed(spark, root).collect()} == distances(edges, targets)
