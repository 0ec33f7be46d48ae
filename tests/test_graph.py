"""Follower-graph parsing, restriction and delta PageRank."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import lines_table
from tributary.plans import graph as gp

# Users and follows made up for the tests: a ring of three, a dead end (50), a
# self-follow, a repeated edge and a user without a full profile.
SAMPLE_USERS = ["10,north,N. Orth", "20,south,S. Outh", "30,east,E. Ast", "40,west,W. Est", "50,zenith,Z. Enith", "60,nadir"]
SAMPLE_EDGES = ["10 20", "20 30", "30 10", "40 10", "40 50", "30 50", "40 40", "10 20", "60 10"]

EDGE_CASE_USERS = ["1,a,A", "2,b,B", "3,c,C", "4,d,D,extra", "5,e,", "6,f,F", "8,h,H"]
EDGE_CASE_EDGES = ["1 2", "1 2", "", "# comment", "1\t3", "2 3", "3 4", "5 1", "6 7", "7 1"]


def reference_delta_pagerank(edges, vertices, reset=0.15, tol=0.001):
    """Plain-Python form of the delta recurrence, for comparison."""
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while True:
        sent = False
        recv = {}
        for v in vertices:
            if delta[v] > tol and v in out:
                sent = True
                share = delta[v] / len(out[v])
                for d in out[v]:
                    recv[d] = recv.get(d, 0.0) + share
        if not sent:
            break
        for v in vertices:
            delta[v] = (1 - reset) * recv.get(v, 0.0)
            rank[v] += delta[v]
    scale = len(vertices) / sum(rank.values())
    return {v: r * scale for v, r in rank.items()}


@pytest.fixture()
def sample_root(scratch):
    lines_table(scratch, "profile_lines", SAMPLE_USERS)
    lines_table(scratch, "follow_lines", SAMPLE_EDGES)
    return scratch


@pytest.fixture()
def edge_case_root(scratch):
    lines_table(scratch, "profile_lines", EDGE_CASE_USERS)
    lines_table(scratch, "follow_lines", EDGE_CASE_EDGES)
    return scratch


def test_sample_graph_ranks(spark, sample_root):
    got = {r["id"]: r["rank"] for r in gp.pagerank_subgraph(spark, sample_root).collect()}
    inside = [(s, d) for s, d in (map(int, line.split()) for line in SAMPLE_EDGES) if s != 60]
    expected = reference_delta_pagerank(inside, [10, 20, 30, 40, 50])
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(len(got), rel=1e-12)


def test_sample_top_users_and_lines(spark, sample_root):
    top = gp.top_users_by_rank(spark, sample_root).orderBy("pos").collect()
    ranks = {r["id"]: r["rank"] for r in gp.pagerank_subgraph(spark, sample_root).collect()}
    assert [r["id"] for r in top] == sorted(ranks, key=lambda i: (-ranks[i], i))
    first = top[0]
    names = {line.split(",")[0]: line.split(",")[1:] for line in SAMPLE_USERS}
    assert [first["handle"], first["name"]] == names[str(first["id"])]
    lines = gp.top_ranked_report_lines(spark, sample_root).orderBy("pos").collect()
    assert lines[0]["line"] == f"({first['id']},({first['rank']:.6f},List({first['handle']}, {first['name']})))"


def test_edge_cases(spark, edge_case_root):
    got = {r["id"]: r["rank"] for r in gp.pagerank_subgraph(spark, edge_case_root).collect()}
    assert set(got) == {1, 2, 3, 6}
    for k, v in {1: 0.647075, 2: 1.013750, 3: 1.692100, 6: 0.647075}.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    ranked = {r["id"]: r for r in gp.ranked_users_with_attrs(spark, edge_case_root).collect()}
    assert ranked[7]["attrs"] == [] and ranked[7]["rank"] == 0.0 and not ranked[7]["in_subgraph"]
    assert ranked[4]["attrs"] == ["d", "D", "extra"] and ranked[4]["rank"] == 0.0
    assert ranked[5]["attrs"] == ["e"]
    assert 8 not in ranked
    edges = gp.parse_follow_lines(spark, edge_case_root).collect()
    assert len(edges) == 8
    assert gp.quarantine_follow_lines(spark, edge_case_root).count() == 0


def test_profile_parsing_odd_lines(spark, scratch):
    # Made-up profile lines covering the odd cases of the format.
    lines = ["12,h,N", "12,h2", "", ",,", "id,handle,name", " 7,x,y", "+9,p,q", "-3,,z",
             "99999999999999999999,a,b", "5,a,b,", "6,a,b,c,", "x7,a"]
    lines_table(scratch, "profile_lines", lines)
    users = {r["line_id"]: (r["id"], r["attrs"]) for r in gp.parse_profile_lines(spark, scratch).collect()}
    assert users == {0: (12, ["h", "N"]), 1: (12, ["h2"]), 6: (9, ["p", "q"]), 7: (-3, ["", "z"]),
                     9: (5, ["a", "b"]), 10: (6, ["a", "b", "c"])}
    rejected = {r["line_id"] for r in gp.quarantine_profile_lines(spark, scratch).collect()}
    assert rejected == {2, 3, 4, 5, 8, 11}
    latest = {r["id"]: r for r in gp.latest_user_profiles(spark, scratch).collect()}
    assert latest[12]["attrs"] == ["h2"] and latest[12]["name"] is None and latest[12]["n_attrs"] == 1


def test_edge_parsing_odd_lines(spark, scratch):
    # Made-up edge lines covering the odd cases of the format; a no-break
    # space is not ASCII white space, so "3\u00a04" is one field.
    lines = ["1 2", "1\t\t2", "1  2 1700000000", " 1 2", "1", "1 x", "1 2x", "#1 2", "",
             "   ", "9223372036854775808 1", "-5 +6", "1 2 ", "3\u00a04"]
    lines_table(scratch, "follow_lines", lines)
    edges = {r["line_id"]: (r["src"], r["dst"]) for r in gp.parse_follow_lines(spark, scratch).collect()}
    assert edges == {0: (1, 2), 1: (1, 2), 2: (1, 2), 11: (-5, 6), 12: (1, 2)}
    rejected = {r["line_id"] for r in gp.quarantine_follow_lines(spark, scratch).collect()}
    assert rejected == {3, 4, 5, 6, 9, 10, 13}


def _python_edges(root):
    rows = pq.read_table(f"{root}/follow_lines.parquet").to_pylist()
    out = []
    for r in rows:
        line = r["line"]
        if line == "" or line.startswith("#"):
            continue
        fields = re.split(r"[ \t\n\x0b\f\r]+", re.sub(r"[ \t\n\x0b\f\r]+$", "", line))
        if len(fields) < 2:
            continue
        try:
            if not all(re.fullmatch(r"[+-]?[0-9]+", f) for f in fields[:2]):
                continue
            s, d = int(fields[0]), int(fields[1])
        except ValueError:
            continue
        if all(-2**63 <= x < 2**63 for x in (s, d)):
            out.append((s, d))
    return out


def test_full_graph_matches_reference(spark, small_root):
    edges = _python_edges(small_root)
    vertices = sorted({x for e in edges for x in e})
    expected = reference_delta_pagerank(edges, vertices)
    got = {r["id"]: r["rank"] for r in gp.pagerank_full_graph(spark, small_root).collect()}
    assert set(got) == set(expected)
    for v in vertices:
        assert got[v] == pytest.approx(expected[v], rel=1e-9)


def test_approx_top_users_within_bounds(spark, small_root):
    exact = {r["id"]: r["rank"] for r in gp.pagerank_full_graph(spark, small_root).collect()}
    approx = gp.approx_top_users_rank(spark, small_root).collect()
    assert len(approx) == min(100, len(exact))
    assert len({r["id"] for r in approx}) == len(approx)
    top100 = sorted(exact, key=lambda v: (-exact[v], v))[:100]
    cut = exact[top100[-1]]
    hits = sum(1 for r in approx if r["id"] in top100 or exact[r["id"]] == cut)
    assert hits >= 95
    for r in approx:
        assert r["rank"] == pytest.approx(exact[r["id"]], rel=0.01)


def test_pagerank_round_limit(spark, sample_root):
    from tributary.operators import graph as g
    edges = gp.parse_follow_lines(spark, sample_root).select("src", "dst")
    with pytest.raises(g.PageRankDidNotConverge):
        g.delta_pagerank(g.vertex_set(edges), edges, max_rounds=3)


def test_salted_hot_sources_give_same_ranks(spark, small_root):
    from tributary.operators import graph as g
    edges = gp.parse_follow_lines(spark, small_root).select("src", "dst")
    vertices = g.vertex_set(edges)
    plain = {r["id"]: r["rank"] for r in g.delta_pagerank(vertices, edges).collect()}
    salted = {r["id"]: r["rank"] for r in
              g.delta_pagerank(vertices, edges, edges_per_split=3).collect()}
    assert set(plain) == set(salted)
    for k, v in plain.items():
        assert salted[k] == pytest.approx(v, rel=1e-12)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_line_terminators_are_part_of_fields(spark, scratch):
    # Made-up lines whose last character is a line terminator: by the split
    # rules that character belongs to the last field.
    lines_table(f"{scratch}/p", "profile_lines", ["5\n", "6,a,b,\n", "7,a "])
    users = {r["line_id"]: r["attrs"] for r in gp.parse_profile_lines(spark, f"{scratch}/p").collect()}
    assert users == {1: ["a", "b", "\n"], 2: ["a "]}
    # U+2028 is a line separator but not ASCII white space, so it stays
    # inside its field and makes it non-numeric.
    lines_table(f"{scratch}/e", "follow_lines", ["1 2\n", "1 2\u2028", "3\u20284 5", "1 2 ", "3 4 5"])
    edges = {r["line_id"]: (r["src"], r["dst"]) for r in gp.parse_follow_lines(spark, f"{scratch}/e").collect()}
    assert edges == {0: (1, 2), 3: (1, 2), 4: (3, 4)}


def test_top_followed_includes_users_without_followers(spark, sample_root):
    rows = gp.top_followed_users(spark, sample_root).orderBy("pos").collect()
    # Six vertices, so all six are listed; user 60 follows someone but has no follower.
    assert [r["id"] for r in rows] == [10, 50, 20, 30, 40, 60]
    assert rows[0]["followers"] == 3 and rows[-1]["followers"] == 0
    assert rows[0]["handle"] == "north"


def test_follower_components(spark, small_root):
    group = {}
    for s, d in ((r["src"], r["dst"]) for r in gp.parse_follow_lines(spark, small_root).collect()):
        one, two = group.setdefault(s, {s}), group.setdefault(d, {d})
        if one is not two:
            one |= two
            group.update(dict.fromkeys(two, one))
    got = {(r["id"], r["component"], r["size"]) for r in gp.follower_components(spark, small_root).collect()}
    assert got == {(i, min(g), len(g)) for i, g in group.items()}
