"""Queries over the follower graph (``follow_lines``, ``profile_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.components import connected_components
from tributary.operators import graph as g
from tributary.operators import neighbours as nb
from tributary.operators.common import top_k
from tributary.session import save_table
from tributary.sources.tables import read_table
from tributary.sources.text import parse_edge_lines
from tributary.sources.text import parse_profile_lines as parse_profile_rows

PAGERANK_RESET = 0.15
PAGERANK_TOL = 0.001
PAGERANK_MAX_ROUNDS = 200


def _edges_and_rejects(spark: SparkSession, root: str):
    return parse_edge_lines(read_table(spark, root, "follow_lines"))


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges_and_rejects(spark, root)[0]


def _users(spark: SparkSession, root: str) -> DataFrame:
    return parse_profile_rows(read_table(spark, root, "profile_lines"))[0]


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return g.latest_profiles(_users(spark, root))


def _vertices_with_attrs(spark: SparkSession, root: str) -> DataFrame:
    return g.attach_attrs(g.vertex_set(_edges(spark, root)), _profiles(spark, root))


def _subgraph(spark: SparkSession, root: str):
    return g.restrict_to_profiles(_vertices_with_attrs(spark, root), _edges(spark, root))


def _saved_subgraph(spark: SparkSession, root: str):
    """The profile subgraph, written once for steps that read it repeatedly."""
    kept, sub_edges = _subgraph(spark, root)
    return save_table(kept, "subgraph-vertices"), save_table(sub_edges.select("src", "dst"), "subgraph-edges")


def parse_follow_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed directed edges, one per valid edge line."""
    return _edges(spark, root)


def quarantine_follow_lines(spark: SparkSession, root: str) -> DataFrame:
    """Edge-file lines that are neither skipped nor valid edges."""
    return _edges_and_rejects(spark, root)[1]


def parse_profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """User id and attribute list, one row per valid profile line."""
    return _users(spark, root)


def quarantine_profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """Profile lines without a valid user id."""
    return parse_profile_rows(read_table(spark, root, "profile_lines"))[1]


def latest_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One current profile per user id; later lines replace earlier ones."""
    return _profiles(spark, root)


def graph_vertex_set(spark: SparkSession, root: str) -> DataFrame:
    """Distinct endpoints of the valid edges."""
    return g.vertex_set(_edges(spark, root))


def follower_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of users, direction ignored: every vertex with its
    group's lowest id and size."""
    found = connected_components(_edges(spark, root)).withColumnRenamed("node", "id")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("id", "component", "size")


def vertices_with_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex with its current profile attributes (empty if none)."""
    return _vertices_with_attrs(spark, root)


def profile_subgraph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Vertices whose profile holds exactly a handle and a name."""
    kept, _ = _subgraph(spark, root)
    return kept.select("id", F.col("attrs")[0].alias("handle"), F.col("attrs")[1].alias("name"))


def profile_subgraph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose two ends both survive the profile restriction."""
    _, sub_edges = _subgraph(spark, root)
    return sub_edges.select("line_id", "src", "dst")


def user_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex: edge counts, distinct neighbours, and profile presence."""
    has_profile = _users(spark, root).groupBy("id").agg(F.lit(True).alias("has_profile"))
    return (g.degrees(_edges(spark, root))
             .join(has_profile, "id", "left")
             .select("id", "out_edges", "in_edges", "following", "followers",
                     F.coalesce("has_profile", F.lit(False)).alias("has_profile")))


def top_followed_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten users with the most distinct followers, with current handle.
    Every vertex takes part, so users without followers fill the list when
    fewer than ten have any."""
    edges = _edges(spark, root)
    followers = (edges.select("src", "dst").distinct()
                 .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers")))
    ranked = (g.vertex_set(edges).join(followers, "id", "left")
               .select("id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers")))
    best = top_k(ranked, [F.col("followers").desc(), F.col("id").asc()], 10)
    handles = _profiles(spark, root).select("id", "handle")
    return (best.join(handles, "id", "left")
                .select("pos", "id", "followers", "handle"))


def users_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vertices without any valid profile line, with their edge counts."""
    users = _users(spark, root).select("id")
    return (g.degrees(_edges(spark, root))
             .join(users, "id", "left_anti")
             .select("id", "in_edges", "out_edges"))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct users who follow each other."""
    return g.mutual_pairs(_edges(spark, root))


def follow_back_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per user who follows someone other than themselves: distinct accounts
    followed, how many of them follow back, and that share."""
    edges = _edges(spark, root).select("src", "dst").where(F.col("src") != F.col("dst"))
    following = edges.distinct().groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("following"))
    pairs = g.mutual_pairs(edges)
    mutual = (pairs.select(F.explode(F.array("user_a", "user_b")).alias("id"))
                   .groupBy("id").agg(F.count(F.lit(1)).alias("followed_back")))
    return (following.join(mutual, "id", "left")
                     .select("id", "following",
                             F.coalesce("followed_back", F.lit(0)).cast("bigint").alias("followed_back"))
                     .withColumn("ratio", F.col("followed_back") / F.col("following")))


def suggest_follows(spark: SparkSession, root: str) -> DataFrame:
    """For every user, up to ten accounts to follow next: those that most of
    the accounts they follow do follow, and they do not yet."""
    return nb.suggest(save_table(nb.follow_pairs(_edges(spark, root)), "follow-pairs"))


def backtest_follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Hides each user's latest follow and tells where the suggestions made
    without it bring it back: the number of suggestions, and the place of the
    hidden account among them or null."""
    remaining, hidden = nb.hide_latest(_edges(spark, root))
    made = save_table(nb.suggest(save_table(remaining, "follow-pairs")), "suggestions")
    hidden = hidden.select(F.col("src").alias("id"), F.col("dst").alias("hidden"))
    places = (made.join(hidden, "id").groupBy("id")
                  .agg(F.count(F.lit(1)).cast("int").alias("suggestions"), F.max(F.when(F.col("suggested") == F.col("hidden"), F.col("pos"))).alias("pos")))
    return (hidden.join(places, "id", "left")
                  .select("id", "hidden", F.coalesce("suggestions", F.lit(0)).alias("suggestions"), "pos"))


def user_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex: linked users, the triangles it is part of, and the share of
    its pairs of neighbours that are linked (null with fewer than two)."""
    edges = _edges(spark, root)
    zero = F.lit(0).cast("bigint")
    found = g.vertex_set(edges).join(nb.triangles(edges), "id", "left").select(
        "id", F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("triangles", zero).alias("triangles"))
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))


def hops_to_top_followed(spark: SparkSession, root: str) -> DataFrame:
    """The fewest follows from every user to each of the ten most followed
    accounts that it can reach."""
    return nb.hops_to(_edges(spark, root), top_followed_users(spark, root).select("id"))


def pagerank_subgraph(spark: SparkSession, root: str) -> DataFrame:
    """Delta PageRank of the profile-restricted graph."""
    kept, sub_edges = _saved_subgraph(spark, root)
    return g.delta_pagerank(kept.select("id"), sub_edges.select("src", "dst"),
                            PAGERANK_RESET, PAGERANK_TOL, PAGERANK_MAX_ROUNDS)


def pagerank_full_graph(spark: SparkSession, root: str) -> DataFrame:
    """Delta PageRank of the whole follower graph."""
    edges = _edges(spark, root).select("src", "dst")
    return g.delta_pagerank(g.vertex_set(edges), edges,
                            PAGERANK_RESET, PAGERANK_TOL, PAGERANK_MAX_ROUNDS)


def approx_top_users_rank(spark: SparkSession, root: str, tol: float = 0.002) -> DataFrame:
    """The hundred highest-ranked users of the whole graph from a delta
    PageRank stopped at a looser tolerance: fewer rounds, and the mass left
    unsent is small next to the top users' ranks (measured below 0.7% on
    the sample tables, against a 1% allowance)."""
    edges = _edges(spark, root).select("src", "dst")
    ranks = g.delta_pagerank(g.vertex_set(edges), edges, PAGERANK_RESET, tol, PAGERANK_MAX_ROUNDS)
    return top_k(ranks, [F.col("rank").desc(), F.col("id").asc()], 100).select("pos", "id", "rank")


def ranked_users_with_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex with attributes, subgraph membership and subgraph rank
    (0.0 outside the subgraph)."""
    vertices = save_table(_vertices_with_attrs(spark, root), "vertices-with-attrs")
    kept, sub_edges = g.restrict_to_profiles(vertices, _edges(spark, root))
    ranks = g.delta_pagerank(kept.select("id"), sub_edges.select("src", "dst"),
                             PAGERANK_RESET, PAGERANK_TOL, PAGERANK_MAX_ROUNDS)
    return (vertices.join(ranks.withColumn("in_subgraph", F.lit(True)), "id", "left")
                    .select("id", "attrs",
                            F.coalesce("in_subgraph", F.lit(False)).alias("in_subgraph"),
                            F.coalesce("rank", F.lit(0.0)).alias("rank")))


def top_users_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top five users of the profile-restricted graph by PageRank."""
    kept, sub_edges = _saved_subgraph(spark, root)
    ranks = g.delta_pagerank(kept.select("id"), sub_edges.select("src", "dst"),
                             PAGERANK_RESET, PAGERANK_TOL, PAGERANK_MAX_ROUNDS)
    return g.rank_report(top_k(ranks, [F.col("rank").desc(), F.col("id").asc()], 5), kept)


def top_ranked_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The five top-ranked users as report lines."""
    return g.ranked_user_lines(top_users_by_rank(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over views named like the
# tables. PageRank is checked against an independent iteration in the tests.

EDGES_CTE = r"""
edge_fields AS (
    SELECT line_id, line,
           regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
    FROM follow_lines WHERE line <> '' AND NOT starts_with(line, '#')),
edge_parsed AS (
    SELECT line_id, line,
           CASE WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
           CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
    FROM edge_fields),
edges AS (SELECT line_id, src, dst FROM edge_parsed WHERE src IS NOT NULL AND dst IS NOT NULL)"""

PROFILES_CTE = r"""
profile_fields AS (
    SELECT line_id, line,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM profile_lines),
profile_parsed AS (
    SELECT line_id, line,
           CASE WHEN len(f) >= 1 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           f[2:] AS attrs
    FROM profile_fields),
users AS (SELECT line_id, id, attrs FROM profile_parsed WHERE id IS NOT NULL),
profiles AS (
    SELECT id, attrs, line_id FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id DESC) AS rn FROM users) WHERE rn = 1)"""

GRAPH_CTE = f"""
{EDGES_CTE},
{PROFILES_CTE},
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
vattrs AS (SELECT v.id, coalesce(p.attrs, []::VARCHAR[]) AS attrs FROM vertices v LEFT JOIN profiles p USING (id)),
kept AS (SELECT id, attrs FROM vattrs WHERE len(attrs) = 2),
degrees AS (
    SELECT v.id,
           (SELECT count(*) FROM edges e WHERE e.src = v.id) AS out_edges,
           (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_edges,
           (SELECT count(DISTINCT dst) FROM edges e WHERE e.src = v.id) AS following,
           (SELECT count(DISTINCT src) FROM edges e WHERE e.dst = v.id) AS followers
    FROM vertices v)"""

PARSE_FOLLOW_LINES_SQL = f"WITH {EDGES_CTE} SELECT line_id, src, dst FROM edges"

QUARANTINE_FOLLOW_LINES_SQL = f"""
WITH {EDGES_CTE}
SELECT line_id, line FROM edge_parsed WHERE src IS NULL OR dst IS NULL
"""

PARSE_PROFILE_LINES_SQL = f"WITH {PROFILES_CTE} SELECT line_id, id, attrs FROM users"

QUARANTINE_PROFILE_LINES_SQL = f"WITH {PROFILES_CTE} SELECT line_id, line FROM profile_parsed WHERE id IS NULL"

LATEST_USER_PROFILES_SQL = f"""
WITH {PROFILES_CTE}
SELECT id, attrs, CAST(len(attrs) AS INTEGER) AS n_attrs, attrs[1] AS handle, attrs[2] AS name, line_id
FROM profiles
"""

GRAPH_VERTEX_SET_SQL = f"WITH {GRAPH_CTE} SELECT id FROM vertices"

VERTICES_WITH_ATTRS_SQL = f"WITH {GRAPH_CTE} SELECT id, attrs FROM vattrs"

PROFILE_SUBGRAPH_VERTICES_SQL = f"WITH {GRAPH_CTE} SELECT id, attrs[1] AS handle, attrs[2] AS name FROM kept"

PROFILE_SUBGRAPH_EDGES_SQL = f"""
WITH {GRAPH_CTE}
SELECT line_id, src, dst FROM edges
WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
"""

USER_DEGREES_SQL = f"""
WITH {GRAPH_CTE}
SELECT id, out_edges, in_edges, following, followers, id IN (SELECT id FROM users) AS has_profile
FROM degrees
"""

TOP_FOLLOWED_USERS_SQL = f"""
WITH {GRAPH_CTE},
best AS (SELECT id, followers FROM degrees ORDER BY followers DESC, id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY b.followers DESC, b.id) AS INTEGER) AS pos, b.id, b.followers,
       p.attrs[1] AS handle
FROM best b LEFT JOIN profiles p USING (id)
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH {EDGES_CTE}
SELECT DISTINCT a.src AS user_a, a.dst AS user_b
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

USERS_WITHOUT_PROFILE_SQL = f"""
WITH {GRAPH_CTE}
SELECT id, in_edges, out_edges FROM degrees WHERE id NOT IN (SELECT id FROM users)
"""


def _pagerank_sql(vertices: str, edges: str) -> str:
    """Delta PageRank as a recursive CTE over the named vertex (id) and edge
    (src, dst) relations; one row per vertex: id, rank."""
    return f"""
adj AS (
    SELECT v.id, coalesce(list({{'dst': e.dst, 'w': 1.0 / o.outdeg}}) FILTER (WHERE e.dst IS NOT NULL), []) AS outs
    FROM {vertices} v
    LEFT JOIN {edges} e ON e.src = v.id
    LEFT JOIN (SELECT src, count(*) AS outdeg FROM {edges} GROUP BY src) o ON o.src = v.id
    GROUP BY v.id),
pr(it, id, rank, delta) AS (
    SELECT 0, id, 0.15::DOUBLE, 0.15::DOUBLE FROM {vertices}
    UNION ALL
    SELECT it, m.dst AS id,
           max(CASE WHEN m.w IS NULL THEN rank END)
             + 0.85 * coalesce(sum(CASE WHEN m.w IS NOT NULL AND delta > 0.001 THEN delta * m.w END), 0),
           0.85 * coalesce(sum(CASE WHEN m.w IS NOT NULL AND delta > 0.001 THEN delta * m.w END), 0)
    FROM (
        SELECT p.it + 1 AS it, p.rank, p.delta,
               unnest(list_prepend({{'dst': p.id, 'w': NULL::DOUBLE}}, a.outs)) AS m,
               bool_or(p.delta > 0.001 AND len(a.outs) > 0) OVER () AS active
        FROM pr p JOIN adj a USING (id))
    WHERE active
    GROUP BY it, m.dst),
final AS (SELECT id, rank FROM pr WHERE it = (SELECT max(it) FROM pr))
"""


PAGERANK_FULL_GRAPH_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
{_pagerank_sql("vertices", "edges")}
SELECT id, rank * (SELECT count(*) FROM final) / (SELECT sum(rank) FROM final) AS rank FROM final
"""

_SUBGRAPH_RANKS_CTE = f"""
{GRAPH_CTE},
sub_edges AS (SELECT src, dst FROM edges
              WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
kept_ids AS (SELECT id FROM kept),
{_pagerank_sql("kept_ids", "sub_edges")},
ranks AS (SELECT id, rank * (SELECT count(*) FROM final) / (SELECT sum(rank) FROM final) AS rank FROM final)"""

PAGERANK_SUBGRAPH_SQL = f"WITH RECURSIVE {_SUBGRAPH_RANKS_CTE} SELECT id, rank FROM ranks"

RANKED_USERS_WITH_ATTRS_SQL = f"""
WITH RECURSIVE {_SUBGRAPH_RANKS_CTE}
SELECT v.id, v.attrs, r.id IS NOT NULL AS in_subgraph, coalesce(r.rank, 0.0) AS rank
FROM vattrs v LEFT JOIN ranks r USING (id)
"""

TOP_USERS_BY_RANK_SQL = f"""
WITH RECURSIVE {_SUBGRAPH_RANKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY r.rank DESC, r.id) AS INTEGER) AS pos, r.id, r.rank,
       k.attrs[1] AS handle, k.attrs[2] AS name
FROM ranks r JOIN kept k USING (id) ORDER BY pos LIMIT 5
"""

TOP_RANKED_REPORT_LINES_SQL = f"""
SELECT pos, '(' || CAST(id AS VARCHAR) || ',(' || CAST(CAST(round(rank, 6) AS DECIMAL(38, 6)) AS VARCHAR)
            || ',List(' || handle || ', ' || name || ')))' AS line
FROM ({TOP_USERS_BY_RANK_SQL})
"""

FOLLOW_BACK_RATIO_SQL = f"""
WITH {EDGES_CTE},
pairs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT a.src AS id, count(*) AS following,
       count(b.src) AS followed_back, count(b.src) / count(*) AS ratio
FROM pairs a LEFT JOIN pairs b ON a.src = b.dst AND a.dst = b.src
GROUP BY a.src
"""

_PAIRS_CTE = f"""
WITH {EDGES_CTE},
pairs AS (SELECT src, dst, min(line_id) AS line_id FROM edges WHERE src <> dst GROUP BY 1, 2)"""

SUGGEST_FOLLOWS_SQL = _PAIRS_CTE + """
, paths AS (
  SELECT a.src AS id, b.dst AS suggested, count(*) AS common
  FROM pairs a JOIN pairs b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
, ranked AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested) AS pos, suggested, common
  FROM paths p WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.src = p.id AND q.dst = p.suggested))
SELECT id, pos::INT AS pos, suggested, common FROM ranked WHERE pos <= 10"""

BACKTEST_FOLLOW_SUGGESTIONS_SQL = _PAIRS_CTE + """
, dated AS (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY line_id DESC) AS back, count(*) OVER (PARTITION BY src) AS n FROM pairs)
, kept AS (SELECT src, dst FROM dated WHERE back > 1 OR n = 1)
, paths AS (
  SELECT a.src AS id, b.dst AS suggested, count(*) AS common
  FROM kept a JOIN kept b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
, ranked AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested) AS pos, suggested
  FROM paths p WHERE NOT EXISTS (SELECT 1 FROM kept q WHERE q.src = p.id AND q.dst = p.suggested))
SELECT d.src AS id, d.dst AS hidden, count(r.pos)::INT AS suggestions, max(r.pos) FILTER (r.suggested = d.dst)::INT AS pos
FROM dated d LEFT JOIN ranked r ON r.id = d.src AND r.pos <= 10
WHERE d.back = 1 AND d.n > 1 GROUP BY 1, 2"""

USER_TRIANGLES_SQL = _PAIRS_CTE + """
, links AS (SELECT src AS a, dst AS b FROM pairs UNION SELECT dst, src FROM pairs)
, degree AS (SELECT a AS id, count(*) AS n FROM links GROUP BY 1)
, corners AS (
  SELECT x.a AS id, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY 1)
, vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT v.id, coalesce(d.n, 0) AS neighbours, coalesce(c.n, 0) AS triangles,
  CASE WHEN d.n > 1 THEN coalesce(c.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM vertices v LEFT JOIN degree d USING (id) LEFT JOIN corners c USING (id)"""
