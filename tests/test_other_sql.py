"""Counter, point, graph and corpus queries against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from tributary.plans import corpus as cp
from tributary.plans import counter as c
from tributary.plans import graph as g
from tributary.plans import points as p

CASES = [
    (c.generate_cyclic_counter, c.GENERATE_CYCLIC_COUNTER_SQL),
    (c.increment_counter_values, c.INCREMENT_COUNTER_VALUES_SQL),
    (c.increment_counter_stream, c.INCREMENT_COUNTER_STREAM_SQL),
    (c.counter_replayed_ticks, c.COUNTER_REPLAYED_TICKS_SQL),
    (c.counter_off_cycle_values, c.COUNTER_OFF_CYCLE_VALUES_SQL),
    (c.counter_window_sums, c.COUNTER_WINDOW_SUMS_SQL),
    (c.counter_sequence_check, c.COUNTER_SEQUENCE_CHECK_SQL),
    (c.counter_restart_runs, c.COUNTER_RESTART_RUNS_SQL),
    (p.validate_feature_points, p.VALIDATE_FEATURE_POINTS_SQL),
    (p.quarantine_feature_points, p.QUARANTINE_FEATURE_POINTS_SQL),
    (p.kmeans_assign_fixed_centroids, p.KMEANS_ASSIGN_FIXED_CENTROIDS_SQL),
    (p.cluster_report_lines, p.CLUSTER_REPORT_LINES_SQL),
    (p.nearest_points_cosine, p.NEAREST_POINTS_COSINE_SQL),
    (g.parse_follow_lines, g.PARSE_FOLLOW_LINES_SQL),
    (g.quarantine_follow_lines, g.QUARANTINE_FOLLOW_LINES_SQL),
    (g.parse_profile_lines, g.PARSE_PROFILE_LINES_SQL),
    (g.quarantine_profile_lines, g.QUARANTINE_PROFILE_LINES_SQL),
    (g.latest_user_profiles, g.LATEST_USER_PROFILES_SQL),
    (g.graph_vertex_set, g.GRAPH_VERTEX_SET_SQL),
    (g.vertices_with_attrs, g.VERTICES_WITH_ATTRS_SQL),
    (g.profile_subgraph_vertices, g.PROFILE_SUBGRAPH_VERTICES_SQL),
    (g.profile_subgraph_edges, g.PROFILE_SUBGRAPH_EDGES_SQL),
    (g.user_degrees, g.USER_DEGREES_SQL),
    (g.top_followed_users, g.TOP_FOLLOWED_USERS_SQL),
    (g.mutual_follows, g.MUTUAL_FOLLOWS_SQL),
    (g.follow_back_ratio, g.FOLLOW_BACK_RATIO_SQL),
    (g.suggest_follows, g.SUGGEST_FOLLOWS_SQL),
    (g.backtest_follow_suggestions, g.BACKTEST_FOLLOW_SUGGESTIONS_SQL),
    (g.user_triangles, g.USER_TRIANGLES_SQL),
    (g.users_without_profile, g.USERS_WITHOUT_PROFILE_SQL),
    (g.pagerank_full_graph, g.PAGERANK_FULL_GRAPH_SQL),
    (g.pagerank_subgraph, g.PAGERANK_SUBGRAPH_SQL),
    (g.ranked_users_with_attrs, g.RANKED_USERS_WITH_ATTRS_SQL),
    (g.top_users_by_rank, g.TOP_USERS_BY_RANK_SQL),
    (g.top_ranked_report_lines, g.TOP_RANKED_REPORT_LINES_SQL),
    (cp.tokenize_corpus_lines, cp.TOKENIZE_CORPUS_LINES_SQL),
    (cp.corpus_token_counts, cp.CORPUS_TOKEN_COUNTS_SQL),
    (cp.frequent_corpus_tokens, cp.FREQUENT_CORPUS_TOKENS_SQL),
    (cp.corpus_vocabulary, cp.CORPUS_VOCABULARY_SQL),
    (cp.unknown_lookup_words, cp.UNKNOWN_LOOKUP_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)
