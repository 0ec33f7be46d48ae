"""Physical-plan checks: the bounded top-k operators, pruned scans and
partial aggregation that the queries rely on at scale."""

from __future__ import annotations

import re

import pytest

from tributary.operators import neighbours as nb
from tributary.plans import counter as cplan
from tributary.plans import graph as gplan
from tributary.plans import words as wplan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_per_window_top_k_is_limited_map_side(spark, small_root, static_plans):
    plan = _plan(wplan.window_top_words(spark, small_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_takes_ordered(spark, small_root, static_plans):
    assert "TakeOrderedAndProject" in _plan(wplan.top_words_overall(spark, small_root))
    assert "TakeOrderedAndProject" in _plan(gplan.top_followed_users(spark, small_root))


def test_scans_are_pruned_and_filtered(spark, small_root, static_plans):
    plan = _plan(wplan.frequent_words_above_two(spark, small_root))
    assert "ReadSchema: struct<event_id:bigint,word:string,ingest_ts:timestamp,batch_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(word)]" in plan
    plan = _plan(cplan.counter_off_cycle_values(spark, small_root))
    assert "IsNotNull(value)" in plan and "ts:timestamp" not in plan


def test_counts_aggregate_map_side_without_python(spark, small_root, static_plans):
    for df in [wplan.source_activity(spark, small_root), gplan.user_degrees(spark, small_root),
               wplan.window_word_counts(spark, small_root)]:
        plan = _plan(df)
        assert "partial_count" in plan or "partial_sum" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_suggestions_form_and_count_paths_in_tasks_of_bounded_size(spark, static_plans):
    # 40 users follow account 0, which follows 50 others: 2000 paths and 90 pairs.
    pairs = [(u, 0) for u in range(1, 41)] + [(0, u) for u in range(101, 151)]
    plan = _plan(nb.suggest(spark.createDataFrame(pairs, "src long, dst long"), paths_per_task=50))
    dealt = re.findall(r"hashpartitioning\((\w+)#\w+, \w+#\w+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt == [("id", "42"), ("via", "42"), ("via", "42")]


def test_triangles_send_the_lists_of_links_once(spark, static_plans):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    # One join closes the triangles, the other adds users without any.
    assert len(re.findall(r"\w+Join\b", _plan(nb.triangles(edges)))) == 2


def test_pagerank_round_shuffles_only_deltas_and_messages(spark, small_root, monkeypatch):
    import tributary.operators.graph as g
    plans = []
    original = g._cut_lineage_counting

    def capture(df, predicate):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df, predicate)

    monkeypatch.setattr(g, "_cut_lineage_counting", capture)
    gplan.pagerank_full_graph(spark, small_root).collect()
    round_plan = plans[1]
    # Only the active deltas and the summed messages move; edges and state stay.
    assert round_plan.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(dst" in round_plan and "Exchange hashpartitioning(src" in round_plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
