"""Word-stream operators on made-up rows, and the approximate queries."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from tests.helpers import write_table
from tributary.plans import words as wp

T0 = dt.datetime(2026, 3, 2, 9, 0, 0, tzinfo=dt.timezone.utc)


def _events_table(root, rows):
    """rows: (event_id, source_id, ts_seconds|None, word, ingest_seconds, batch_id)."""
    def at(s):
        return None if s is None else T0 + dt.timedelta(seconds=s)
    write_table(root, "word_events", {
        "event_id": pa.array([r[0] for r in rows], pa.int64()),
        "source_id": pa.array([r[1] for r in rows], pa.int32()),
        "ts": pa.array([at(r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
        "word": pa.array([r[3] for r in rows], pa.string()),
        "ingest_ts": pa.array([at(r[4]) for r in rows], pa.timestamp("us", tz="UTC")),
        "batch_id": pa.array([r[5] for r in rows], pa.int64())})


def test_running_counts_and_report(spark, scratch):
    # Made-up deliveries: repeats, a null word, a word with a space.
    rows = [(1, 1, 0.1, "aaa", 0.2, 0), (2, 1, 0.3, "bbb", 0.4, 0), (3, 1, 0.5, "aaa", 0.6, 0),
            (3, 1, 0.5, "aaa", 0.6, 0), (4, 1, 1.5, "aaa", 1.6, 0), (5, 1, 1.7, "bbb", 1.8, 0),
            (6, 1, 2.5, "aaa", 12.0, 1), (7, 1, 2.6, "aaa bbb", 2.7, 0), (3, 1, 0.5, "aaa", 15.0, 1),
            (8, 1, 3.0, None, 3.1, 0)]
    _events_table(scratch, rows)
    totals = {r["event_id"]: r["running_count"] for r in wp.running_word_totals(spark, scratch).collect()}
    assert totals == {1: 1, 2: 1, 3: 2, 4: 3, 5: 2, 6: 4, 7: 1}
    lines = sorted(r["line"] for r in wp.running_word_count_report(spark, scratch).collect())
    assert lines == ["Word: aaa, Count: 3", "Word: aaa, Count: 4"]
    q = sorted((r["event_id"], r["reason"]) for r in wp.quarantine_word_events(spark, scratch).collect())
    assert q == [(3, "repeat"), (3, "repeat"), (8, "null_word")]
    ingest = {r["event_id"]: r for r in wp.ingest_word_events(spark, scratch).collect()}
    assert ingest[3]["deliveries"] == 3 and ingest[3]["batch_id"] == 0


def test_top_words_report_format(spark, scratch):
    # Made-up window of 11 events plus one event exactly on the next second.
    words = ["aaa"] * 4 + ["bbb"] * 3 + ["ccc"] * 2 + ["ddd"] * 2
    rows = [(i, 1, 100 + i / 100, w, 100 + i / 100, 0) for i, w in enumerate(words)]
    rows.append((99, 1, 101.0, "eee", 101.0, 0))
    _events_table(scratch, rows)
    got = {r["window_start"]: r for r in wp.top_words_per_second(spark, scratch).collect()}
    first = got[(T0 + dt.timedelta(seconds=100)).replace(tzinfo=None)]
    assert first["report"] == "Top 3 words: ccc (2), bbb (3), aaa (4), "
    assert first["distinct_words"] == 4
    second = got[(T0 + dt.timedelta(seconds=101)).replace(tzinfo=None)]
    assert second["report"] == "Top 3 words: eee (1), " and second["distinct_words"] == 1


def test_late_events_follow_batch_watermark(spark, scratch):
    # Made-up batches; times in seconds. Batch 2 moves the watermark to 102.5.
    rows = [(1, 1, 100.1, "a", 100.2, 0), (2, 1, 100.2, "a", 100.3, 0), (3, 1, 100.999, "b", 101.0, 0),
            (4, 1, 101.0, "c", 101.1, 0), (5, 1, 101.9, "c", 102.0, 1), (6, 1, 100.5, "b", 102.1, 1),
            (7, 1, 103.5, "d", 103.6, 2), (8, 1, 100.6, "x", 104.0, 3)]
    _events_table(scratch, rows)
    dropped = {r["event_id"]: r["watermark"] for r in wp.late_dropped_events(spark, scratch).collect()}
    assert set(dropped) == {8}
    assert dropped[8] == (T0 + dt.timedelta(seconds=102.5)).replace(tzinfo=None)
    counts = {(r["window_start"].second, r["word"]): r["count"]
              for r in wp.event_time_window_counts(spark, scratch).collect()}
    assert counts == {(40, "a"): 2, (40, "b"): 2, (41, "c"): 2, (43, "d"): 1}


def test_approx_top_words_bounds(spark, medium_root):
    exact = {r["word"]: r["total"] for r in
             wp.frequent_words_above_two(spark, medium_root).collect()}
    n = sum(r["total"] for r in wp.latest_word_totals(spark, medium_root).collect())
    got = {r["word"]: r["est_total"] for r in wp.approx_top_words(spark, medium_root).collect()}
    for w, c in exact.items():
        if c > 0.01 * n:
            assert w in got
    for w, est in got.items():
        assert exact.get(w, 0) > 0.005 * n
        assert abs(est - exact[w]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, medium_root):
    exact = {r["window_start"]: r["distinct_words"] for r in
             wp.distinct_words_per_minute(spark, medium_root).collect()}
    got = {r["window_start"]: r["approx_distinct_words"] for r in
           wp.approx_distinct_words_per_minute(spark, medium_root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] >= 1 and abs(got[k] - v) <= 0.05 * v


def test_write_word_lines_round_trip(spark, small_root):
    back = sorted(r["line"] for r in wp.write_word_lines(spark, small_root).collect())
    words = sorted(r["word"] for r in wp.word_pairs(spark, small_root).collect())
    assert back == words


def test_generated_words(spark, small_root):
    rows = wp.generate_random_words(spark, small_root).orderBy("seq").limit(4).collect()
    assert [r["word"] for r in rows] == ["sit", "rfv", "feh", "fpp"]


def test_prefix_max_before_matches_running_max(spark):
    from tributary.operators.common import prefix_max_before
    import random
    rng = random.Random(3)
    keys = sorted(rng.sample(range(10_000_000), 500))
    vals = [None if rng.random() < 0.1 else rng.random() for _ in keys]
    df = spark.createDataFrame(list(zip(keys, vals)), "k bigint, v double")
    got = {r["k"]: r["p"] for r in prefix_max_before(df, "k", "v", "p", block=50).collect()}
    best = None
    for k, v in zip(keys, vals):
        assert got[k] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_running_count_hot_key_spans_blocks(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tributary.operators.common import running_count
    # Made-up events: one hot word over three hours (more than one block of
    # one-second buckets), a cold word, and ties on the timestamp.
    rows = [(i, "hot" if i % 5 else "cold", 1_000_000 + (i // 2) * 3) for i in range(8000)]
    df = spark.createDataFrame(rows, "event_id bigint, word string, sec bigint") \
        .withColumn("ts", F.timestamp_seconds("sec"))
    got = running_count(df, "word", F.floor(F.unix_seconds("ts")).cast("bigint"),
                        [F.col("ts"), F.col("event_id")])
    want = df.withColumn("running_count", F.row_number().over(
        Window.partitionBy("word").orderBy("ts", "event_id")).cast("bigint"))
    assert sorted(got.select("event_id", "running_count").collect()) == \
        sorted(want.select("event_id", "running_count").collect())


def test_only_crowded_words_are_counted_by_bucket(spark, monkeypatch):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tributary.operators import events as ev
    # Made-up events in blocks of 16 ms: "hot" has 60 in the first block, "cold" 9 in each of two.
    # Events without an ingest time have no place in the order.
    rows = [(i, "hot", 160 + i % 16) for i in range(60)] + [(100 + i, "cold", 160 + i * 16 // 9) for i in range(18)]
    rows += [(200, "hot", 300), (201, "cold", None), (202, None, 170)]
    events = (spark.createDataFrame(rows, "event_id bigint, word string, ms bigint")
                   .select("event_id", "word", F.timestamp_millis("ms").alias("ingest_ts")))
    buckets, number = {}, ev.running_count

    def count_buckets(df, key, bucket, *args, **kwargs):
        buckets.update(df.where("word is not null").groupBy(key).agg(F.count_distinct(bucket)).collect())
        return number(df, key, bucket, *args, **kwargs)

    monkeypatch.setattr(ev, "running_count", count_buckets)
    got = ev.running_word_counts(events, block=16, most=16)
    assert buckets == {"hot": 17, "cold": 2}
    want = events.dropna().select("event_id", "word", F.row_number().over(
        Window.partitionBy("word").orderBy("ingest_ts", "event_id")).cast("bigint").alias("running_count"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_wall_clock_top_words_counts_every_event(spark, small_root):
    rows = wp.wall_clock_top_words(spark, small_root).collect()
    assert sum(r["distinct_words"] for r in rows) >= 1
    events = wp.word_pairs(spark, small_root).count()
    words = wp.latest_word_totals(spark, small_root).count()
    # One clock reading per batch query: every counted event falls in one window.
    assert len(rows) == 1 and rows[0]["distinct_words"] == words and events >= words


def test_increment_overflow_fails(spark):
    from tributary.operators.counter import LONG_MAX, increment
    # Made-up tick at the top of the 64-bit range.
    df = spark.createDataFrame([(1, LONG_MAX - 1), (2, None), (3, LONG_MAX)], "tick_id bigint, value bigint")
    assert {r["tick_id"]: r["value_plus_one"] for r in increment(df.where("tick_id < 3")).collect()} == \
        {1: LONG_MAX, 2: None}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            increment(df).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
