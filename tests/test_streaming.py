"""Streams replayed from landed arrival batches equal the batch queries,
also across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import _norm
from tributary.plans import counter as cplan
from tributary.plans import words as wplan
from tributary.streaming import counter as cstream
from tributary.streaming import words as wstream
from tributary.streaming.common import read_outputs
from tributary.streaming.upserts import current_table

BATCHES = 24


def _land(table, landing, groups, start):
    """Write each group of rows as its own parquet file, modification times
    increasing, so the file source replays them in order."""
    os.makedirs(landing, exist_ok=True)
    for i, part in enumerate(groups):
        path = os.path.join(landing, f"part-{start + i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + start + i, 1_000_000 + start + i))


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def word_slice(tmp_path_factory, small_root):
    """The first arrival batches of the small word stream, as a table folder
    and as per-batch arrow tables."""
    table = pq.read_table(f"{small_root}/word_events.parquet")
    ids = sorted(set(table.column("batch_id").to_pylist()))[:BATCHES]
    import pyarrow.compute as pc
    groups = [table.filter(pc.equal(table.column("batch_id"), b)) for b in ids]
    root = str(tmp_path_factory.mktemp("word-slice"))
    import pyarrow as pa
    pq.write_table(pa.concat_tables(groups), f"{root}/word_events.parquet")
    return root, groups


def _replay(groups, job, tmp, restart_at):
    landing, out, ckpt = f"{tmp}/landing", f"{tmp}/out", f"{tmp}/ckpt"
    _land(None, landing, groups[:restart_at], 0)
    job(landing, out, ckpt).awaitTermination()
    _land(None, landing, groups[restart_at:], restart_at)
    job(landing, out, ckpt).awaitTermination()
    return out, ckpt


def test_counter_stream_restart(spark, small_root, tmp_path):
    table = pq.read_table(f"{small_root}/counter_ticks.parquet").sort_by([("ts", "ascending"),
                                                                         ("tick_id", "ascending")])
    groups = [table.slice(i, 100) for i in range(0, table.num_rows, 100)]
    out, _ = _replay(groups, lambda l, o, c: cstream.increment_stream(spark, l, o, c), tmp_path, 3)
    cols = ["tick_id", "source_id", "seq", "value_plus_one", "line"]
    assert _rows(read_outputs(spark, f"{out}/rows"), cols) == \
        _rows(cplan.increment_counter_stream(spark, small_root), cols)
    lines = read_outputs(spark, f"{out}/lines", "text")
    assert lines.count() == table.num_rows - table.column("value").null_count
    assert read_outputs(spark, f"{out}/quarantine").count() == table.column("value").null_count


def test_running_word_count_stream(spark, word_slice, tmp_path):
    root, groups = word_slice
    out, _ = _replay(groups, lambda l, o, c: wstream.running_word_count_stream(spark, l, o, c),
                     tmp_path, BATCHES // 2)
    cols = ["event_id", "word", "running_count", "line"]
    assert _rows(read_outputs(spark, f"{out}/rows"), cols) == \
        _rows(wplan.running_word_count_report(spark, root), cols)


def test_top_words_per_second_stream(spark, word_slice, tmp_path):
    root, groups = word_slice
    out, ckpt = _replay(groups, lambda l, o, c: wstream.top_words_per_second_stream(spark, l, o, c),
                        tmp_path, BATCHES // 2)
    wstream.flush_open_windows(spark, out, ckpt, 10_000)
    cols = ["window_start", "window_end", "distinct_words", "report"]
    assert _rows(read_outputs(spark, f"{out}/reports"), cols) == \
        _rows(wplan.top_words_per_second(spark, root), cols)


def test_event_time_stream(spark, word_slice, tmp_path):
    root, groups = word_slice
    out, ckpt = _replay(groups, lambda l, o, c: wstream.event_time_window_stream(spark, l, o, c),
                        tmp_path, BATCHES // 2)
    wstream.flush_open_windows(spark, out, ckpt, 10_000)
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple", "true") == "true"
    cols = ["window_start", "window_end", "word", "count"]
    assert _rows(read_outputs(spark, f"{out}/counts"), cols) == \
        _rows(wplan.event_time_window_counts(spark, root), cols)
    rcols = ["window_start", "window_end", "distinct_words", "report"]
    assert _rows(read_outputs(spark, f"{out}/reports"), rcols) == \
        _rows(wplan.top_words_per_second_event_time(spark, root), rcols)


def test_ingest_and_totals_streams(spark, word_slice, tmp_path):
    root, groups = word_slice
    out, _ = _replay(groups, lambda l, o, c: wstream.ingest_stream(spark, l, o, c),
                     tmp_path / "ingest", BATCHES // 2)
    cols = ["event_id", "source_id", "ts", "word", "ingest_ts", "batch_id", "deliveries"]
    assert _rows(current_table(spark, f"{out}/events", ["event_id"]), cols) == \
        _rows(wplan.ingest_word_events(spark, root), cols)
    out2, _ = _replay(groups, lambda l, o, c: wstream.word_totals_stream(spark, l, o, c),
                      tmp_path / "totals", BATCHES // 2)
    tcols = ["word", "total", "last_event_id"]
    assert _rows(current_table(spark, f"{out2}/totals", ["word"]), tcols) == \
        _rows(wplan.latest_word_totals(spark, root), tcols)
    out3, _ = _replay(groups, lambda l, o, c: wstream.null_word_quarantine_stream(spark, l, o, c),
                      tmp_path / "nulls", BATCHES // 2)
    expected = wplan.quarantine_word_events(spark, root).where(F.col("reason") == "null_word")
    qcols = ["event_id", "batch_id", "ingest_ts", "reason"]
    assert _rows(read_outputs(spark, f"{out3}/quarantine"), qcols) == _rows(expected, qcols)


def test_generator_streams_match_batch(spark, tmp_path):
    from tributary.sources.generators import cyclic_counter, random_words
    from tributary.streaming.sources import cyclic_counter_stream, random_words_stream
    words = random_words_stream(spark, 200, partitions=3)
    counter = cyclic_counter_stream(spark, 200, partitions=3)
    q1 = words.writeStream.format("memory").queryName("gen_words").start()
    q2 = counter.writeStream.format("memory").queryName("gen_counter").start()
    try:
        import time
        deadline = time.time() + 60
        while time.time() < deadline and (spark.table("gen_words").count() < 50
                                          or spark.table("gen_counter").count() < 50):
            time.sleep(0.5)
    finally:
        q1.stop()
        q2.stop()
    got_w = spark.table("gen_words").select("seq", "word")
    n = got_w.count()
    assert n >= 50
    want_w = random_words(spark, 10_000).join(got_w.select("seq"), "seq")
    assert _rows(got_w, ["seq", "word"]) == _rows(want_w, ["seq", "word"])
    got_c = spark.table("gen_counter").select("id", "shard", "seq", "value")
    want_c = cyclic_counter(spark, 10_000).join(got_c.select("id"), "id")
    assert _rows(got_c, ["id", "shard", "seq", "value"]) == _rows(want_c, ["id", "shard", "seq", "value"])


def test_drain_to_table(spark, word_slice, tmp_path):
    from tributary.streaming.common import landing_stream
    from tributary.streaming.sources import drain_to_table
    root, groups = word_slice
    _land(None, f"{tmp_path}/landing", groups, 0)
    stream = landing_stream(spark, f"{tmp_path}/landing", "word_events", None).select("event_id", "word")
    drain_to_table(stream, f"{tmp_path}/table", f"{tmp_path}/ckpt", "id", "token").awaitTermination()
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.columns == ["id", "token"]
    assert table.count() == sum(g.num_rows for g in groups)


def test_wall_clock_stream_counts_every_event(spark, word_slice, tmp_path):
    root, groups = word_slice
    _land(None, f"{tmp_path}/landing", groups, 0)
    q = wstream.wall_clock_top_words_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out",
                                           f"{tmp_path}/ckpt")
    q.awaitTermination()
    wstream.flush_open_windows(spark, f"{tmp_path}/out", f"{tmp_path}/ckpt", 10_000)
    counts = read_outputs(spark, f"{tmp_path}/out/counts")
    total = counts.agg(F.sum("count")).first()[0]
    assert total == wplan.word_pairs(spark, root).count()


def test_late_events_side_table(spark, word_slice, tmp_path):
    root, groups = word_slice
    out, _ = _replay(groups, lambda l, o, c: wstream.late_events_stream(spark, l, o, c),
                     tmp_path, BATCHES // 2)
    cols = ["event_id", "word", "ts", "batch_id", "watermark"]
    assert read_outputs(spark, f"{out}/late").count() > 0
    assert _rows(read_outputs(spark, f"{out}/late"), cols) == \
        _rows(wplan.late_dropped_events(spark, root), cols)


def test_event_time_streams_with_incomplete_deliveries(spark, tmp_path):
    """Deliveries made up for the test: first ones without a word or a time,
    repeats with another time, and a late event that arrives again."""
    from datetime import datetime, timedelta, timezone

    import pyarrow as pa
    at = lambda s: None if s is None else datetime(2026, 3, 2, 9, tzinfo=timezone.utc) + timedelta(seconds=s)
    batches = [[(1, 0.1, "a"), (2, None, "b"), (3, 0.2, None), (4, 0.3, "a")],
               [(2, 0.4, "b"), (3, 0.5, "c"), (1, 9.0, None), (5, 0.6, "a")],
               [(6, 1.0, "late"), (7, 1.5, None), (8, 8.2, "d"), (4, 8.3, "a")],
               [(6, 1.0, "late"), (7, 1.5, "late"), (9, 20.0, "e"), (8, 8.2, None)]]
    schema = pa.schema([("event_id", pa.int64()), ("source_id", pa.int32()), ("ts", pa.timestamp("us", "UTC")), ("word", pa.string()),
                        ("ingest_ts", pa.timestamp("us", "UTC")), ("batch_id", pa.int64())])
    groups = [pa.Table.from_pylist([{"event_id": e, "source_id": 1, "ts": at(ts), "word": w, "ingest_ts": at(30 + b), "batch_id": b}
                                    for e, ts, w in rows], schema) for b, rows in enumerate(batches)]
    pq.write_table(pa.concat_tables(groups), f"{tmp_path}/word_events.parquet")
    out, ckpt = _replay(groups, lambda l, o, c: wstream.event_time_window_stream(spark, l, o, c), tmp_path / "counts", 2)
    wstream.flush_open_windows(spark, out, ckpt, 10_000)
    cols = ["window_start", "window_end", "word", "count"]
    assert _rows(read_outputs(spark, f"{out}/counts"), cols) == _rows(wplan.event_time_window_counts(spark, str(tmp_path)), cols)
    out, _ = _replay(groups, lambda l, o, c: wstream.late_events_stream(spark, l, o, c), tmp_path / "late", 2)
    cols = ["event_id", "word", "ts", "batch_id", "watermark"]
    late = _rows(read_outputs(spark, f"{out}/late"), cols)
    assert late == _rows(wplan.late_dropped_events(spark, str(tmp_path)), cols) and {r[0] for r in late} == {6, 7}
