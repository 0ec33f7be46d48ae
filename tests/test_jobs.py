"""The stand-alone entry points, run end to end on the small tables."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from tributary.jobs import cluster_points, counter_increment, similar_words, top_users_by_rank


def test_cluster_points_job(spark, small_root, scratch):
    out = f"{scratch}/clusters"
    assert cluster_points.main(["--input", small_root, "--output", out]) == 0
    points = spark.read.parquet(f"{out}/points")
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    total = spark.read.parquet(f"{small_root}/feature_points.parquet").count()
    assert points.count() + quarantined == total
    assert spark.read.parquet(f"{out}/centroids").count() == 2
    assert os.path.isdir(f"{out}/model")
    lines = [r["value"] for r in spark.read.text(f"{out}/lines").collect()]
    assert len(lines) == points.count()
    assert all(re.fullmatch(r"Vector: \[-?\d+\.\d+(, -?\d+\.\d+){3}\]\tCluster ID: [01]", x) for x in lines)
    from pyspark.ml.clustering import KMeansModel
    assert len(KMeansModel.load(f"{out}/model").clusterCenters()) == 2


def test_top_users_job(spark, small_root, scratch):
    out = f"{scratch}/graph"
    assert top_users_by_rank.main(["--input", small_root, "--output", out]) == 0
    lines = [r["value"] for r in spark.read.text(f"{out}/lines").collect()]
    assert len(lines) == 5
    assert all(re.fullmatch(r"\(-?\d+,\(\d+\.\d{6},List\(.*, .*\)\)\)", x) for x in lines)
    assert spark.read.parquet(f"{out}/edge_quarantine").count() >= 0
    ranks = spark.read.parquet(f"{out}/ranks")
    total = ranks.agg({"rank": "sum"}).first()[0]
    assert abs(total - ranks.count()) < 1e-6 * ranks.count()


def test_similar_words_job(spark, small_root, scratch):
    out = f"{scratch}/w2v"
    assert similar_words.main(["--input", small_root, "--output", out]) == 0
    syn = spark.read.parquet(f"{out}/synonyms")
    lines = [r["value"] for r in spark.read.text(f"{out}/lines").collect()]
    assert len(lines) == syn.count() > 0
    assert all(re.fullmatch(r"\S+ -?\d.*", x) for x in lines if not x.startswith(" "))
    unknown = {r["word"] for r in spark.read.parquet(f"{out}/unknown_lookups").collect()}
    assert "zzqqxx" in unknown or not any(w == "zzqqxx" for w in
                                          pq.read_table(f"{small_root}/lookup_words.parquet")
                                          .column("word").to_pylist())


def test_counter_job(spark, small_root, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    pq.write_table(pq.read_table(f"{small_root}/counter_ticks.parquet"), f"{landing}/part-0.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    assert counter_increment.main(["--input", landing, "--output", out, "--checkpoint", ckpt]) == 0
    assert counter_increment.main(["--input", landing, "--output", out, "--checkpoint", ckpt]) == 0
    lines = spark.read.text(f"{out}/lines").count()
    ticks = pq.read_table(f"{small_root}/counter_ticks.parquet")
    assert lines == ticks.num_rows - ticks.column("value").null_count


def test_merge_profiles_job(spark, scratch):
    from tests.helpers import lines_table
    from tributary.jobs import merge_profiles
    # Made-up profile files: a first load, then updates with a replaced and a new user.
    lines_table(f"{scratch}/day1", "profile_lines", ["1,a,Ann", "2,b,Bo", "bad"])
    assert merge_profiles.main(["--input", f"{scratch}/day1", "--output", f"{scratch}/p1"]) == 0
    import pyarrow as pa
    from tests.helpers import write_table
    write_table(f"{scratch}/day2", "profile_lines", {
        "line_id": pa.array([10, 11], pa.int64()), "line": pa.array(["2,bee", "3,c,Cy"], pa.string())})
    assert merge_profiles.main(["--input", f"{scratch}/day2", "--current", f"{scratch}/p1",
                                "--output", f"{scratch}/p2"]) == 0
    got = {r["id"]: (r["attrs"], r["line_id"]) for r in spark.read.parquet(f"{scratch}/p2").collect()}
    assert got == {1: (["a", "Ann"], 0), 2: (["bee"], 10), 3: (["c", "Cy"], 11)}
    assert spark.read.parquet(f"{scratch}/p1_quarantine").count() == 1


def test_label_with_saved_model(spark, small_root, scratch):
    from tributary.operators.points import label_with_saved_model
    out = f"{scratch}/clusters"
    assert cluster_points.main(["--input", small_root, "--output", out]) == 0
    points = spark.read.parquet(f"{out}/points")
    relabelled = label_with_saved_model(f"{out}/model", points.drop("prediction"))
    joined = points.join(relabelled.withColumnRenamed("prediction", "again"), ["point_id", "features"])
    assert joined.where("prediction <> again").count() == 0


def test_top_words_stream_job_end_of_input(spark, small_root, scratch):
    """Ending the input twice, or too early, gives no window twice."""
    import pyarrow as pa
    import pyarrow.compute as pc
    from tests.helpers import write_table
    from tributary.jobs import top_words_per_second
    from tributary.plans import words
    from tributary.streaming.common import read_outputs
    table = pq.read_table(f"{small_root}/word_events.parquet")
    batches = sorted(set(table.column("batch_id").to_pylist()))[:12]
    parts = [table.filter(pc.equal(table.column("batch_id"), b)) for b in batches]
    landing, out, ckpt = (f"{scratch}/{name}" for name in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    landed = 0
    for upto in (10, 10, 12):
        for i in range(landed, upto):
            path = f"{landing}/part-{i:04d}.parquet"
            pq.write_table(parts[i], path)
            os.utime(path, (2_000_000 + i, 2_000_000 + i))
        landed = upto
        root = f"{scratch}/tables-{upto}"
        write_table(root, "word_events", pa.concat_tables(parts[:upto]).to_pydict(), schema=table.schema)
        assert top_words_per_second.main(["--input", landing, "--output", out, "--checkpoint", ckpt,
                                          "--end-of-input"]) == 0
        spark.catalog.clearCache()
        got = sorted((r["window_start"], r["report"]) for r in read_outputs(spark, f"{out}/reports").collect())
        want = sorted((r["window_start"], r["report"]) for r in words.top_words_per_second(spark, root).collect())
        assert got == want


def test_compact_upsert_log(spark, scratch):
    from tributary.jobs import compact_table
    from tributary.streaming.upserts import write_changes
    # Made-up versions of two keys written by three micro-batches.
    log = f"{scratch}/log"
    write_changes(spark.createDataFrame([("a", 1), ("b", 1)], "word string, total bigint"), log, 0)
    write_changes(spark.createDataFrame([("a", 3)], "word string, total bigint"), log, 1)
    write_changes(spark.createDataFrame([("b", 2)], "word string, total bigint"), log, 2)
    assert compact_table.main(["--input", log, "--output", f"{scratch}/table", "--keys", "word"]) == 0
    got = {r["word"]: r["total"] for r in spark.read.parquet(f"{scratch}/table").collect()}
    assert got == {"a": 3, "b": 2}


def test_ingest_job_then_compaction_equals_batch_table(spark, small_root, scratch):
    import pyarrow as pa
    import pyarrow.compute as pc
    from tests.helpers import write_table
    from tributary.jobs import compact_table, ingest_word_events
    from tributary.plans import words
    table = pq.read_table(f"{small_root}/word_events.parquet")
    batches = sorted(set(table.column("batch_id").to_pylist()))[:10]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parts = [table.filter(pc.equal(table.column("batch_id"), b)) for b in batches]
    for i, part in enumerate(parts):
        path = f"{landing}/part-{i:04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (3_000_000 + i, 3_000_000 + i))
    root = f"{scratch}/tables"
    write_table(root, "word_events", pa.concat_tables(parts).to_pydict(), schema=table.schema)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    assert ingest_word_events.main(["--input", landing, "--output", out, "--checkpoint", ckpt]) == 0
    assert compact_table.main(["--input", f"{out}/events", "--output", f"{scratch}/clean",
                               "--keys", "event_id"]) == 0
    cols = ["event_id", "source_id", "ts", "word", "ingest_ts", "batch_id", "deliveries"]
    got = sorted(tuple(r[c] for c in cols) for r in spark.read.parquet(f"{scratch}/clean").collect())
    want = sorted(tuple(r[c] for c in cols) for r in words.ingest_word_events(spark, root).collect())
    assert got == want


def test_event_time_jobs_match_batch(spark, small_root, scratch):
    import pyarrow as pa
    import pyarrow.compute as pc
    from tests.helpers import write_table
    from tributary.jobs import event_time_top_words, late_events
    from tributary.plans import words
    from tributary.streaming.common import read_outputs
    table = pq.read_table(f"{small_root}/word_events.parquet")
    batches = sorted(set(table.column("batch_id").to_pylist()))[:16]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parts = [table.filter(pc.equal(table.column("batch_id"), b)) for b in batches]
    for i, part in enumerate(parts):
        path = f"{landing}/part-{i:04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (4_000_000 + i, 4_000_000 + i))
    root = f"{scratch}/tables"
    write_table(root, "word_events", pa.concat_tables(parts).to_pydict(), schema=table.schema)
    assert event_time_top_words.main(["--input", landing, "--output", f"{scratch}/tw",
                                      "--checkpoint", f"{scratch}/ck1", "--end-of-input"]) == 0
    assert late_events.main(["--input", landing, "--output", f"{scratch}/late",
                             "--checkpoint", f"{scratch}/ck2"]) == 0
    got = sorted((r["window_start"], r["report"]) for r in read_outputs(spark, f"{scratch}/tw/reports").collect())
    want = sorted((r["window_start"], r["report"])
                  for r in words.top_words_per_second_event_time(spark, root).collect())
    assert got == want
    got_late = sorted(r["event_id"] for r in read_outputs(spark, f"{scratch}/late/late").collect())
    want_late = sorted(r["event_id"] for r in words.late_dropped_events(spark, root).collect())
    assert got_late == want_late


def test_running_word_count_job_restart(spark, small_root, scratch):
    import pyarrow as pa
    import pyarrow.compute as pc
    from tests.helpers import write_table
    from tributary.jobs import running_word_count
    from tributary.plans import words
    table = pq.read_table(f"{small_root}/word_events.parquet")
    batches = sorted(set(table.column("batch_id").to_pylist()))[:20]
    parts = [table.filter(pc.equal(table.column("batch_id"), b)) for b in batches]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    args = ["--input", landing, "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"]
    for start, stop in [(0, 8), (8, 20)]:
        for i in range(start, stop):
            path = f"{landing}/part-{i:04d}.parquet"
            pq.write_table(parts[i], path)
            os.utime(path, (5_000_000 + i, 5_000_000 + i))
        assert running_word_count.main(args) == 0
    root = f"{scratch}/tables"
    write_table(root, "word_events", pa.concat_tables(parts).to_pydict(), schema=table.schema)
    got = sorted(r["value"] for r in spark.read.text(f"{scratch}/out/lines").collect())
    want = sorted(r["line"] for r in words.running_word_count_report(spark, root).collect())
    assert got == want and got


def test_word_totals_and_null_quarantine_jobs(spark, small_root, scratch):
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark.sql import functions as F
    from tests.helpers import write_table
    from tributary.jobs import quarantine_null_words, word_totals
    from tributary.plans import words
    from tributary.streaming.common import read_outputs
    from tributary.streaming.upserts import current_table
    table = pq.read_table(f"{small_root}/word_events.parquet")
    batches = sorted(set(table.column("batch_id").to_pylist()))[:30]
    parts = [table.filter(pc.equal(table.column("batch_id"), b)) for b in batches]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, part in enumerate(parts):
        path = f"{landing}/part-{i:04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (6_000_000 + i, 6_000_000 + i))
    root = f"{scratch}/tables"
    write_table(root, "word_events", pa.concat_tables(parts).to_pydict(), schema=table.schema)
    assert word_totals.main(["--input", landing, "--output", f"{scratch}/wt",
                             "--checkpoint", f"{scratch}/ck1"]) == 0
    assert quarantine_null_words.main(["--input", landing, "--output", f"{scratch}/q",
                                       "--checkpoint", f"{scratch}/ck2"]) == 0
    got = sorted(tuple(r) for r in current_table(spark, f"{scratch}/wt/totals", ["word"])
                 .select("word", "total", "last_event_id").collect())
    want = sorted(tuple(r) for r in words.latest_word_totals(spark, root)
                  .select("word", "total", "last_event_id").collect())
    assert got == want
    nulls = read_outputs(spark, f"{scratch}/q/quarantine").count()
    assert nulls == words.quarantine_word_events(spark, root).where(F.col("reason") == "null_word").count()
