"""Generators, count expansion and shared-folder helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.operators.common import expand_counts
from tributary.session import ensure_checkpoint_dir, scratch_path
from tributary.sources.generators import cyclic_counter, random_words


def test_generators_do_not_depend_on_partitioning(spark):
    one = random_words(spark, 5000, seed=7, num_partitions=1).collect()
    many = random_words(spark, 5000, seed=7, num_partitions=13).orderBy("seq").collect()
    assert one == many
    assert all(len(r["word"]) == 3 and r["word"].isalpha() and r["word"].islower() for r in one)
    c1 = cyclic_counter(spark, 1000, instances=4, num_partitions=1).collect()
    c2 = cyclic_counter(spark, 1000, instances=4, num_partitions=7).orderBy("id").collect()
    assert c1 == c2
    assert [r["value"] for r in c1 if r["shard"] == 0][:12] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0, 1]


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25)], "k string, n bigint")
    out = expand_counts(df, "n", chunk=4)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"b": 1, "c": 7, "d": 25}
    assert out.columns == ["k", "n"]


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
    spark.range(3).write.parquet(a)
    assert spark.read.parquet(a).agg(F.sum("id")).first()[0] == 3
