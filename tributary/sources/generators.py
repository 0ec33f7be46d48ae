"""Seeded, partition-independent generators.

Both stand in for endless single-machine sources. Each row is a pure
function of its id, so the output does not depend on partitioning,
parallelism or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _letter(seed: int, seq: Column, position: int) -> Column:
    """Letter ``position`` of word ``seq``: code 97 + (h mod 26), where h is
    the first 8 hex digits of md5('<seed>:<seq>:<position>') as an unsigned
    integer."""
    key = F.concat_ws(":", F.lit(str(seed)), seq.cast("string"), F.lit(str(position)))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.char(F.lit(97) + F.pmod(h, F.lit(26)))


def random_words(spark: SparkSession, n: int, seed: int = 42, letters: int = 3,
                 num_partitions: int | None = None) -> DataFrame:
    """``n`` rows ``(seq, word)`` of random lower-case words of ``letters``
    letters, seeded by ``seed``."""
    ids = spark.range(0, n, numPartitions=num_partitions)
    seq = F.col("id")
    word = F.concat(*[_letter(seed, seq, p) for p in range(letters)])
    return ids.select(seq.alias("seq"), word.alias("word"))


def cyclic_counter(spark: SparkSession, n: int, instances: int = 4, period: int = 11,
                   num_partitions: int | None = None) -> DataFrame:
    """``n`` rows of ``instances`` interleaved counters: id, shard = id mod p,
    seq = id div p and value = (seq + 1) mod period, so each shard emits
    1, 2, ..., period - 1, 0, 1, ..."""
    ids = spark.range(0, n, numPartitions=num_partitions)
    p = F.lit(instances).cast("bigint")
    seq = F.floor(F.col("id") / p).cast("bigint")
    return ids.select(
        F.col("id"),
        F.pmod(F.col("id"), p).cast("int").alias("shard"),
        seq.alias("seq"),
        F.pmod(seq + 1, F.lit(period).cast("bigint")).alias("value"))
