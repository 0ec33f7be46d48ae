"""Unbounded generator streams and stream-to-table draining.

The generators build on Spark's ``rate`` source, whose ``value`` column
numbers the rows 0, 1, 2, ... across all partitions; every output row is a
pure function of that number, as in :mod:`tributary.sources.generators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.sources.generators import _letter


def _rate(spark: SparkSession, rows_per_second: int, partitions: int | None) -> DataFrame:
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load()


def random_words_stream(spark: SparkSession, rows_per_second: int, seed: int = 42,
                        letters: int = 3, partitions: int | None = None) -> DataFrame:
    """Endless ``(seq, word, ts)`` rows of seeded random words; ``ts`` is the
    rate source's generation time."""
    rate = _rate(spark, rows_per_second, partitions)
    seq = F.col("value")
    return rate.select(seq.alias("seq"), F.concat(*[_letter(seed, seq, p) for p in range(letters)])
                       .alias("word"), F.col("timestamp").alias("ts"))


def cyclic_counter_stream(spark: SparkSession, rows_per_second: int, instances: int = 4,
                          period: int = 11, partitions: int | None = None) -> DataFrame:
    """Endless ``(id, shard, seq, value, ts)`` rows of interleaved cyclic
    counters."""
    rate = _rate(spark, rows_per_second, partitions)
    p = F.lit(instances).cast("bigint")
    seq = F.floor(F.col("value") / p).cast("bigint")
    return rate.select(F.col("value").alias("id"), F.pmod(F.col("value"), p).cast("int").alias("shard"),
                       seq.alias("seq"), F.pmod(seq + 1, F.lit(period).cast("bigint")).alias("value"),
                       F.col("timestamp").alias("ts"))


def drain_to_table(stream: DataFrame, path: str, checkpoint: str, *names: str) -> StreamingQuery:
    """Append a stream to a parquet table (exactly once through the file
    sink's log), optionally renaming its columns, and stop when the available
    input is processed. Read the table back with ``spark.read.parquet`` to
    train batch models on it."""
    if names:
        stream = stream.toDF(*names)
    return (stream.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
