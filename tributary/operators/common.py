"""Generic operators: bounded top-k per group, skew-safe running counts,
count-to-rows expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import default_parallelism


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, pos_col: str = "pos") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols``.

    ``row_number() <= k`` lets Spark plan a ``WindowGroupLimit`` that keeps at
    most k rows per group on the map side before the shuffle, so a group with
    a huge number of rows never travels whole to one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(pos_col, F.row_number().over(w))
              .where(F.col(pos_col) <= k))


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The k first rows of ``df`` by ``order_cols`` with their 1-based position.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every partition
    keeps its own k best rows and only those are merged, so no full sort takes
    place. The position is added on the k surviving rows.
    """
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(pos_col, F.row_number().over(Window.orderBy(*order_cols)))


def prefix_sum_before(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
                      block: int = 4096) -> DataFrame:
    """Per ``key``, the sum of ``value_col`` over rows with a lower
    ``order_col`` (an integer, one row per key and value); 0 for the first.

    Computed in two levels: sums inside blocks of ``block`` consecutive
    ``order_col`` values, plus the sum of the key's earlier blocks, so even a
    key with a very long history is spread over many tasks.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    # The join below drops rows without a block. Dropped here, both of its sides read one shuffle of ``df``.
    keyed = df.withColumn("_blk", blk).where(F.col("_blk").isNotNull())
    per_block = keyed.groupBy(key, "_blk").agg(F.sum(value_col).alias("_blk_sum"))
    earlier_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = per_block.select(key, "_blk", F.sum("_blk_sum").over(earlier_blocks).alias("_before_blk"))
    inside = Window.partitionBy(key, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_before_in_blk", F.sum(value_col).over(inside))
    return (local.join(block_offsets, [key, "_blk"])
                 .withColumn(out_col, (F.coalesce("_before_in_blk", F.lit(0))
                                       + F.coalesce("_before_blk", F.lit(0))).cast("bigint"))
                 .drop("_blk", "_before_in_blk", "_before_blk"))


def running_count(df: DataFrame, key: str, bucket: Column, order_cols: Sequence[Column],
                  out_col: str = "running_count", block: int = 4096) -> DataFrame:
    """Per ``key``, the 1-based position of each row in ``order_cols`` order.

    A plain window partitioned by ``key`` would put a hot key on one task.
    Instead rows are split by ``(key, bucket)``, where ``bucket`` must be an
    integer non-decreasing in the order (a time bucket of the ordering
    timestamp):

    1. count rows per ``(key, bucket)`` - a partially aggregated shuffle;
    2. turn those counts into offsets, the key's rows in earlier buckets
       (:func:`prefix_sum_before`, itself split into blocks of ``block``
       consecutive bucket values);
    3. number rows within ``(key, bucket)`` and add the bucket's offset.

    The largest task holds one key's rows of one bucket, not all of them.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    per_bucket = with_bucket.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = prefix_sum_before(per_bucket, key, "_bucket", "_n", "_offset", block).drop("_n")
    local = with_bucket.withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order_cols)))
    return (local.join(offsets, [key, "_bucket"])
                 .withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("bigint"))
                 .drop("_bucket", "_local", "_offset"))


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat every row ``count_col`` times (rows with 0 vanish).

    Large counts are first cut into chunks of at most ``chunk`` and the chunks
    are spread over tasks by a round-robin repartition, so one row with a
    huge count does not make one task emit all its copies.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
                .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("bigint"))))
                .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)))
    spread = chunks.repartition(default_parallelism(chunks.sparkSession))
    return (spread.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_size").cast("int"))))
                  .drop("_chunk", "_size", "_rep"))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      block: int = 4096) -> DataFrame:
    """For each row, the maximum of ``value_col`` over all rows with a lower
    ``order_col`` (an integer key, one row per key); null for the first.

    Computed in two levels so no single task sees the whole table: a prefix
    maximum inside blocks of ``block`` consecutive keys, combined with the
    maximum of all earlier blocks, taken over the small per-block table.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    keyed = df.withColumn("_blk", blk)
    per_block = keyed.groupBy("_blk").agg(F.max(value_col).alias("_blk_max"))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = per_block.select("_blk", F.max("_blk_max").over(earlier_blocks).alias("_before_blk"))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_before_in_blk", F.max(value_col).over(inside))
    return (local.join(block_offsets, "_blk")
                 .withColumn(out_col, F.greatest("_before_in_blk", "_before_blk"))
                 .drop("_blk", "_before_in_blk", "_before_blk"))

