"""Keyed tables maintained by a stream without a table format.

Every micro-batch writes the rows whose value changed to its own epoch
folder (an idempotent overwrite). The current table is the row of the
highest epoch per key, resolved by one partially aggregated ``groupBy``;
``compact`` rewrites that resolution as a plain table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import save_table
from tributary.streaming.common import batch_folder, write_parquet


def write_changes(changes: DataFrame, base: str, epoch: int) -> None:
    write_parquet(changes, base, epoch)


def current_table(spark: SparkSession, base: str, keys: Sequence[str]) -> DataFrame:
    """One row per key: the version written by the latest epoch."""
    log = spark.read.parquet(base)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = (log.groupBy(*keys)
                 .agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def correct_counts(published: DataFrame, late: DataFrame, base: str, keys: Sequence[str]) -> DataFrame:
    """Publish counts as the keyed table ``base``, then merge late ones into it.

    Both inputs have ``keys`` and ``count``, one row per key. Returns the
    merged rows with their ``published`` count (0 for a new key), ``late`` and
    ``corrected``; other rows of the table stay as they are.
    """
    spark = published.sparkSession
    write_changes(published.select(*keys, "count"), base, 0)
    before = spark.read.schema(published.select(*keys, "count").schema).parquet(batch_folder(base, 0))
    changed = (late.select(*keys, F.col("count").alias("late"))
                   .join(before.withColumnRenamed("count", "published"), list(keys), "left")
                   .withColumn("published", F.coalesce("published", F.lit(0).cast("bigint"))))
    changed = save_table(changed.select(*keys, "published", "late", (F.col("published") + F.col("late")).alias("corrected")),
                         "corrected-counts")
    write_changes(changed.select(*keys, F.col("corrected").alias("count")), base, 1)
    return changed


def compact(spark: SparkSession, base: str, keys: Sequence[str], target: str) -> None:
    """Write the current table to ``target`` as a plain parquet table."""
    current_table(spark, base, keys).write.mode("errorifexists").parquet(target)
