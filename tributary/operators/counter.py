"""Operators over counter ticks ``(tick_id, source_id, seq, value, ts)``.

Each source instance emits the cycle 1, 2, ..., 10, 0 along ``seq``; after a
restart from an older checkpoint it emits a run of positions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import floor_to
from tributary.operators.common import prefix_sum_before

PERIOD = 11


def expected_value(seq: Column, period: int = PERIOD) -> Column:
    """The value the cycle prescribes at ``seq``: (seq + 1) mod period."""
    return F.pmod(seq + 1, F.lit(period).cast("bigint"))


LONG_MAX = 2**63 - 1


def plus_one(v: Column) -> Column:
    """``v + 1``; null stays null. A value that cannot grow inside a signed
    64-bit integer fails the query instead of wrapping, whatever the
    session's ANSI setting."""
    return (F.when(v == F.lit(LONG_MAX), F.raise_error(F.lit("value + 1 overflows a 64-bit integer")))
             .otherwise(v + F.lit(1).cast("bigint")).cast("bigint"))


def increment(df: DataFrame, col: str = "value", out: str = "value_plus_one") -> DataFrame:
    """Add one to ``col`` (see :func:`plus_one`)."""
    return df.withColumn(out, plus_one(F.col(col)))


def replayed_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks repeating a (source_id, seq) position already emitted by an
    earlier tick (lower ts, then lower tick_id), with that first tick.

    The first tick of each position is a partially aggregated ``min`` over
    (ts, tick_id), joined back to the ticks; a position emitted a huge
    number of times is therefore never sorted in one task, and adaptive
    execution splits its side of the join.
    """
    return _replays(ticks).select("tick_id", "source_id", "seq", "first_tick_id")


def _replays(ticks: DataFrame) -> DataFrame:
    firsts = (ticks.groupBy("source_id", "seq")
                   .agg(F.min(F.struct("ts", "tick_id")).alias("_first"))
                   .select("source_id", "seq", F.col("_first.tick_id").alias("first_tick_id")))
    return (ticks.select("tick_id", "source_id", "seq", "ts")
                 .join(firsts, ["source_id", "seq"])
                 .where(F.col("tick_id") != F.col("first_tick_id")))


def off_cycle(ticks: DataFrame) -> DataFrame:
    """Ticks with a non-null value that differs from the cycle."""
    exp = expected_value(F.col("seq"))
    return (ticks.where(F.col("value").isNotNull() & (F.col("value") != exp))
                 .select("tick_id", "source_id", "seq", "value", exp.alias("expected")))


def window_sums(ticks: DataFrame, seconds: int = 10) -> DataFrame:
    """Per source and ``seconds`` window of ts: ticks and the sum of
    value + 1 over non-null values."""
    return (ticks.groupBy(floor_to(F.col("ts"), seconds).alias("window_start"), "source_id")
                 .agg(F.count(F.lit(1)).alias("ticks"),
                      F.sum(plus_one(F.col("value"))).alias("sum_plus_one")))


def sequence_check(ticks: DataFrame) -> DataFrame:
    """Per source: ticks, seq range, distinct positions, replays, gaps, nulls
    and off-cycle values. Aggregated first per (source, seq), then per
    source, so a large source is spread over tasks."""
    exp = expected_value(F.col("seq"))
    per_seq = (ticks.groupBy("source_id", "seq")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.count(F.when(F.col("value").isNull(), 1)).alias("_nulls"),
                         F.count(F.when(F.col("value").isNotNull() & (F.col("value") != exp), 1))
                          .alias("_off")))
    per_source = (per_seq.groupBy("source_id")
                         .agg(F.sum("_n").cast("bigint").alias("ticks"),
                              F.min("seq").alias("first_seq"),
                              F.max("seq").alias("last_seq"),
                              F.count(F.lit(1)).alias("distinct_seqs"),
                              F.sum("_nulls").cast("bigint").alias("null_values"),
                              F.sum("_off").cast("bigint").alias("off_cycle")))
    return per_source.select(
        "source_id", "ticks", "first_seq", "last_seq", "distinct_seqs",
        (F.col("ticks") - F.col("distinct_seqs")).alias("replayed"),
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("distinct_seqs")).alias("missing"),
        "null_values", "off_cycle")


def increment_lines(ticks: DataFrame) -> DataFrame:
    """The counter job's output: ticks with a value, incremented, and the
    incremented value as a decimal line."""
    return (increment(ticks.where(F.col("value").isNotNull()))
            .select("tick_id", "source_id", "seq", "value_plus_one",
                    F.col("value_plus_one").cast("string").alias("line")))


def restart_runs(ticks: DataFrame) -> DataFrame:
    """Restarts of each counter instance as runs of replayed positions.

    A position (source_id, seq) is replayed when it was emitted more than
    once; a run is a maximal range of consecutive replayed positions of one
    source. Per run: first_seq, last_seq, positions, replayed_ticks (extra
    emissions) and restarted_at (the earliest time a position of the run was
    emitted again). Runs are found by the gaps-and-islands rule: within a
    source, ``seq`` minus the number of replayed positions below it is
    constant along a run. That count is a two-level prefix sum, so a source
    with a very long history is not one task.
    """
    per_position = (_replays(ticks).groupBy("source_id", "seq")
                           .agg((F.count(F.lit(1)) + 1).alias("emissions"),
                                F.min("ts").alias("replayed_at"))
                           .withColumn("_one", F.lit(1)))
    ranked = prefix_sum_before(per_position, "source_id", "seq", "_one", "_below")
    return (ranked.groupBy("source_id", (F.col("seq") - F.col("_below")).alias("_island"))
                  .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                       F.count(F.lit(1)).alias("positions"),
                       F.sum(F.col("emissions") - 1).cast("bigint").alias("replayed_ticks"),
                       F.min("replayed_at").alias("restarted_at"))
                  .drop("_island"))

