"""Queries over the parallel counter stream (``counter_ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import counter as c
from tributary.sources.generators import cyclic_counter
from tributary.sources.tables import read_table


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "counter_ticks")


def generate_cyclic_counter(spark: SparkSession, root: str) -> DataFrame:
    """Four interleaved cyclic counters, as many rows as counter_ticks."""
    return cyclic_counter(spark, _ticks(spark, root).count(), instances=4)


def increment_counter_values(spark: SparkSession, root: str) -> DataFrame:
    """Every tick with value + 1 (null stays null)."""
    return c.increment(_ticks(spark, root)).select("tick_id", "source_id", "seq", "value_plus_one")


def increment_counter_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final output of the streaming add-one job: ticks with a value and
    their decimal line."""
    return c.increment_lines(_ticks(spark, root))


def counter_replayed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks repeating a position after a restart, with the first tick."""
    return c.replayed_ticks(_ticks(spark, root))


def counter_off_cycle_values(spark: SparkSession, root: str) -> DataFrame:
    """Ticks whose value breaks the 1..10, 0 cycle."""
    return c.off_cycle(_ticks(spark, root))


def counter_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per source and ten-second window: ticks and sum of value + 1."""
    return c.window_sums(_ticks(spark, root), 10)


def counter_restart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Restarts of each counter instance: runs of consecutive replayed
    positions with their size and first replay time."""
    return c.restart_runs(_ticks(spark, root))


def counter_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Per source sequence validation."""
    return c.sequence_check(_ticks(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over views named like the
# tables.

GENERATE_CYCLIC_COUNTER_SQL = """
SELECT id, CAST(id % 4 AS INTEGER) AS shard, id // 4 AS seq, (id // 4 + 1) % 11 AS value
FROM range(0, (SELECT count(*) FROM counter_ticks)) t(id)
"""

INCREMENT_COUNTER_VALUES_SQL = """
SELECT tick_id, source_id, seq, value + 1 AS value_plus_one FROM counter_ticks
"""

INCREMENT_COUNTER_STREAM_SQL = """
SELECT tick_id, source_id, seq, value + 1 AS value_plus_one, CAST(value + 1 AS VARCHAR) AS line
FROM counter_ticks WHERE value IS NOT NULL
"""

COUNTER_REPLAYED_TICKS_SQL = """
SELECT tick_id, source_id, seq, first_tick_id FROM (
    SELECT tick_id, source_id, seq,
           first_value(tick_id) OVER (PARTITION BY source_id, seq ORDER BY ts, tick_id) AS first_tick_id
    FROM counter_ticks) WHERE tick_id <> first_tick_id
"""

COUNTER_OFF_CYCLE_VALUES_SQL = """
SELECT tick_id, source_id, seq, value, (seq + 1) % 11 AS expected
FROM counter_ticks WHERE value IS NOT NULL AND value <> (seq + 1) % 11
"""

COUNTER_WINDOW_SUMS_SQL = """
SELECT to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start, source_id,
       count(*) AS ticks, CAST(sum(value + 1) AS BIGINT) AS sum_plus_one
FROM counter_ticks GROUP BY 1, 2
"""

COUNTER_SEQUENCE_CHECK_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, seq ORDER BY ts, tick_id) AS nth FROM counter_ticks)
SELECT source_id, count(*) AS ticks, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT seq) AS distinct_seqs,
       count(*) FILTER (WHERE nth > 1) AS replayed,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> (seq + 1) % 11) AS off_cycle
FROM ordered GROUP BY source_id
"""

COUNTER_RESTART_RUNS_SQL = """
WITH pos AS (
    SELECT source_id, seq, count(*) AS emissions, list_sort(list(ts))[2] AS replayed_at
    FROM counter_ticks GROUP BY source_id, seq HAVING count(*) > 1),
islands AS (SELECT *, seq - row_number() OVER (PARTITION BY source_id ORDER BY seq) AS island FROM pos)
SELECT source_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS positions,
       CAST(sum(emissions - 1) AS BIGINT) AS replayed_ticks, min(replayed_at) AS restarted_at
FROM islands GROUP BY source_id, island
"""

