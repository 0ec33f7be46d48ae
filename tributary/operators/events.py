"""Operators over the delivered word stream.

A *delivery* is one row of the word stream as it arrived. The stream repeats
some events (the same ``event_id`` delivered again, as an exact copy in the
same arrival batch or later), so every analysis starts from the *counted
events*: one row per ``event_id`` with a non-null word, taken from its first
delivery (lowest ``batch_id``, then lowest ``ingest_ts``).

All grouping here is by aggregation with map-side partial aggregation, so an
event delivered very many times, or a word carrying a large share of all
events, never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.time import add_seconds, floor_to, seconds_between
from tributary.operators.common import (expand_counts, prefix_max_before, running_count, top_k,
                                        top_k_per_group)

FIRST_DELIVERY_FIELDS = ["batch_id", "ingest_ts", "source_id", "ts", "word"]

REPORT_PREFIX = "Top 3 words: "


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per event with a non-null word: its first delivery plus the
    number of rows (all deliveries, exact copies included) of the event.

    Columns: event_id, source_id, ts, word, ingest_ts, batch_id, deliveries.
    ``min`` over a struct ordered (batch_id, ingest_ts, ...) picks the first
    delivery in one partially aggregated pass.
    """
    first = F.min(F.when(F.col("word").isNotNull(), F.struct(*FIRST_DELIVERY_FIELDS)))
    agg = (deliveries.groupBy("event_id")
                     .agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
                     .where(F.col("_first").isNotNull()))
    return agg.select("event_id", "_first.source_id", "_first.ts", "_first.word",
                      "_first.ingest_ts", "_first.batch_id", "deliveries")


def counted_events(deliveries: DataFrame,
                   fields: tuple[str, ...] = ("source_id", "ts", "word", "ingest_ts", "batch_id")
                   ) -> DataFrame:
    """The counted events: ``event_id`` plus ``fields`` of each event's first
    delivery with a non-null word.

    Only the requested fields ride along with the ordering keys (batch_id,
    ingest_ts) in the ``min``, so the parquet scan reads no other column.
    """
    order = ["batch_id", "ingest_ts"]
    carried = order + [f for f in fields if f not in order]
    agg = (deliveries.where(F.col("word").isNotNull())
                     .groupBy("event_id").agg(F.min(F.struct(*carried)).alias("_first")))
    return agg.select("event_id", *[F.col(f"_first.{f}").alias(f) for f in fields])


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that the clean events table does not keep, with the reason.

    ``null_word`` for every delivery without a word; ``repeat`` for every
    delivery with a word except the first one of its event. Repeats are
    counted per distinct (event_id, batch_id, ingest_ts) and expanded back to
    one row per delivery, so a huge group of copies is never sorted in one
    task.
    """
    nulls = (deliveries.where(F.col("word").isNull())
                       .select("event_id", "batch_id", "ingest_ts", F.lit("null_word").alias("reason")))
    with_word = deliveries.where(F.col("word").isNotNull())
    per_arrival = (with_word.groupBy("event_id", "batch_id", "ingest_ts")
                            .agg(F.count(F.lit(1)).alias("_n")))
    firsts = (per_arrival.groupBy("event_id")
                         .agg(F.min(F.struct("batch_id", "ingest_ts")).alias("_first")))
    counted = per_arrival.join(firsts, "event_id").withColumn(
        "_repeats",
        F.when((F.col("batch_id") == F.col("_first.batch_id"))
               & (F.col("ingest_ts") == F.col("_first.ingest_ts")), F.col("_n") - 1)
         .otherwise(F.col("_n")))
    repeats = expand_counts(counted.select("event_id", "batch_id", "ingest_ts", "_repeats"), "_repeats")
    return nulls.unionByName(repeats.select("event_id", "batch_id", "ingest_ts",
                                            F.lit("repeat").alias("reason")))


def running_word_counts(events: DataFrame, bucket_millis: int = 1,
                        block: int = 1 << 20, most: int = 1 << 17) -> DataFrame:
    """Per counted event, the number of its word's counted events up to and
    including it, in (ingest_ts, event_id) order.

    A word's events are numbered block by block, in blocks of ``block`` buckets
    of ``bucket_millis`` (about 17 minutes), and the counts of earlier blocks
    are added, see :func:`running_count`. Where a word has more than ``most``
    events in a block, they are split into its buckets, so that a hot word is
    spread over many tasks. There is at most one such place for every ``most``
    events, few enough to broadcast.
    Columns: event_id, word, running_count.
    """
    events = events.select("event_id", "word", "ingest_ts")
    bucket = F.floor(F.unix_micros("ingest_ts") / F.lit(bucket_millis * 1000)).cast("bigint")
    start = F.floor(bucket / F.lit(block)).cast("bigint") * block
    crowded = (events.groupBy("word", start.alias("_start")).agg(F.count(F.lit(1)).alias("_events"))
                     .where(F.col("_events") > most).select("word", "_start", F.lit(True).alias("_crowded")))
    placed = events.withColumn("_start", start).join(F.broadcast(crowded), ["word", "_start"], "left")
    ranked = running_count(placed, "word", F.when(F.col("_crowded"), bucket).otherwise(F.col("_start")),
                           [F.col("ingest_ts"), F.col("event_id")], block=block)
    return ranked.select("event_id", "word", "running_count")


def count_report_lines(running: DataFrame, threshold: int = 2) -> DataFrame:
    """Running totals strictly above ``threshold`` with the report line
    ``Word: <word>, Count: <n>``."""
    return (running.where(F.col("running_count") > threshold)
                   .withColumn("line", F.format_string("Word: %s, Count: %d",
                                                       F.col("word"), F.col("running_count"))))


def word_totals(events: DataFrame) -> DataFrame:
    """Per word: total counted events and the last event in running order."""
    return (events.groupBy("word")
                  .agg(F.count(F.lit(1)).alias("total"),
                       F.max(F.struct("ingest_ts", "event_id")).alias("_last"))
                  .select("word", "total", F.col("_last.event_id").alias("last_event_id")))


def window_word_counts(events: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Counts per tumbling window of ``seconds`` on ``time_col`` and word.

    Columns: window_start, window_end, word, count. Rows with a null time are
    left out.
    """
    start = floor_to(F.col(time_col), seconds)
    return (events.where(F.col(time_col).isNotNull())
                  .groupBy(start.alias("window_start"), "word")
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select("window_start", add_seconds(F.col("window_start"), seconds).alias("window_end"),
                          "word", "count"))


def window_summary(counts: DataFrame) -> DataFrame:
    """Per window of :func:`window_word_counts`: distinct words and events."""
    return (counts.groupBy("window_start", "window_end")
                  .agg(F.count(F.lit(1)).alias("distinct_words"),
                       F.sum("count").cast("bigint").alias("events")))


def ranked_words(counts: DataFrame, k: int = 3, group_cols=("window_start",)) -> DataFrame:
    """The k most frequent words per group: count descending, then word by
    code points (Spark orders strings by UTF-8 bytes, which is code-point
    order). Adds ``pos``."""
    return top_k_per_group(counts, list(group_cols), [F.col("count").desc(), F.col("word").asc()], k)


def top_words_report(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per window: distinct words and the line
    ``Top 3 words: <word> (<count>), ...`` listing the k winners from the
    last rank up to rank 1 (lowest count first), each followed by ``, ``."""
    winners = ranked_words(counts, k)
    lines = (winners.groupBy("window_start")
                    .agg(F.sort_array(F.collect_list(F.struct("pos", "word", "count")), asc=False)
                          .alias("_w"))
                    .select("window_start",
                            F.concat(F.lit(REPORT_PREFIX),
                                     F.array_join(F.transform(
                                         "_w", lambda x: F.format_string("%s (%d), ", x["word"], x["count"])),
                                         "")).alias("report")))
    summary = window_summary(counts)
    return (summary.join(lines, "window_start")
                   .select("window_start", "window_end", "distinct_words", "report"))


def top_words_overall(events: DataFrame, k: int = 10) -> DataFrame:
    totals = events.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return top_k(totals, [F.col("total").desc(), F.col("word").asc()], k).select("pos", "word", "total")


def batch_watermarks(deliveries: DataFrame, delay_seconds: int = 1) -> DataFrame:
    """Watermark in force before each arrival batch: the highest non-null
    event time over all rows of earlier batches minus the delay (null before
    the first batch). One row per batch id; the running maximum runs in two
    levels (see :func:`prefix_max_before`)."""
    per_batch = deliveries.groupBy("batch_id").agg(F.max("ts").alias("_max_ts"))
    marks = prefix_max_before(per_batch, "batch_id", "_max_ts", "_before")
    return marks.select("batch_id", add_seconds(F.col("_before"), -delay_seconds).alias("watermark"))


def split_late_events(deliveries: DataFrame, events: DataFrame, window_seconds: int = 1,
                      delay_seconds: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split counted events with an event time into (kept, dropped).

    An event is dropped when the end of its event-time window is at or before
    the watermark in force before its first delivery's batch. Both outputs
    carry the columns of ``events`` plus ``watermark``.
    """
    marks = batch_watermarks(deliveries, delay_seconds)
    timed = (events.where(F.col("ts").isNotNull())
                   .join(marks, "batch_id", "left")
                   .withColumn("_window_end", add_seconds(floor_to(F.col("ts"), window_seconds),
                                                          window_seconds)))
    late = F.col("watermark").isNotNull() & (F.col("_window_end") <= F.col("watermark"))
    kept = timed.where(~late).drop("_window_end")
    dropped = timed.where(late).drop("_window_end")
    return kept, dropped


def lateness_per_window(events: DataFrame, seconds: int = 60, delay_seconds: int = 1) -> DataFrame:
    """Per event-time window: events, events later than the delay, worst lag."""
    lag = seconds_between(F.col("ingest_ts"), F.col("ts"))
    return (events.where(F.col("ts").isNotNull())
                  .groupBy(floor_to(F.col("ts"), seconds).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count(F.when(lag > delay_seconds, 1)).alias("late_events"),
                       F.max(lag).alias("max_lag_seconds")))


def source_activity(deliveries: DataFrame) -> DataFrame:
    """Per source: deliveries, distinct events, repeats, missing fields and
    worst arrival lag. Distinct events are counted in two partially
    aggregated steps, (source, event) then source, so a source holding most
    rows is still spread over tasks."""
    lag = seconds_between(F.col("ingest_ts"), F.col("ts"))
    per_event = (deliveries.groupBy("source_id", "event_id")
                           .agg(F.count(F.lit(1)).alias("_n"),
                                F.count(F.when(F.col("word").isNull(), 1)).alias("_null_words"),
                                F.count(F.when(F.col("ts").isNull(), 1)).alias("_null_ts"),
                                F.max(lag).alias("_lag")))
    return (per_event.groupBy("source_id")
                     .agg(F.sum("_n").cast("bigint").alias("deliveries"),
                          F.count(F.lit(1)).alias("events"),
                          F.sum("_null_words").cast("bigint").alias("null_words"),
                          F.sum("_null_ts").cast("bigint").alias("null_ts"),
                          F.max("_lag").alias("max_lag_seconds"))
                     .select("source_id", "deliveries", "events",
                             (F.col("deliveries") - F.col("events")).alias("repeats"),
                             "null_words", "null_ts", "max_lag_seconds"))


def redelivered_events(deliveries: DataFrame) -> DataFrame:
    """Events with more than one delivery: how many, first and last batch and
    how many are exact copies of another delivery (all columns equal)."""
    distinct_rows = deliveries.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("event_id")
                         .agg(F.sum("_n").cast("bigint").alias("deliveries"),
                              F.count(F.lit(1)).alias("_distinct"),
                              F.min("batch_id").alias("first_batch_id"),
                              F.max("batch_id").alias("last_batch_id"))
                         .where(F.col("deliveries") > 1)
                         .select("event_id", "deliveries", "first_batch_id", "last_batch_id",
                                 (F.col("deliveries") - F.col("_distinct")).alias("exact_copies")))


def stamp_time(df: DataFrame, expr: Column | None = None, col: str = "ts") -> DataFrame:
    """Stamp each row with a time column; by default the processing clock
    (one reading per query or micro-batch)."""
    return df.withColumn(col, expr if expr is not None else F.current_timestamp())


def rising_words(counts: DataFrame, seconds: int, k: int) -> DataFrame:
    """The ``k`` words of each window whose count rose most over the window
    before: window_start, pos, word, count, previous and rise. Ties go to the
    lower word; words that did not rise are left out.

    Every count enters its own window and, as the previous one, the next. One
    aggregation then brings the two together, without a join.
    """
    zero = F.lit(0).cast("bigint")
    both = counts.select("word", F.explode(F.array(
        F.struct("window_start", F.col("count").alias("count"), zero.alias("previous")),
        F.struct((F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_start"), zero.alias("count"),
                 F.col("count").alias("previous")))).alias("c")).select("word", "c.*")
    summed = both.groupBy("window_start", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    rose = summed.withColumn("rise", F.col("count") - F.col("previous")).where("rise > 0")
    return (top_k_per_group(rose, ["window_start"], [F.col("rise").desc(), F.col("word").asc()], k)
            .select("window_start", "pos", "word", "count", "previous", "rise"))
