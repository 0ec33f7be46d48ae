"""Word-stream jobs on Structured Streaming.

Every job reads the landing folder of delivered word events, one arrival
batch per micro-batch. First deliveries are found with ``dropDuplicates`` on
``event_id``; its state keeps every event id seen, in the state store.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tributary.functions.time import add_seconds, floor_to
from tributary.operators import events as ev
from tributary.streaming.common import batch_folder, landing_stream, run, write_parquet, write_text
from tributary.streaming.upserts import write_changes

RUNNING_SCHEMA = T.StructType([T.StructField("event_id", T.LongType()),
                               T.StructField("word", T.StringType()),
                               T.StructField("running_count", T.LongType())])
TOTAL_STATE = T.StructType([T.StructField("total", T.LongType())])


def _first_deliveries(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("word").isNotNull()).dropDuplicates(["event_id"])


def _running_counter():
    """applyInPandasWithState function: one running total per word. A
    word's new events in the micro-batch arrive in chunks and unordered, so
    they are gathered and sorted by (ingest_ts, event_id) first."""
    def count(key, chunks, state):
        total = state.get[0] if state.exists else 0
        pdf = pd.concat(list(chunks), ignore_index=True)
        pdf = pdf.sort_values(["ingest_ts", "event_id"], kind="stable")
        running = total + np.arange(1, len(pdf) + 1, dtype=np.int64)
        state.update((int(total + len(pdf)),))
        yield pd.DataFrame({"event_id": pdf["event_id"].to_numpy(), "word": key[0],
                            "running_count": running})
    return count


def running_word_count_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              threshold: int = 2, available_now: bool = True) -> StreamingQuery:
    """Running count per word over first deliveries; every total above
    ``threshold`` becomes a ``Word: <w>, Count: <n>`` line.

    Writes ``<output>/lines`` (text) and ``<output>/rows`` (event_id, word,
    running_count, line) per micro-batch. The per-word totals live in the
    state store, so a restart continues the counts. Within a micro-batch a
    word's events are counted in (ingest_ts, event_id) order and after all
    earlier micro-batches, which is the ingestion order when arrival batches
    land in time order.
    """
    events = _first_deliveries(landing_stream(spark, landing, "word_events"))
    running = (events.select("event_id", "word", "ingest_ts")
                     .groupBy("word")
                     .applyInPandasWithState(_running_counter(), RUNNING_SCHEMA, TOTAL_STATE,
                                             "append", GroupStateTimeout.NoTimeout))

    def handle(batch: DataFrame, epoch: int) -> None:
        report = ev.count_report_lines(batch, threshold).persist()
        try:
            write_parquet(report, f"{output}/rows", epoch)
            write_text(report, f"{output}/lines", epoch)
        finally:
            report.unpersist()

    return run(running, handle, checkpoint, available_now=available_now)


def _open_state_keys(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Keys and values of the query's aggregation state at the last committed
    batch, i.e. the windows not emitted yet (state data source)."""
    ops = spark.read.format("state-metadata").load(checkpoint).collect()
    op = max(r["operatorId"] for r in ops if r["operatorName"] == "stateStoreSave")
    return spark.read.format("statestore").option("operatorId", op).load(checkpoint)


def _write_report(counts: DataFrame, output: str, epoch: int) -> None:
    counts = counts.persist()
    try:
        write_parquet(counts, f"{output}/counts", epoch)
        report = ev.top_words_report(counts)
        write_parquet(report, f"{output}/reports", epoch)
        write_text(report.withColumnRenamed("report", "line"), f"{output}/lines", epoch)
    finally:
        counts.unpersist()


def clear_epoch(spark: SparkSession, output: str, epoch: int) -> None:
    """Replace what one epoch wrote to the window folders by empty output."""
    for name, kind in (("counts", "parquet"), ("reports", "parquet"), ("lines", "text")):
        path = batch_folder(f"{output}/{name}", epoch)
        try:
            schema = spark.read.format(kind).load(path).schema
        except AnalysisException:
            continue
        spark.createDataFrame([], schema).write.mode("overwrite").format(kind).save(path)


def top_words_per_second_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Per one-second window of (first-delivery) ingestion time: word counts,
    then per closed window the distinct-word count and the top-three line.

    A watermark of one second on ``ingest_ts`` closes windows; every window
    closes for all words at once, so the top-k runs per micro-batch on
    complete windows. Writes ``counts``, ``reports`` and ``lines`` folders.
    """
    raw = landing_stream(spark, landing, "word_events").withWatermark("ingest_ts", "1 second")
    counts = (_first_deliveries(raw)
              .groupBy(F.window("ingest_ts", "1 second"), "word")
              .agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_report(batch.select(F.col("window.start").alias("window_start"),
                                   F.col("window.end").alias("window_end"), "word", "count"),
                      output, epoch)

    return run(counts, handle, checkpoint, available_now=available_now)


def flush_open_windows(spark: SparkSession, output: str, checkpoint: str, final_epoch: int) -> None:
    """At the end of input, emit the windows the watermark has not closed
    yet, from the aggregation state, as micro-batch ``final_epoch``."""
    state = _open_state_keys(spark, checkpoint)
    counts = state.select(F.col("key.window.start").alias("window_start"),
                          F.col("key.window.end").alias("window_end"),
                          F.col("key.word").alias("word"), F.col("value.count").alias("count"))
    _write_report(counts, output, final_epoch)


def event_time_window_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Per one-second event-time window and word, the count of first
    deliveries, with a one-second watermark on ``ts``; late rows are dropped.

    An event counts by its first delivery with a word, so one whose first
    delivery has no ``ts`` is never counted. The watermark follows the ``ts`` of
    all rows, words or not: it is taken before deduplication, and being the
    higher of the two watermarks it is the one in force. Writes ``counts``,
    ``reports`` and ``lines`` per closed window.
    """
    raw = landing_stream(spark, landing, "word_events").withWatermark("ts", "1 second")
    # A computed time carries no watermark, so deduplication drops no late row itself.
    plain = raw.select("event_id", "word", F.col("word").isNull().alias("wordless"),
                       F.timestamp_micros(F.unix_micros("ts")).alias("event_ts"))
    # Rows without a word go only now: the optimiser would move an earlier
    # filter before the watermark, which then missed their times.
    firsts = plain.dropDuplicates(["event_id", "wordless"]).where(~F.col("wordless"))
    counts = (firsts.withWatermark("event_ts", "1 second")
              .groupBy(F.window("event_ts", "1 second"), "word")
              .agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_report(batch.select(F.col("window.start").alias("window_start"),
                                   F.col("window.end").alias("window_end"), "word", "count"),
                      output, epoch)

    # The query keeps the settings it starts with. The first lets rows be judged
    # by the watermark before their micro-batch.
    wanted = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
              "spark.sql.streaming.multipleWatermarkPolicy": "max"}
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        return run(counts, handle, checkpoint, available_now=available_now)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def late_events_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       delay_seconds: int = 1, window_seconds: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Side table of the first deliveries that the event-time window count
    drops as late, with the watermark that rejected them.

    Runs beside :func:`event_time_window_stream` on the same landing folder.
    The state holds each event's first delivery with a word, its latest
    arrival batch and its highest ``ts``. Every event that a micro-batch
    touches comes out again; it is new if its first delivery is of its latest
    batch. Each micro-batch compares the new ones with the watermark of the
    epochs before it and stores the running maximum of event time, over all
    rows, in ``<output>/running_max`` (one row per epoch), so the next
    micro-batch reads a single value. Dropped events go to ``<output>/late``;
    ``<output>/touched`` holds what each micro-batch touched.
    """
    first = F.min(F.when(F.col("word").isNotNull(), F.struct("batch_id", "ingest_ts", "ts", "word")))
    events = (landing_stream(spark, landing, "word_events").groupBy("event_id")
              .agg(first.alias("first"), F.max("batch_id").alias("latest"), F.max("ts").alias("max_ts")))
    maxima = f"{output}/running_max"

    def running_max_before(epoch: int):
        """Highest event time of all epochs before ``epoch``: the previous
        epoch's stored running maximum (all earlier ones if it is missing)."""
        try:
            rows = spark.read.parquet(batch_folder(maxima, epoch - 1)).collect()
        except AnalysisException:
            if epoch == 0:
                return None
            earlier = spark.read.parquet(maxima).where(F.col("epoch") < epoch)
            rows = earlier.agg(F.max("max_ts").alias("max_ts")).collect()
        return rows[0]["max_ts"] if rows else None

    def handle(batch: DataFrame, epoch: int) -> None:
        # Written first, so that the state is read once for both results.
        write_parquet(batch, f"{output}/touched", epoch)
        touched = spark.read.schema(batch.schema).parquet(batch_folder(f"{output}/touched", epoch))
        before = running_max_before(epoch)
        here = touched.agg(F.max("max_ts").alias("max_ts")).first()["max_ts"]
        running = max((x for x in (before, here) if x is not None), default=None)
        write_parquet(spark.createDataFrame([(running,)], "max_ts timestamp"), maxima, epoch)
        watermark = add_seconds(F.lit(before).cast("timestamp"), -delay_seconds)
        new = touched.where(F.col("first.batch_id") == F.col("latest")).select("event_id", "first.*")
        late = (new.withColumn("watermark", watermark)
                   .where(add_seconds(floor_to(F.col("ts"), window_seconds), window_seconds) <= F.col("watermark")))
        write_parquet(late.select("event_id", "word", "ts", "batch_id", "watermark"), f"{output}/late", epoch)

    return run(events, handle, checkpoint, output_mode="update", available_now=available_now)


def ingest_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Clean events table keyed by event_id, kept by an update-mode
    aggregation: the first delivery with a word and the number of deliveries.
    Changed rows of each micro-batch go to the upsert log ``<output>/events``
    (resolve with :func:`tributary.streaming.upserts.current_table`), so a
    later delivery updates ``deliveries`` of the existing row and never adds
    one. Events without any word are not part of the table."""
    raw = landing_stream(spark, landing, "word_events")
    first = F.min(F.when(F.col("word").isNotNull(), F.struct(*ev.FIRST_DELIVERY_FIELDS)))
    table = raw.groupBy("event_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))

    def handle(batch: DataFrame, epoch: int) -> None:
        events = batch.where(F.col("_first").isNotNull()).select(
            "event_id", "_first.source_id", "_first.ts", "_first.word", "_first.ingest_ts",
            "_first.batch_id", "deliveries")
        write_changes(events, f"{output}/events", epoch)

    return run(table, handle, checkpoint, output_mode="update", available_now=available_now)


def null_word_quarantine_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Stateless companion of :func:`ingest_stream`: every delivery without a
    word goes to ``<output>/quarantine`` with reason ``null_word``."""
    raw = landing_stream(spark, landing, "word_events")
    nulls = raw.where(F.col("word").isNull()).select(
        "event_id", "batch_id", "ingest_ts", F.lit("null_word").alias("reason"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_parquet(batch, f"{output}/quarantine", epoch)

    return run(nulls, handle, checkpoint, available_now=available_now)


def word_totals_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Table of each word's total and last counted event, upserted after
    every micro-batch into ``<output>/totals`` (an upsert log keyed by word)."""
    events = _first_deliveries(landing_stream(spark, landing, "word_events"))
    totals = (events.groupBy("word")
                    .agg(F.count(F.lit(1)).alias("total"),
                         F.max(F.struct("ingest_ts", "event_id")).alias("_last")))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_changes(batch.select("word", "total", F.col("_last.event_id").alias("last_event_id")),
                      f"{output}/totals", epoch)

    return run(totals, handle, checkpoint, output_mode="update", available_now=available_now)


def wall_clock_top_words_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Top three words per one-second window of the processing clock: each
    first delivery is stamped with ``current_timestamp()`` when its
    micro-batch runs (one reading per micro-batch), windows close one second
    after their end. The output depends on when the job runs."""
    raw = landing_stream(spark, landing, "word_events")
    stamped = (_first_deliveries(raw).withColumn("clock_ts", F.current_timestamp())
               .withWatermark("clock_ts", "1 second"))
    counts = (stamped.groupBy(F.window("clock_ts", "1 second"), "word")
                     .agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, epoch: int) -> None:
        _write_report(batch.select(F.col("window.start").alias("window_start"),
                                   F.col("window.end").alias("window_end"), "word", "count"),
                      output, epoch)

    return run(counts, handle, checkpoint, available_now=available_now)

