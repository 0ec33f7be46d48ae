"""Queries over the word stream (``word_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_path
from tributary.sources.text import read_lines, write_lines
from tributary.operators import events as ev
from tributary.operators.sketches import heavy_hitters
from tributary.sources.generators import random_words
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.sources import drain_to_table
from tributary.streaming.upserts import correct_counts


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_events")


def _counted(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Counted events with only ``fields`` (all of them when none given)."""
    deliveries = _deliveries(spark, root)
    return ev.counted_events(deliveries, fields) if fields else ev.counted_events(deliveries)


def ingest_word_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean events table: one row per event with a word, from its first
    delivery, with the number of deliveries."""
    return ev.first_deliveries(_deliveries(spark, root))


def quarantine_word_events(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries rejected by the clean table: ``null_word`` or ``repeat``."""
    return ev.rejected_deliveries(_deliveries(spark, root))


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each counted event as one ``(word, 1)`` pair; the word is never split."""
    return _counted(spark, root, "word").select("event_id", "word", F.lit(1).cast("bigint").alias("cnt"))


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running count of each word after every counted event."""
    return ev.running_word_counts(_counted(spark, root, "word", "ingest_ts"))


def running_word_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Running counts above two, each as a ``Word: <w>, Count: <n>`` line."""
    return ev.count_report_lines(ev.running_word_counts(_counted(spark, root, "word", "ingest_ts")))


def latest_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each word's current total and its last counted event."""
    return ev.word_totals(_counted(spark, root, "word", "ingest_ts"))


def frequent_words_above_two(spark: SparkSession, root: str) -> DataFrame:
    """Words with more than two counted events."""
    return (_counted(spark, root, "word").groupBy("word").agg(F.count(F.lit(1)).alias("total"))
                                 .where(F.col("total") > 2))


def window_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per one-second window of (first) ingestion time and word."""
    return ev.window_word_counts(_counted(spark, root, "word", "ingest_ts"), "ingest_ts", 1)


def window_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words and events per one-second window of ingestion time."""
    return ev.window_summary(ev.window_word_counts(_counted(spark, root, "word", "ingest_ts"), "ingest_ts", 1))


def window_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Three most frequent words per one-second window of ingestion time."""
    counts = ev.window_word_counts(_counted(spark, root, "word", "ingest_ts"), "ingest_ts", 1)
    return ev.ranked_words(counts, 3).select("window_start", "pos", "word", "count")


def top_words_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Per one-second window of ingestion time: distinct words and the
    top-three report line."""
    return ev.top_words_report(ev.window_word_counts(_counted(spark, root, "word", "ingest_ts"), "ingest_ts", 1))


def window_word_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per one-second window of ingestion time, every word with its count in
    one row: ``words`` is an array of ``word=count`` items in descending count
    then word order. The list is built from the per-(window, word) counts, so
    it holds one entry per distinct word."""
    counts = ev.window_word_counts(_counted(spark, root, "word", "ingest_ts"), "ingest_ts", 1)
    return (counts.groupBy("window_start", "window_end")
                  .agg(F.sort_array(F.collect_list(F.struct(
                           (-F.col("count")).alias("neg"), "word", "count"))).alias("_l"))
                  .select("window_start", "window_end",
                          F.transform("_l", lambda x: F.concat_ws("=", x["word"], x["count"])).alias("words")))


def wall_clock_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Top three words per one-second window of the processing clock.

    Each record is stamped with the clock when read. In a batch run there is
    one clock reading per query, so all counted events share one window;
    the streaming form stamps once per micro-batch.
    """
    stamped = ev.stamp_time(_counted(spark, root, "word"), col="ts")
    return ev.top_words_report(ev.window_word_counts(stamped, "ts", 1))


def _event_time_split(spark: SparkSession, root: str):
    deliveries = _deliveries(spark, root)
    return ev.split_late_events(deliveries, ev.counted_events(deliveries, ("word", "ts", "batch_id")), 1, 1)


def event_time_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per one-second event-time window and word, the kept events' count,
    events behind the per-batch watermark dropped."""
    kept, _ = _event_time_split(spark, root)
    return ev.window_word_counts(kept, "ts", 1)


def late_dropped_events(spark: SparkSession, root: str) -> DataFrame:
    """Counted events dropped as late by the event-time window count."""
    _, dropped = _event_time_split(spark, root)
    return dropped.select("event_id", "word", "ts", "batch_id", "watermark")


def window_count_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Event-time window counts that late events change: the published count,
    the late events and their sum, which replaces the count in the published
    table. The deliveries are read as a stream and landed once."""
    work = scratch_path(spark, "window-counts")
    stream = stream_table(spark, root, "word_events")
    drain_to_table(stream, f"{work}/deliveries", f"{work}/checkpoint").awaitTermination()
    landed = spark.read.schema(stream.schema).parquet(f"{work}/deliveries")
    kept, dropped = ev.split_late_events(landed, ev.counted_events(landed, ("word", "ts", "batch_id")), 1, 1)
    return correct_counts(ev.window_word_counts(kept, "ts", 1), ev.window_word_counts(dropped, "ts", 1),
                          f"{work}/counts", ["window_start", "window_end", "word"])


def top_words_per_second_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The top-three-words report on event time, late events dropped."""
    kept, _ = _event_time_split(spark, root)
    return ev.top_words_report(ev.window_word_counts(kept, "ts", 1))


def top_words_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Three most frequent words per minute of event time; late events count."""
    counts = ev.window_word_counts(_counted(spark, root, "word", "ts"), "ts", 60)
    return ev.ranked_words(counts, 3).select("window_start", "pos", "word", "count")


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The three words of each minute of event time whose count rose most over
    the minute before; late events count."""
    return ev.rising_words(ev.window_word_counts(_counted(spark, root, "word", "ts"), "ts", 60), 60, 3)


def distinct_words_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Counted events and distinct words per minute of event time."""
    counts = ev.window_word_counts(_counted(spark, root, "word", "ts"), "ts", 60)
    return ev.window_summary(counts).select("window_start", "events", "distinct_words")


def approx_distinct_words_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per minute of event time
    (relative standard deviation 1%). Sketches merge map-side, so no word
    list is ever gathered."""
    from tributary.functions.time import floor_to
    events = _counted(spark, root, "word", "ts").where(F.col("ts").isNotNull())
    return (events.groupBy(floor_to(F.col("ts"), 60).alias("window_start"))
                  .agg(F.greatest(F.lit(1), F.approx_count_distinct("word", 0.01))
                        .cast("bigint").alias("approx_distinct_words")))


def top_words_overall(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent words over the whole stream."""
    return ev.top_words_overall(_counted(spark, root, "word"), 10)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter words (above 1% of counted events) with their totals,
    found with bounded-memory frequency summaries."""
    return heavy_hitters(_counted(spark, root, "word"), "word", report_fraction=0.0075,
                         candidate_fraction=0.005)


def source_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per source instance: deliveries, events, repeats, missing fields, lag."""
    return ev.source_activity(_deliveries(spark, root))


def redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once."""
    return ev.redelivered_events(_deliveries(spark, root))


def arrival_lateness_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per minute of event time: events, events later than 1 s, worst lag."""
    return ev.lateness_per_window(_counted(spark, root, "ts", "ingest_ts"), 60, 1)


def word_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings that collide once surrounding white space and case are
    dropped: per normalised form with more than one distinct spelling, the
    number of spellings and of counted events. A measure of how much of the
    word stream's dirt exact comparison keeps apart."""
    events = _counted(spark, root, "word")
    norm = F.lower(F.regexp_replace(F.col("word"), "^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+\\z", ""))
    per_spelling = events.groupBy(norm.alias("normalized"), "word").agg(F.count(F.lit(1)).alias("_n"))
    return (per_spelling.groupBy("normalized")
                        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("events"))
                        .where(F.col("spellings") > 1))


def arrival_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival batch: deliveries, deliveries without a word, first
    deliveries of events, repeats, the watermark in force before the batch
    and how many first deliveries it drops as late. What each micro-batch
    of the streaming jobs receives and discards."""
    deliveries = _deliveries(spark, root)
    per_batch = deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("word").isNull(), 1)).alias("null_words"))
    events = ev.counted_events(deliveries, ("word", "ts", "batch_id"))
    firsts = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("first_deliveries"))
    _, dropped = ev.split_late_events(deliveries, events, 1, 1)
    late = dropped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("late_first_deliveries"))
    zero = F.lit(0).cast("bigint")
    return (per_batch.join(firsts, "batch_id", "left")
                     .join(ev.batch_watermarks(deliveries, 1), "batch_id", "left")
                     .join(late, "batch_id", "left")
                     .select("batch_id", "deliveries", "null_words",
                             F.coalesce("first_deliveries", zero).alias("first_deliveries"),
                             (F.col("deliveries") - F.col("null_words")
                              - F.coalesce("first_deliveries", zero)).alias("repeats"),
                             "watermark",
                             F.coalesce("late_first_deliveries", zero).alias("late_first_deliveries")))


def generate_random_words(spark: SparkSession, root: str) -> DataFrame:
    """Seeded three-letter words, one per row of the word stream."""
    n = _deliveries(spark, root).count()
    return random_words(spark, n, seed=42)


def write_word_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write every counted event's word as a text line and read the folder
    back: one ``line`` row per line written. A word that holds a line break
    would come back as several lines, so it goes to a table beside them."""
    path = scratch_path(spark, "word-lines")
    words = _counted(spark, root, "word").select("event_id", "word")
    broken = F.col("word").rlike(r"[\n\r]")
    words.where(broken).write.parquet(f"{path}-quarantine")
    write_lines(words.where(~broken).select("word"), path)
    return read_lines(spark, path).withColumnRenamed("value", "line")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, over views
# named like the tables. Used by the tests as an independent formulation.

COUNTED_EVENTS_CTE = """
counted AS (
    SELECT event_id, source_id, ts, word, ingest_ts, batch_id FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, ingest_ts) AS rn
        FROM word_events WHERE word IS NOT NULL) WHERE rn = 1)"""

INGEST_WORD_EVENTS_SQL = f"""
WITH {COUNTED_EVENTS_CTE},
deliveries AS (SELECT event_id, count(*) AS deliveries FROM word_events GROUP BY event_id)
SELECT c.event_id, c.source_id, c.ts, c.word, c.ingest_ts, c.batch_id, d.deliveries
FROM counted c JOIN deliveries d USING (event_id)
"""

QUARANTINE_WORD_EVENTS_SQL = """
SELECT event_id, batch_id, ingest_ts, 'null_word' AS reason FROM word_events WHERE word IS NULL
UNION ALL
SELECT event_id, batch_id, ingest_ts, 'repeat' AS reason FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, ingest_ts) AS rn
    FROM word_events WHERE word IS NOT NULL) WHERE rn > 1
"""

WORD_PAIRS_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT event_id, word, CAST(1 AS BIGINT) AS cnt FROM counted
"""

RUNNING_WORD_TOTALS_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT event_id, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY ingest_ts, event_id) AS BIGINT) AS running_count
FROM counted
"""

RUNNING_WORD_COUNT_REPORT_SQL = f"""
SELECT event_id, word, running_count,
       'Word: ' || word || ', Count: ' || CAST(running_count AS VARCHAR) AS line
FROM ({RUNNING_WORD_TOTALS_SQL}) WHERE running_count > 2
"""

LATEST_WORD_TOTALS_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT word, total, event_id AS last_event_id FROM (
    SELECT word, event_id, count(*) OVER (PARTITION BY word) AS total,
           row_number() OVER (PARTITION BY word ORDER BY ingest_ts DESC, event_id DESC) AS rn
    FROM counted) WHERE rn = 1
"""

FREQUENT_WORDS_ABOVE_TWO_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT word, count(*) AS total FROM counted GROUP BY word HAVING count(*) > 2
"""

WINDOW_WORD_COUNTS_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT to_timestamp(epoch_us(ingest_ts) // 1000000) AS window_start,
       to_timestamp(epoch_us(ingest_ts) // 1000000 + 1) AS window_end,
       word, count(*) AS count
FROM counted GROUP BY ALL
"""

WINDOW_DISTINCT_WORDS_SQL = f"""
SELECT window_start, window_end, count(*) AS distinct_words, CAST(sum(count) AS BIGINT) AS events
FROM ({WINDOW_WORD_COUNTS_SQL}) GROUP BY window_start, window_end
"""

WINDOW_TOP_WORDS_SQL = f"""
SELECT window_start, pos, word, count FROM (
    SELECT window_start, word, count,
           CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS pos
    FROM ({WINDOW_WORD_COUNTS_SQL})) WHERE pos <= 3
"""


def _report_sql(counts_sql: str) -> str:
    return f"""
WITH counts AS ({counts_sql}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS pos FROM counts),
lines AS (
    SELECT window_start,
           'Top 3 words: ' || string_agg(word || ' (' || CAST(count AS VARCHAR) || '), ', '' ORDER BY pos DESC)
               AS report
    FROM ranked WHERE pos <= 3 GROUP BY window_start)
SELECT c.window_start, c.window_end, count(*) AS distinct_words, any_value(l.report) AS report
FROM counts c JOIN lines l USING (window_start) GROUP BY c.window_start, c.window_end
"""


TOP_WORDS_PER_SECOND_SQL = _report_sql(WINDOW_WORD_COUNTS_SQL)

EVENT_TIME_SPLIT_CTE = f"""
{COUNTED_EVENTS_CTE},
batch_max AS (SELECT batch_id, max(ts) AS max_ts FROM word_events GROUP BY batch_id),
marks AS (
    SELECT batch_id,
           max(max_ts) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 SECOND AS watermark
    FROM batch_max),
timed AS (
    SELECT c.*, m.watermark,
           to_timestamp(epoch_us(c.ts) // 1000000 + 1) AS window_end_ts,
           m.watermark IS NOT NULL AND to_timestamp(epoch_us(c.ts) // 1000000 + 1) <= m.watermark AS late
    FROM counted c JOIN marks m USING (batch_id) WHERE c.ts IS NOT NULL)"""

EVENT_TIME_WINDOW_COUNTS_SQL = f"""
WITH {EVENT_TIME_SPLIT_CTE}
SELECT to_timestamp(epoch_us(ts) // 1000000) AS window_start,
       to_timestamp(epoch_us(ts) // 1000000 + 1) AS window_end, word, count(*) AS count
FROM timed WHERE NOT late GROUP BY ALL
"""

LATE_DROPPED_EVENTS_SQL = f"""
WITH {EVENT_TIME_SPLIT_CTE}
SELECT event_id, word, ts, batch_id, watermark FROM timed WHERE late
"""

WINDOW_COUNT_CORRECTIONS_SQL = f"""
WITH published AS ({EVENT_TIME_WINDOW_COUNTS_SQL}),
     dropped AS (SELECT to_timestamp(epoch_us(ts) // 1000000) AS window_start,
                        to_timestamp(epoch_us(ts) // 1000000 + 1) AS window_end, word, count(*) AS late
                 FROM ({LATE_DROPPED_EVENTS_SQL}) GROUP BY ALL)
SELECT d.window_start, d.window_end, d.word, coalesce(p.count, 0) AS published, late, coalesce(p.count, 0) + late AS corrected
FROM dropped d LEFT JOIN published p ON d.window_start = p.window_start AND d.word = p.word
"""

TOP_WORDS_PER_SECOND_EVENT_TIME_SQL = _report_sql(EVENT_TIME_WINDOW_COUNTS_SQL)

MINUTE_COUNTS_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, word, count(*) AS count
FROM counted WHERE ts IS NOT NULL GROUP BY ALL
"""

TOP_WORDS_PER_MINUTE_SQL = f"""
SELECT window_start, pos, word, count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS pos
    FROM ({MINUTE_COUNTS_SQL})) WHERE pos <= 3
"""

TRENDING_WORDS_SQL = f"""
WITH counts AS ({MINUTE_COUNTS_SQL}),
rises AS (
    SELECT c.window_start, c.word, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS rise
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 60 SECONDS)
SELECT window_start, pos, word, count, previous, rise FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, word) AS INTEGER) AS pos
    FROM rises WHERE rise > 0) WHERE pos <= 3
"""

DISTINCT_WORDS_PER_MINUTE_SQL = f"""
SELECT window_start, CAST(sum(count) AS BIGINT) AS events, count(*) AS distinct_words
FROM ({MINUTE_COUNTS_SQL}) GROUP BY window_start
"""

TOP_WORDS_OVERALL_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS pos, word, count(*) AS total
FROM counted GROUP BY word ORDER BY pos LIMIT 10
"""

SOURCE_ACTIVITY_SQL = """
SELECT source_id, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS repeats,
       count(*) FILTER (WHERE word IS NULL) AS null_words,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       max(epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0 AS max_lag_seconds
FROM word_events GROUP BY source_id
"""

REDELIVERED_EVENTS_SQL = """
WITH per_event AS (
    SELECT event_id, count(*) AS deliveries, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM word_events GROUP BY event_id HAVING count(*) > 1),
distinct_rows AS (
    SELECT event_id, count(*) AS n FROM (SELECT DISTINCT * FROM word_events) GROUP BY event_id)
SELECT p.event_id, p.deliveries, p.first_batch_id, p.last_batch_id, p.deliveries - d.n AS exact_copies
FROM per_event p JOIN distinct_rows d USING (event_id)
"""

ARRIVAL_LATENESS_PER_MINUTE_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 1000000) AS late_events,
       max(epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0 AS max_lag_seconds
FROM counted WHERE ts IS NOT NULL GROUP BY 1
"""

GENERATE_RANDOM_WORDS_SQL = """
SELECT seq,
       chr(CAST(97 + CAST(('0x' || substr(md5('42:' || seq || ':0'), 1, 8)) AS BIGINT) % 26 AS INTEGER))
    || chr(CAST(97 + CAST(('0x' || substr(md5('42:' || seq || ':1'), 1, 8)) AS BIGINT) % 26 AS INTEGER))
    || chr(CAST(97 + CAST(('0x' || substr(md5('42:' || seq || ':2'), 1, 8)) AS BIGINT) % 26 AS INTEGER)) AS word
FROM range(0, (SELECT count(*) FROM word_events)) t(seq)
"""

WINDOW_WORD_LISTS_SQL = f"""
SELECT window_start, window_end, list(word || '=' || CAST(count AS VARCHAR) ORDER BY count DESC, word) AS words
FROM ({WINDOW_WORD_COUNTS_SQL}) GROUP BY window_start, window_end
"""

WRITE_WORD_LINES_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT word AS line FROM counted WHERE NOT regexp_matches(word, '[\n\r]')
"""

WORD_SPELLING_VARIANTS_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT lower(regexp_replace(word, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS normalized,
       count(DISTINCT word) AS spellings, count(*) AS events
FROM counted GROUP BY 1 HAVING count(DISTINCT word) > 1
"""

ARRIVAL_BATCH_REPORT_SQL = f"""
WITH {EVENT_TIME_SPLIT_CTE},
per_batch AS (
    SELECT batch_id, count(*) AS deliveries, count(*) FILTER (WHERE word IS NULL) AS null_words
    FROM word_events GROUP BY batch_id),
firsts AS (SELECT batch_id, count(*) AS first_deliveries FROM counted GROUP BY batch_id),
late AS (SELECT batch_id, count(*) AS late_first_deliveries FROM timed WHERE late GROUP BY batch_id)
SELECT p.batch_id, p.deliveries, p.null_words, coalesce(f.first_deliveries, 0) AS first_deliveries,
       p.deliveries - p.null_words - coalesce(f.first_deliveries, 0) AS repeats,
       m.watermark, coalesce(l.late_first_deliveries, 0) AS late_first_deliveries
FROM per_batch p LEFT JOIN firsts f USING (batch_id) LEFT JOIN marks m USING (batch_id)
LEFT JOIN late l USING (batch_id)
"""

