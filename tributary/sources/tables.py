"""Readers for the project's parquet tables, with explicit schemas.

Every table lives at ``<root>/<name>.parquet``. Streaming readers need an
explicit schema, so the schemas are spelled out here and shared by batch and
streaming code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORD_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

COUNTER_TICKS_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

PROFILE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

FOLLOW_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

FEATURE_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("origin", T.StringType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

LOOKUP_WORDS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "word_events": WORD_EVENTS_SCHEMA,
    "counter_ticks": COUNTER_TICKS_SCHEMA,
    "profile_lines": PROFILE_LINES_SCHEMA,
    "follow_lines": FOLLOW_LINES_SCHEMA,
    "feature_points": FEATURE_POINTS_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "lookup_words": LOOKUP_WORDS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet`` with the table's known schema.

    Column pruning and filter pushdown reach the parquet scan because the
    callers select and filter lazily on the result.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of parquet files holding table ``name``.

    Files are picked up in modification-time order; ``max_files_per_trigger``
    makes each file its own micro-batch, which is how an arrival batch is
    replayed in order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Streaming read of ``<root>/<name>.parquet``, which may be a file or a
    folder. Spark streams a lone file only when the path is a pattern, so the
    last letter is written as one."""
    path = table_path(root, name)
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", name)
