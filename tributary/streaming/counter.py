"""The counter job as a stream: add one to every tick and write lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.counter import increment_lines
from tributary.streaming.common import landing_stream, run, write_parquet, write_text


def increment_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Stream counter ticks from ``landing``; per micro-batch write

    * ``<output>/lines``      the incremented values as decimal text lines,
    * ``<output>/rows``       tick_id, source_id, seq, value_plus_one, line,
    * ``<output>/quarantine`` ticks with a null value.

    Stateless, so a restart resumes at the first unfinished batch and the
    per-batch overwrite keeps every row exactly once.
    """
    ticks = landing_stream(spark, landing, "counter_ticks")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            rows = increment_lines(batch)
            write_parquet(rows, f"{output}/rows", epoch)
            write_text(rows, f"{output}/lines", epoch)
            write_parquet(batch.where(F.col("value").isNull()), f"{output}/quarantine", epoch)
        finally:
            batch.unpersist()

    return run(ticks, handle, checkpoint, available_now=available_now)
