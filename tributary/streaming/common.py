"""Shared streaming plumbing: landing-folder reader, per-batch writers and
query runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tributary.sources.tables import read_stream


def landing_stream(spark: SparkSession, path: str, table: str,
                   files_per_batch: int | None = 1) -> DataFrame:
    """Stream ``table`` rows from the landing folder ``path``; by default each
    landed file is one micro-batch, so arrival batches are replayed in order."""
    return read_stream(spark, path, table, files_per_batch)


def batch_folder(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch}"


def write_text(df: DataFrame, base: str, epoch: int) -> None:
    """Overwrite the text output of micro-batch ``epoch`` (column ``line``)."""
    df.select("line").write.mode("overwrite").text(batch_folder(base, epoch))


def write_parquet(df: DataFrame, base: str, epoch: int) -> None:
    """Overwrite the parquet output of micro-batch ``epoch``."""
    df.write.mode("overwrite").parquet(batch_folder(base, epoch))


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``foreachBatch(handler)``. ``available_now``
    processes what has landed and stops; otherwise it runs with a
    processing-time trigger."""
    writer = (stream.writeStream.outputMode(output_mode)
                    .foreachBatch(handler)
                    .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_outputs(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """All micro-batch outputs under ``base`` (the ``epoch`` partition column
    dropped)."""
    if fmt == "text":
        return spark.read.text(base).drop("epoch")
    return spark.read.parquet(base).drop("epoch")
