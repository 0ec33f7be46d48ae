"""Landing feature points from a stream, for models that train in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.operators.points import validate
from tributary.streaming.sources import drain_to_table


def land_points(points: DataFrame, table: str, checkpoint: str, dim: int = 4) -> DataFrame:
    """Land the valid points of a stream at ``table``, each ``point_id`` once,
    and return the table when the available input is processed.

    The file sink's log makes every batch appear exactly once, also after a
    stop and restart with the same ``checkpoint``. A point delivered again is
    recognised by its id, so the state holds every landed id.
    """
    valid, _ = validate(points.select("point_id", "features"), dim)
    query = drain_to_table(valid.select("point_id", "features").dropDuplicates(["point_id"]), table, checkpoint)
    query.awaitTermination()
    return points.sparkSession.read.schema("point_id bigint, features array<double>").parquet(table)
