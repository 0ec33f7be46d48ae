"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import save_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (the smallest node id in it) for every end of
    an edge. Direction, repeats and self-loops make no difference; an edge
    with a null end is skipped.

    Every round contracts the graph: each node merges into the neighbour, or
    itself, that comes first in an order drawn anew for the round. Long paths
    and stars both shrink by a constant factor a round on average, so the
    number of rounds grows with the logarithm of the node count. A round
    aggregates neighbours before its shuffle and is written to the shared
    folder; the loop ends when no edge joins two different groups.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = save_table(nodes.withColumn("group", F.col("node")), "component-labels")
    left = save_table(ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "component-edges")
    turn = 0
    while not left.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("node"))
        both = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                           .alias("e")).select("e.a", "e.b")
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(ranked(F.col("b"))).alias("near"))
        into = save_table(first.select("node", F.least("near", ranked(F.col("node")))["node"].alias("into")),
                          "component-merges")
        labels = save_table(labels.join(into.withColumnRenamed("node", "group"), "group", "left")
                            .select("node", F.coalesce("into", "group").alias("group")), "component-labels")
        moved = (left.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                     .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b"))
        left = save_table(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                          .distinct(), "component-edges")
        turn += 1
    smallest = labels.groupBy("group").agg(F.min("node").alias("component"))
    return labels.join(smallest, "group").select("node", "component")
