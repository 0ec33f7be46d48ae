"""Bounded-memory frequency summaries.

Heavy hitters are found in two passes:

1. Every partition keeps a Misra-Gries summary of at most ``capacity``
   counters (Misra & Gries 1982; merged batch by batch as in Agarwal et al.
   2012). Within a partition of ``n`` rows each kept estimate is at most
   ``n / (capacity + 1)`` below the true count. A value above a fraction
   ``f`` of all rows is above ``f`` of some partition's rows, so it survives
   in at least one summary.
2. The summaries are summed per value; a value's sum is at most
   ``N / (capacity + 1)`` below its true total. Only values whose sum could
   still reach ``candidate_fraction`` of the rows are kept. That list holds
   at most ``1 / (candidate_fraction - 1 / (capacity + 1))`` values, so it is
   safe to ship to every task; a second pass counts those values exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([T.StructField("value", T.StringType()),
                               T.StructField("estimate", T.LongType())])


def misra_gries(column: str, capacity: int):
    """A ``mapInPandas`` function emitting one partition's Misra-Gries summary."""
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf[column].value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"value": summary.index.astype(object),
                            "estimate": summary.values.astype("int64")})
    return summarise


def heavy_hitters(df: DataFrame, column: str, report_fraction: float,
                  candidate_fraction: float, capacity: int = 1000) -> DataFrame:
    """Values of ``column`` holding more than ``report_fraction`` of the
    non-null rows, with exact totals: columns ``<column>``, ``est_total``.

    Every value above ``candidate_fraction`` of the rows is guaranteed to be
    a candidate, so the result is exact for ``report_fraction`` at or above
    ``candidate_fraction``.
    """
    if report_fraction < candidate_fraction:
        raise ValueError("report_fraction must not be below candidate_fraction")
    slack = 1.0 / (capacity + 1)
    if candidate_fraction <= slack:
        raise ValueError("capacity too small for candidate_fraction")
    spark = df.sparkSession
    values = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    n = values.count()
    summaries = values.mapInPandas(misra_gries(column, capacity), SUMMARY_SCHEMA)
    candidates = (summaries.groupBy("value").agg(F.sum("estimate").alias("lower"))
                           .where(F.col("lower") + F.lit(n * slack) >= F.lit(candidate_fraction * n)))
    bound = int(1.0 / (candidate_fraction - slack)) + 1
    cand_values = [r[0] for r in candidates.select("value").limit(bound + 1).collect()]
    if len(cand_values) > bound:
        raise RuntimeError("heavy-hitter candidate list exceeds its proven bound")
    if not cand_values:
        return spark.createDataFrame([], f"{column} string, est_total bigint")
    exact = (values.where(F.col(column).isin(cand_values))
                   .groupBy(column).agg(F.count(F.lit(1)).alias("est_total")))
    return exact.where(F.col("est_total") > F.lit(report_fraction * n))
