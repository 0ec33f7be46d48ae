"""Queries over the clustering input (``feature_points``)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import plain_decimal
from tributary.operators import points as pt
from tributary.session import save_table, scratch_path
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.points import land_points

DIM = 4
KMEANS_K = 2
KMEANS_SEED = 1
KMEANS_MAX_ITER = 20
CLUSTER_COUNTS = range(2, 9)


def _valid_and_rejected(spark: SparkSession, root: str):
    return pt.validate(read_table(spark, root, "feature_points").select("point_id", "features"), DIM)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return _valid_and_rejected(spark, root)[0]


def validate_feature_points(spark: SparkSession, root: str) -> DataFrame:
    """Valid 4-dimensional finite vectors with their Euclidean norm."""
    return _valid(spark, root).select("point_id", "features", "norm")


def quarantine_feature_points(spark: SparkSession, root: str) -> DataFrame:
    """Rows unusable as vectors, with the first reason that applies."""
    return _valid_and_rejected(spark, root)[1].select("point_id", "reason")


def _fit(valid: DataFrame):
    model = pt.fit_kmeans(valid, KMEANS_K, KMEANS_SEED, KMEANS_MAX_ITER)
    return model, pt.model_centers(model)


CENTROIDS_SCHEMA = "cluster int, centroid array<double>, size bigint, sse double"
LABELS_SCHEMA = "point_id bigint, features array<double>, prediction int"


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Centroids of the two-cluster k-means fit, with sizes and SSE (no rows
    when there is no valid point)."""
    valid = _valid(spark, root)
    if valid.isEmpty():
        return spark.createDataFrame([], CENTROIDS_SCHEMA)
    _, centers = _fit(valid)
    return pt.cluster_stats(pt.assign(valid, centers), DIM)


def cluster_points(spark: SparkSession, root: str) -> DataFrame:
    """Every valid point labelled with its k-means cluster."""
    valid = _valid(spark, root)
    if valid.isEmpty():
        return spark.createDataFrame([], LABELS_SCHEMA)
    _, centers = _fit(valid)
    return pt.assign(valid, centers).select("point_id", "features", "prediction")


def cluster_streamed_points(spark: SparkSession, root: str) -> DataFrame:
    """Read the points as a stream, land the valid ones in a table, train
    two-cluster k-means on the drained table and label every landed point."""
    work = scratch_path(spark, "landed-points")
    landed = land_points(stream_table(spark, root, "feature_points"), f"{work}/table", f"{work}/checkpoint", DIM)
    if landed.isEmpty():
        return spark.createDataFrame([], "point_id bigint, prediction int")
    _, centers = _fit(landed)
    return pt.assign(landed, centers).select("point_id", "prediction")


def compare_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """How well two to eight clusters describe the points: per number k, the sum
    of squared distances to the nearest centroid, and the share of the points'
    total spread that the clusters explain (null if there is none)."""
    schema = "k int, sse double, explained double"
    valid = save_table(_valid(spark, root).select("point_id", "features"), "valid-points")
    if valid.isEmpty():
        return spark.createDataFrame([], schema)
    cost = lambda centers: pt.assign(valid, centers).agg(F.sum("sq_distance")).first()[0]
    mean = valid.agg(*[F.avg(F.col("features")[i]) for i in range(DIM)]).first()
    total = cost([list(mean)])
    found = [(k, cost(centers)) for k, centers in sorted(pt.best_centers(valid, list(CLUSTER_COUNTS), DIM).items())]
    return spark.createDataFrame([(k, sse, 1 - sse / total if total else None) for k, sse in found], schema)


def _first_valid(valid: DataFrame, n: int) -> list:
    """The n valid rows with the lowest point_id (a bounded take)."""
    return valid.orderBy("point_id").limit(n).collect()


def kmeans_assign_fixed_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Label each valid point with the nearer of the two lowest-id points."""
    valid = _valid(spark, root)
    centers = [list(r["features"]) for r in _first_valid(valid, 2)]
    if not centers:
        return spark.createDataFrame([], "point_id bigint, prediction int, distance double")
    return (pt.assign(valid, centers)
              .select("point_id", "prediction", F.sqrt("sq_distance").alias("distance")))


def cluster_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """``Vector: [x, y, ...]<TAB>Cluster ID: <n>`` for each labelled point."""
    valid = _valid(spark, root)
    centers = [list(r["features"]) for r in _first_valid(valid, 2)]
    if not centers:
        return spark.createDataFrame([], "point_id bigint, line string")
    return report_lines(pt.assign(valid, centers))


def report_lines(labelled: DataFrame) -> DataFrame:
    """Render ``(point_id, features, prediction)`` rows as report lines, each
    coordinate rounded to 4 decimals in plain notation."""
    coords = F.array_join(F.transform("features", lambda x: plain_decimal(x, 4)), ", ")
    return labelled.select("point_id", F.concat(
        F.lit("Vector: ["), coords, F.lit("]\tCluster ID: "),
        F.col("prediction").cast("string")).alias("line"))


def nearest_points_cosine(spark: SparkSession, root: str) -> DataFrame:
    """The five valid points most similar by cosine to the lowest-id valid
    point with a non-zero norm."""
    valid = _valid(spark, root).where(F.col("norm") > 0)
    query = _first_valid(valid, 1)
    if not query:
        return spark.createDataFrame([], "pos int, point_id bigint, similarity double")
    queries = pd.DataFrame({"query_id": [query[0]["point_id"]], "vector": [list(query[0]["features"])]})
    items = valid.select("point_id", F.col("features").alias("vector"))
    best = pt.top_k_cosine(items, queries, 5, "point_id")
    return best.select("pos", F.col("item_id").alias("point_id"), "similarity")


def approx_nearest_points(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ten nearest neighbours by cosine for the hundred lowest-id
    valid points, in one pass over the points."""
    valid = _valid(spark, root).where(F.col("norm") > 0).select("point_id", F.col("features").alias("vector"))
    queries = pd.DataFrame(_first_valid(valid, 100), columns=["query_id", "vector"])
    if queries.empty:
        return spark.createDataFrame([], "query_id bigint, pos int, point_id bigint, similarity double")
    best = pt.approx_top_k_cosine(valid, queries, 10, "point_id")
    return best.select("query_id", "pos", F.col("item_id").alias("point_id"), "similarity")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over views named like the
# tables.

VALID_POINTS_CTE = """
valid AS (
    SELECT point_id, features,
           sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b)) AS norm
    FROM feature_points
    WHERE features IS NOT NULL AND len(features) = 4
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))))"""

VALIDATE_FEATURE_POINTS_SQL = f"""
WITH {VALID_POINTS_CTE}
SELECT point_id, features, norm FROM valid
"""

QUARANTINE_FEATURE_POINTS_SQL = """
SELECT point_id, reason FROM (
    SELECT point_id,
           CASE WHEN features IS NULL THEN 'null'
                WHEN len(features) = 0 THEN 'empty'
                WHEN len(features) <> 4 THEN 'dimension'
                WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
                WHEN list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
           END AS reason
    FROM feature_points) WHERE reason IS NOT NULL
"""

_ASSIGN_CTE = f"""
{VALID_POINTS_CTE},
centers AS (SELECT features, row_number() OVER (ORDER BY point_id) - 1 AS cluster
            FROM valid ORDER BY point_id LIMIT 2),
dist AS (
    SELECT v.point_id, v.features, c.cluster,
           list_reduce(list_transform(list_zip(v.features, c.features), lambda p: (p[1] - p[2]) * (p[1] - p[2])),
                       lambda a, b: a + b) AS d2
    FROM valid v, centers c),
best AS (
    SELECT point_id, features, arg_min(cluster, (d2, cluster)) AS prediction, min(d2) AS d2
    FROM dist GROUP BY point_id, features)"""

KMEANS_ASSIGN_FIXED_CENTROIDS_SQL = f"""
WITH {_ASSIGN_CTE}
SELECT point_id, CAST(prediction AS INTEGER) AS prediction, sqrt(d2) AS distance FROM best
"""

CLUSTER_REPORT_LINES_SQL = f"""
WITH {_ASSIGN_CTE}
SELECT point_id,
       'Vector: [' || array_to_string(list_transform(features, lambda x:
            regexp_replace(regexp_replace(CAST(CAST(round(x, 4) AS DECIMAL(38, 4)) AS VARCHAR), '0+$', ''),
                           '\\.$', '.0')), ', ')
       || ']' || chr(9) || 'Cluster ID: ' || CAST(prediction AS VARCHAR) AS line
FROM best
"""

NEAREST_POINTS_COSINE_SQL = f"""
WITH {VALID_POINTS_CTE},
nonzero AS (SELECT * FROM valid WHERE norm > 0),
q AS (SELECT point_id, features, norm FROM nonzero ORDER BY point_id LIMIT 1),
scored AS (
    SELECT p.point_id,
           list_reduce(list_transform(list_zip(p.features, q.features), lambda t: t[1] * t[2]), lambda a, b: a + b)
               / (p.norm * q.norm) AS similarity
    FROM nonzero p, q WHERE p.point_id <> q.point_id)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, point_id) AS INTEGER) AS pos, point_id, similarity
FROM scored ORDER BY pos LIMIT 5
"""
