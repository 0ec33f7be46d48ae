"""Feature-vector validation, k-means and nearest-neighbour search.

Vectors are ``array<double>`` columns; they become MLlib vectors only at the
MLlib boundary (``array_to_vector``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.vectors import all_finite, literal_vector, norm, squared_distance
from tributary.operators.common import top_k_per_group


def assemble_features(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    """Build an ``array<double>`` feature column from scalar columns, so that
    any table can feed :func:`validate` and the clustering operators."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in columns]))


def invalid_reason(features: Column, dim: int) -> Column:
    """The first reason a features array cannot be used, or null if valid:
    ``null``, ``empty``, ``dimension``, ``null_element``, ``not_finite``."""
    has_null = F.exists(features, lambda x: x.isNull())
    return (F.when(features.isNull(), F.lit("null"))
             .when(F.size(features) == 0, F.lit("empty"))
             .when(F.size(features) != dim, F.lit("dimension"))
             .when(has_null, F.lit("null_element"))
             .when(~all_finite(features), F.lit("not_finite")))


def validate(points: DataFrame, dim: int = 4, vec: str = "features") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid(id..., features, norm), rejected(id..., reason))."""
    reason = invalid_reason(F.col(vec), dim)
    tagged = points.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason").withColumn("norm", norm(F.col(vec), dim))
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, rejected


# ---------------------------------------------------------------- k-means

def fit_kmeans(points: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20,
               vec: str = "features") -> KMeansModel:
    """MLlib k-means (k-means|| start, Euclidean) run until the centres stop
    moving exactly (tolerance 0) or ``max_iter`` rounds.

    Each round broadcasts the k centres and sums points per centre with a
    tree aggregate, so only k partial sums per task reach the driver.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_vec",
                predictionCol="prediction", distanceMeasure="euclidean")
    return km.fit(points.select(array_to_vector(F.col(vec)).alias("_vec")))


#: Points on which the starts of :func:`best_centers` are tried.
SAMPLE_POINTS = 20_000


def _kmeans_pp(x: np.ndarray, k: int, seed: int, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Cost and centres of one fit: k-means++ start (Arthur and Vassilvitskii
    2007), then rounds of assignment and averaging."""
    rng = np.random.default_rng(seed)
    distance = lambda c: ((x - c) ** 2).sum(axis=1)
    centers = [x[rng.integers(len(x))]]
    near = distance(centers[0])
    while len(centers) < k:
        centers.append(x[rng.choice(len(x), p=near / near.sum()) if near.sum() else 0])
        near = np.minimum(near, distance(centers[-1]))
    centers = np.array(centers)
    for _ in range(rounds):
        apart = np.stack([distance(c) for c in centers])
        own = apart.argmin(axis=0)
        moved = np.array([x[own == j].mean(axis=0) if (own == j).any() else centers[j] for j in range(k)])
        if (moved == centers).all():
            break
        centers = moved
    return float(np.stack([distance(c) for c in centers]).min(axis=0).sum()), centers


def best_centers(points: DataFrame, counts: list[int], dim: int, starts: int = 20, rounds: int = 5,
                 vec: str = "features", key: str = "point_id") -> dict[int, list[list[float]]]:
    """For every number of clusters in ``counts``, the centres of the best of
    many k-means fits; a single start can end in a poor division.

    The starts run side by side in tasks, on at most ``SAMPLE_POINTS`` points
    chosen by a hash of ``key``. The best centres of each count then move for
    ``rounds`` rounds over all points.
    """
    spark = points.sparkSession
    x = np.array([r[0] for r in points.orderBy(F.xxhash64(key)).limit(SAMPLE_POINTS).select(vec).collect()], np.float64)

    def fit(batches):
        for tries in batches:
            found = [_kmeans_pp(x, int(k), int(seed)) for k, seed in zip(tries["k"], tries["seed"])]
            yield tries.assign(cost=[c for c, _ in found], centers=[c.tolist() for _, c in found])

    tries = spark.createDataFrame([(k, seed) for seed in range(1, starts + 1) for k in counts], "k int, seed int")
    fits = tries.repartition(len(counts) * 2).mapInPandas(fit, "k int, seed int, cost double, centers array<array<double>>")
    best = {r["k"]: r["centers"] for r in fits.groupBy("k").agg(F.min_by("centers", F.struct("cost", "seed")).alias("centers")).collect()}
    for k, centers in best.items():
        for _ in range(rounds):
            moved = {r["cluster"]: r["centroid"] for r in cluster_stats(assign(points, centers, vec), dim, vec).collect()}
            centers = [moved.get(i, c) for i, c in enumerate(centers)]
        best[k] = centers
    return best


def label_with_saved_model(path: str, points: DataFrame, vec: str = "features") -> DataFrame:
    """Label the rows of another table with a k-means model saved at
    ``path``: adds ``prediction``. Only the k centres travel to the tasks."""
    model = KMeansModel.load(path)
    return assign(points, model_centers(model), vec).drop("sq_distance")


def model_centers(model: KMeansModel) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def nearest_center(vec: Column, centers: list[list[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); a tie goes to the
    lower index. ``centers`` is the small list of k centres."""
    dims = {len(c) for c in centers}
    dim = dims.pop() if len(dims) == 1 else None
    dists = [squared_distance(vec, literal_vector(c), dim) for c in centers]
    best = F.least(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)]) \
        if len(dists) > 1 else F.struct(dists[0].alias("d"), F.lit(0).alias("i"))
    return best["i"].cast("int"), best["d"]


def assign(points: DataFrame, centers: list[list[float]], vec: str = "features") -> DataFrame:
    """Add ``prediction`` (nearest centre) and ``sq_distance``."""
    idx, d2 = nearest_center(F.col(vec), centers)
    return points.withColumn("prediction", idx).withColumn("sq_distance", d2)


def cluster_stats(assigned: DataFrame, dim: int, vec: str = "features") -> DataFrame:
    """Per cluster: centroid (mean of its points), size and SSE against the
    reported centroid. SSE is the sum of squared distances of the points to
    their cluster mean, computed as sum |x|^2 - size * |mean|^2 per
    coordinate, all in one aggregation."""
    sums = [F.sum(F.col(vec)[i]).alias(f"_s{i}") for i in range(dim)]
    sqs = [F.sum(F.col(vec)[i] * F.col(vec)[i]).alias(f"_q{i}") for i in range(dim)]
    agg = assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"), *sums, *sqs)
    means = [F.col(f"_s{i}") / F.col("size") for i in range(dim)]
    sse = sum(F.col(f"_q{i}") - F.col(f"_s{i}") * F.col(f"_s{i}") / F.col("size") for i in range(dim))
    return agg.select(F.col("prediction").alias("cluster"), F.array(*means).alias("centroid"),
                      "size", F.greatest(sse, F.lit(0.0)).alias("sse"))


# ------------------------------------------------------ nearest neighbours

def _unit(matrix: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(matrix, axis=1, keepdims=True)
    n[n == 0] = 1.0
    return matrix / n


def _partition_top_k(query_ids: np.ndarray, query_unit: np.ndarray, k: int, exclude_self: bool):
    """mapInPandas function: per partition, each query's k most similar
    items by cosine (ties with the k-th included, so the exact tie-break can
    happen after the shuffle). Self-contained so that workers need only
    numpy and pandas."""
    def keep_top(df):
        df = df.sort_values(["query_id", "similarity"], ascending=[True, False], kind="stable")
        rank = df.groupby("query_id").cumcount()
        kth = df[rank == k - 1].set_index("query_id")["similarity"]
        floor = df["query_id"].map(kth).fillna(-np.inf)
        return df[df["similarity"] >= floor]

    def score(batches):
        kept = []
        for pdf in batches:
            if pdf.empty:
                continue
            items = np.vstack(pdf["vector"].to_numpy()).astype(np.float64)
            lengths = np.linalg.norm(items, axis=1, keepdims=True)
            lengths[lengths == 0] = 1.0
            item_ids = pdf["item_id"].to_numpy()
            sims = (items / lengths) @ query_unit.T
            if exclude_self:
                sims = np.where(item_ids[:, None] == query_ids[None, :], -np.inf, sims)
            n = sims.shape[0]
            if n > k:
                kth = np.partition(sims, n - k, axis=0)[n - k]
                mask = sims >= kth[None, :]
            else:
                mask = np.ones(sims.shape, dtype=bool)
            r, c = np.nonzero(mask & np.isfinite(sims))
            kept.append(keep_top(pd.DataFrame({"query_id": query_ids[c], "item_id": item_ids[r],
                                               "similarity": sims[r, c]})))
            if len(kept) >= 32:
                kept = [keep_top(pd.concat(kept, ignore_index=True))]
        if kept:
            yield keep_top(pd.concat(kept, ignore_index=True))
    return score


def top_k_cosine(items: DataFrame, queries: pd.DataFrame, k: int, item_key: str,
                 exclude_self: bool = True) -> DataFrame:
    """For each query vector, the k items of highest cosine similarity.

    ``items`` has ``item_key`` and ``vector`` (array<double> or array<float>);
    ``queries`` is a small pandas frame (``query_id``, ``vector``) shipped to
    every task with the function. Each task scores its items against all
    queries with one matrix product per Arrow batch and keeps only its k best
    per query, so the final ranking per query sees k rows per partition.
    With ``exclude_self`` an item whose key equals the query id is skipped.
    Ties at the k-th place go to the lower item key.
    Columns: query_id, pos, item_id, similarity.
    """
    key_type = items.schema[item_key].dataType
    schema = T.StructType([T.StructField("query_id", key_type),
                           T.StructField("item_id", key_type),
                           T.StructField("similarity", T.DoubleType())])
    query_ids = queries["query_id"].to_numpy()
    query_unit = _unit(np.vstack(queries["vector"].to_numpy()).astype(np.float64))
    fn = _partition_top_k(query_ids, query_unit, k, exclude_self)
    scored = (items.select(F.col(item_key).alias("item_id"),
                           F.col("vector").cast("array<double>").alias("vector"))
                   .mapInPandas(fn, schema))
    best = top_k_per_group(scored, ["query_id"], [F.col("similarity").desc(), F.col("item_id").asc()], k)
    return best.select("query_id", "pos", "item_id", "similarity")


def top_k_cosine_blocks(items: DataFrame, queries: DataFrame, k: int, block: int = 2048, exclude_self: bool = True) -> DataFrame:
    """Like :func:`top_k_cosine`, for any number of queries.

    ``items`` has item_id and vector, ``queries`` query_id and vector. Both are
    split by a hash of the id into blocks of about ``block`` rows. Each pair of
    blocks is one group: a matrix product scores it and k items a query remain.
    No vector reaches the driver.
    """
    count = lambda df: df.count() // block + 1
    n_items, n_queries = count(items), count(queries)

    def spread(df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int):
        return (df.withColumn("vector", F.col("vector").cast("array<double>"))
                  .withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int"))
                  .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                  .groupBy("query_block", "item_block"))

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            unit = _unit(np.vstack(asked["vector"].to_numpy()).astype(np.float64))
            found = list(_partition_top_k(asked["query_id"].to_numpy(), unit, k, exclude_self)([held]))
        return found[0] if found else pd.DataFrame(columns=["query_id", "item_id", "similarity"])

    schema = T.StructType([T.StructField("query_id", queries.schema["query_id"].dataType),
                           T.StructField("item_id", items.schema["item_id"].dataType),
                           T.StructField("similarity", T.DoubleType())])
    scored = (spread(queries, "query_id", "query_block", n_queries, "item_block", n_items)
              .cogroup(spread(items, "item_id", "item_block", n_items, "query_block", n_queries))
              .applyInPandas(score, schema))
    best = top_k_per_group(scored, ["query_id"], [F.col("similarity").desc(), F.col("item_id").asc()], k)
    return best.select("query_id", "pos", "item_id", "similarity")


# --------------------------------------------------- random-hyperplane LSH

def approx_top_k_cosine(items: DataFrame, queries: pd.DataFrame, k: int, item_key: str,
                        tables: int = 12, seed: int = 7) -> DataFrame:
    """Approximately the k items of highest cosine for each of a few queries.

    Every vector gets one byte per hash table: its sides of eight random
    hyperplanes (Charikar 2002). Two vectors are as close as their longest
    common prefix in any table. In each batch of items a query is compared,
    exactly, with the items as close as its k-th closest or closer: all full
    matches where there are k, and shorter prefixes where there are not.
    Columns: query_id, pos, item_id, similarity.
    """
    query_ids = queries["query_id"].to_numpy()
    asked = _unit(np.vstack(queries["vector"].to_numpy()).astype(np.float64))
    planes = np.random.default_rng(seed).standard_normal((tables * 8, asked.shape[1]))

    def sides(unit: np.ndarray) -> np.ndarray:
        return np.packbits(unit @ planes.T >= 0, axis=1)

    def compare(batches):
        own = sides(asked)
        for pdf in batches:
            if pdf.empty:
                continue
            held, ids = _unit(np.vstack(pdf["vector"].to_numpy()).astype(np.float64)), pdf["item_id"].to_numpy()
            theirs, apart = sides(held), np.full((len(own), len(held)), 255, np.uint8)
            for t in range(tables):
                # The longer the common prefix, the smaller the difference.
                np.minimum(apart, own[:, t, None] ^ theirs[None, :, t], out=apart)
            apart = np.where(query_ids[:, None] == ids[None, :], 256, apart.astype(np.int16))
            reach = np.partition(apart, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            q, i = np.nonzero((apart <= reach[:, None]) & (apart < 256))
            scores = np.full(apart.shape, -np.inf)
            scores[q, i] = np.einsum("ij,ij->i", asked[q], held[i])
            kth = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            q, i = np.nonzero((scores >= kth[:, None]) & np.isfinite(scores))
            yield pd.DataFrame({"query_id": query_ids[q], "item_id": ids[i], "similarity": scores[q, i]})

    key = items.schema[item_key].dataType
    schema = T.StructType([T.StructField("query_id", key), T.StructField("item_id", key),
                           T.StructField("similarity", T.DoubleType())])
    found = items.select(F.col(item_key).alias("item_id"), "vector").mapInPandas(compare, schema)
    best = top_k_per_group(found, ["query_id"], [F.col("similarity").desc(), F.col("item_id").asc()], k)
    return best.select("query_id", "pos", "item_id", "similarity")
