"""Exact top-k inner products with one KD-tree per shard of vectors.

Each shard's vectors are split at medians into small leaves with tight
bounding boxes. A query visits leaves in the order of the highest score that
their boxes allow, and stops when the next box cannot reach its k-th best
score. Every query first searches one shard, and the k-th score found there
travels with it to the others, where it prunes from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.common import top_k_per_group
from tributary.session import save_table

SHARD_ROWS, BLOCK_QUERIES, LEAF = 4096, 512, 128
_HITS = "query_id long, vec_id long, score long"


class Tree(NamedTuple):
    """Vectors in leaf order, leaf bounds in them, and each leaf's box."""

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Split at the median of the widest dimension until leaves are small."""
    waiting, leaves = [np.arange(len(ids))], []
    while waiting:
        own = waiting.pop()
        spread = np.ptp(vectors[own], axis=0) if len(own) > LEAF else np.zeros(1)
        if spread.size == 0 or spread.max() == 0:
            leaves += [own[i: i + LEAF] for i in range(0, len(own), LEAF)]
            continue
        order = np.argpartition(vectors[own, spread.argmax()], len(own) // 2)
        waiting += [own[order[: len(own) // 2]], own[order[len(own) // 2:]]]
    order = np.concatenate(leaves)
    return Tree(ids[order], vectors[order], np.concatenate(([0], np.cumsum([len(x) for x in leaves]))),
                np.stack([vectors[x].min(axis=0) for x in leaves]), np.stack([vectors[x].max(axis=0) for x in leaves]))


def search(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of the tree that reach ``kth``, as (query
    number, row id, score); a row with the query's id is passed over."""
    reach = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    order = np.argsort(-reach, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    kth, hits = kth.copy(), []
    for turn in range(order.shape[1]):
        leaf = order[:, turn]
        active = np.flatnonzero(reach[np.arange(len(queries)), leaf] >= kth)
        if not len(active):
            break
        for one in np.unique(leaf[active]):
            own = active[leaf[active] == one]
            span = slice(tree.bounds[one], tree.bounds[one + 1])
            scores = queries[own] @ tree.vectors[span].T
            scores[query_ids[own][:, None] == tree.ids[span]] = -np.inf
            q, v = np.nonzero((scores >= kth[own][:, None]) & (scores > -np.inf))
            hits.append((own[q], tree.ids[span][v], scores[q, v]))
            best[own] = -np.partition(-np.hstack([best[own], scores]), k - 1, axis=1)[:, :k]
            kth[own] = np.maximum(kth[own], best[own].min(axis=1))
    if not hits:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    q, v, s = (np.concatenate(x) for x in zip(*hits))
    keep = s >= kth[q]
    q, v, s = q[keep], v[keep], s[keep]
    order = np.lexsort((v, -s, q))
    q, v, s = q[order], v[order], s[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], v[first], s[first]


def _matrix(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = column[row].values
    ids, vectors, kth = (rows.field(i) for i in range(3))
    width = len(vectors[0])
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return ids.to_numpy(zero_copy_only=False), flat, kth.to_numpy(zero_copy_only=False)


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, name = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                if name != (now := (batch.column(0)[i].as_py(), batch.column(1)[i].as_py())):
                    ids, vectors, _ = _matrix(batch.column(2), i)
                    tree, name = build_tree(ids, vectors), now
                ids, queries, kth = _matrix(batch.column(3), i)
                q, v, s = search(tree, ids, queries, kth, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[q], pa.int64()), pa.array(v, pa.int64()), pa.array(s.astype(np.int64))],
                                                 ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding", scale: int = 64) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the
    highest inner product of floor(``scale`` * x): ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows whose id or vector is null, or whose vector is empty or holds a null
    or non-finite component, take no part. Vectors of different lengths are
    never compared. Repeated rows are candidates of their own but one query.
    Scores are exact up to 2^53. Other columns are ignored.
    """
    wide = F.col(embedding).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0)).where(finite)
                   .select(F.col(vec_id).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"),
                           F.size(embedding).alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    rows = save_table(rows, "vectors")
    shards = rows.count() // SHARD_ROWS + 1
    lowest = F.lit(float("-inf"))
    pack = lambda kth: F.collect_list(F.struct("id", "vector", kth.alias("kth")))
    held = rows.groupBy("width", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).alias("shard")).agg(pack(lowest).alias("rows"))
    held = save_table(held, "vector-shards")

    asking = rows.where("asks").select("id", "vector", "width").dropDuplicates(["id"])
    blocks = asking.count() // BLOCK_QUERIES + 1
    asking = asking.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def found(queries: DataFrame, kth: Column, where: Column) -> DataFrame:
        packed = queries.groupBy("width", "block").agg(pack(kth).alias("queries")).withColumn("shard", F.explode(where))
        return held.join(packed, ["width", "shard"]).select("width", "shard", "rows", "queries").mapInArrow(_searcher(k), _HITS)

    home = F.pmod("block", F.lit(shards))
    first = save_table(found(asking, lowest, F.array(home)), "first-hits")
    known = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("least"))
    others = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), F.array(home))
    rest = found(asking.join(known, "id", "left"), F.coalesce("least", lowest), others)
    best = top_k_per_group(first.unionAll(rest), ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank")
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
