"""Follower-graph operators on two DataFrames: vertices ``(id, ...)`` and
edges ``(src, dst)``, where ``src`` follows ``dst``.

Vertices are the distinct endpoints of edges. A few accounts receive a large
share of all follows, so every per-vertex count is a partially aggregated
``groupBy`` and joins rely on adaptive execution to split skewed keys.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import fixed_decimal
from tributary.session import ensure_checkpoint_dir, shuffle_partitions

log = logging.getLogger(__name__)


def vertex_set(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of the edges: ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def latest_profiles(users: DataFrame) -> DataFrame:
    """One current profile per id: the valid line with the highest line_id
    wins whole. Columns: id, attrs, n_attrs, handle, name, line_id."""
    latest = (users.groupBy("id")
                   .agg(F.max(F.struct("line_id", "attrs")).alias("_p"))
                   .select("id", F.col("_p.attrs").alias("attrs"), F.col("_p.line_id").alias("line_id")))
    return latest.select(
        "id", "attrs", F.size("attrs").alias("n_attrs"),
        F.get(F.col("attrs"), 0).alias("handle"), F.get(F.col("attrs"), 1).alias("name"), "line_id")


def merge_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (parsed lines) into a ``current`` profiles table
    keyed by id; the higher line_id wins whole."""
    cols = ["id", "attrs", "line_id"]
    return latest_profiles(current.select(*cols).unionByName(updates.select(*cols)))


def attach_attrs(vertices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every vertex with its profile attributes, or an empty array."""
    return (vertices.join(profiles.select("id", "attrs"), "id", "left")
                    .select("id", F.coalesce("attrs", F.array().cast("array<string>")).alias("attrs")))


def restrict_to_profiles(vertices_with_attrs: DataFrame, edges: DataFrame,
                         n_attrs: int = 2) -> tuple[DataFrame, DataFrame]:
    """Keep vertices with exactly ``n_attrs`` attributes and the edges whose
    two ends are both kept. Kept vertices without edges stay."""
    kept = vertices_with_attrs.where(F.size("attrs") == n_attrs)
    ids = kept.select("id")
    sub_edges = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                      .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, sub_edges


def degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: out_edges, in_edges (repeats counted), following and
    followers (distinct neighbours). Edges are first collapsed to distinct
    pairs with multiplicities, so both counts come from one shuffle per side."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m"))
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("_m").cast("bigint").alias("out_edges"), F.count(F.lit(1)).alias("following"))
    inc = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("_m").cast("bigint").alias("in_edges"), F.count(F.lit(1)).alias("followers"))
    zero = F.lit(0).cast("bigint")
    return (out.join(inc, "id", "full")
               .select("id",
                       F.coalesce("out_edges", zero).alias("out_edges"),
                       F.coalesce("in_edges", zero).alias("in_edges"),
                       F.coalesce("following", zero).alias("following"),
                       F.coalesce("followers", zero).alias("followers")))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct users following each other:
    ``(user_a < user_b)``. One aggregation over edges keyed by the ordered
    pair, no self-join."""
    e = edges.where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (e.groupBy(a.alias("user_a"), b.alias("user_b"))
             .agg(F.max(F.col("src") < F.col("dst")).alias("_fwd"),
                  F.max(F.col("src") > F.col("dst")).alias("_bwd"))
             .where(F.col("_fwd") & F.col("_bwd"))
             .select("user_a", "user_b"))


class PageRankDidNotConverge(RuntimeError):
    pass


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder. The rows are
    persisted first so that the checkpoint job writes them without computing
    them a second time."""
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def _cut_lineage_counting(df: DataFrame, predicate) -> tuple[DataFrame, int]:
    """Reliably checkpoint ``df`` and count its rows matching ``predicate``
    with one action: the count computes every partition of the marked
    checkpoint, which is then written from the persisted rows."""
    df.persist()
    try:
        checkpointed = df.checkpoint(eager=False)
        matching = checkpointed.where(predicate).count()
    finally:
        df.unpersist()
    return checkpointed, matching


@contextmanager
def _session_conf(spark, settings: dict):
    """Apply ``settings`` to the session for the duration of the block."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def delta_pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15,
                   tol: float = 0.001, max_rounds: int = 200,
                   num_partitions: int | None = None, edges_per_split: int = 1_000_000,
                   rows_per_partition: int = 1_000_000) -> DataFrame:
    """PageRank by delta propagation, ranks scaled to sum to the vertex count.

    Every vertex starts with ``rank = delta = reset``. Each round, every
    vertex whose delta exceeds ``tol`` sends ``delta / outdeg`` along each out
    edge (repeated edges count each time); each vertex's new delta is
    ``(1 - reset)`` times what it received and is added to its rank. The loop
    stops after the first round in which nothing is sent and raises
    :class:`PageRankDidNotConverge` past ``max_rounds``.

    Plan, per round only the active vertices' deltas and the messages move:

    * Edges are collapsed to weighted distinct pairs, hash-partitioned by
      ``(src, salt)``, reliably checkpointed once and cached. A source's edges
      are spread over one salt for every ``edges_per_split`` of them, and its
      delta is sent to each, so no source is too large for a task.
    * The vertex state ``(id, outdeg, rank, delta)`` stays hash-partitioned
      by ``id`` with the same partition count as the message aggregation,
      so joining the summed messages back needs no exchange of the state.
    * Messages are summed per ``dst`` with map-side partial aggregation,
      which absorbs heavily followed accounts.
    * The state is checkpointed to the shared folder every round, so lineage
      stays one round long and a lost executor costs at most one round.

    The loop runs with static planning (adaptive execution off) because an
    adaptive plan does not report its output partitioning to a checkpoint,
    which would make every round re-shuffle the state. Instead of adaptive
    coalescing, the partition count is sized once from the data: one
    partition per ``rows_per_partition`` distinct edges, at least two and at
    most the session's shuffle partitions (unless ``num_partitions`` is
    given).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    started = time.perf_counter()
    # Distinct pairs feed the sizing, the edge table and the initial state, so
    # they are computed once.
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m")).persist()
    n_pairs = pairs.count()
    # At least two partitions: with one, Spark plans the state as a single
    # partition that does not line up with the hash-partitioned messages.
    most = max(2, shuffle_partitions(spark))
    n_parts = num_partitions or min(most, max(2, -(-n_pairs // rows_per_partition)))
    splits = (F.floor(F.count(F.lit(1)) / edges_per_split) + 1).cast("int")
    outdeg = pairs.groupBy("src").agg(F.sum("_m").alias("outdeg"), splits.alias("splits"))
    salt = F.pmod(F.xxhash64("dst"), F.col("splits")).cast("int")
    damping = 1.0 - reset
    loop_conf = {"spark.sql.adaptive.enabled": "false",
                 "spark.sql.shuffle.partitions": str(n_parts)}
    with _session_conf(spark, loop_conf):
        keys = ["src", "salt"]
        weighted = pairs.join(outdeg, "src").select(
            "src", "dst", (F.col("_m") / F.col("outdeg")).alias("w"), salt.alias("salt"))
        weighted = _cut_lineage(weighted.repartition(n_parts, *keys)).persist()
        sends = (F.col("delta") > tol) & (F.col("outdeg") > 0)
        state, senders = _cut_lineage_counting(
            vertices.select("id")
                    .join(outdeg.select(F.col("src").alias("id"), "outdeg", "splits"), "id", "left")
                    .select("id", F.coalesce("outdeg", F.lit(0)).cast("bigint").alias("outdeg"), "splits",
                            F.lit(reset).alias("rank"), F.lit(reset).alias("delta"))
                    .repartition(n_parts, "id"), sends)
        log.debug("PageRank: edges and state checkpointed after %.2f s", time.perf_counter() - started)
        try:
            rounds = 0
            while senders > 0:
                rounds += 1
                if rounds > max_rounds:
                    raise PageRankDidNotConverge(f"PageRank still sending after {max_rounds} rounds")
                deltas = state.where(sends).select(F.col("id").alias("src"), "delta",
                                                   F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("salt"))
                received = (deltas.hint("shuffle_hash").join(weighted, keys)
                                  .groupBy("dst").agg(F.sum(F.col("delta") * F.col("w")).alias("_in")))
                delta = F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
                state, senders = _cut_lineage_counting(
                    state.join(received.hint("shuffle_hash"), state["id"] == received["dst"], "left")
                         .select("id", "outdeg", "splits", (F.col("rank") + delta).alias("rank"),
                                 delta.alias("delta")), sends)
                log.debug("PageRank round %d done after %.2f s", rounds, time.perf_counter() - started)
        finally:
            weighted.unpersist()
            pairs.unpersist()
        totals = state.agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n")).first()
    if not totals["n"]:
        return state.select("id", "rank")
    scale = totals["n"] / totals["s"]
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def rank_report(best: DataFrame, kept: DataFrame) -> DataFrame:
    """Attach handle and name to the top-ranked rows (bounded by k)."""
    return (best.join(kept, "id")
                .select("pos", "id", "rank", F.col("attrs")[0].alias("handle"),
                        F.col("attrs")[1].alias("name")))


def ranked_user_lines(top: DataFrame) -> DataFrame:
    """``(<id>,(<rank>,List(<handle>, <name>)))`` with the rank to 6 decimals."""
    return top.select("pos", F.concat(
        F.lit("("), F.col("id").cast("string"), F.lit(",("), fixed_decimal(F.col("rank"), 6),
        F.lit(",List("), F.col("handle"), F.lit(", "), F.col("name"), F.lit(")))")).alias("line"))
