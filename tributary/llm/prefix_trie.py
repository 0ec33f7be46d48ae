"""The trie of conversation openings, with totals of every subtree.

Conversations that begin with the same turns share a node for each of them. A
node is found by a hash of its turns, made of one hash per turn, so nothing
walks along a conversation.

Subtree totals come from a centroid decomposition of the parent edges. Every
node knows the weight of its subtree from the start: the turns at or below it,
over all conversations. In a component, the nodes with more than half of its
weight form a path from its top to the centroid. The centroid is taken out, the
component falls apart into pieces of at most half the weight, and the total
below the centroid is added to the path. So a chain of turns of any length takes
a logarithmic number of rounds, not one a level. Components of bounded weight are
finished inside tasks, many at a time, by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.common import running_count
from tributary.session import save_table

#: Turns, or conversation ids, that share a task within one key.
BLOCK = 4096
#: The most turns of a component that is finished in one task.
COMPONENT_TURNS = 1 << 18
#: Rows gathered before components are finished together.
_GATHERED = 1 << 16
KEY = ["k1", "k2"]
_SUMS = ("leaves", "saved")


def prefix_rows(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv, depth, k1, k2, p1, p2, chars)`` for every turn: the key of the
    turns so far, that of the turns before, and the code points of the text."""
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).where("conv is not null")
    bucket = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 52)))
    rows = running_count(rows, "conv", bucket, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "depth", BLOCK)
    own = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"t{seed}") for seed in (1, 2)]
    rows = save_table(rows.select("conv", "depth", *own, F.char_length("text").cast("long").alias("chars"),
                                  F.floor(F.col("depth") / BLOCK).alias("block")), "hashed-turns")
    # Exclusive or of the turns' hashes: inside blocks, then over the earlier blocks.
    inside = Window.partitionBy("conv", "block").orderBy("depth")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    long = rows.groupBy("conv", "block").agg(F.bit_xor("t1").alias("b1"), F.bit_xor("t2").alias("b2"))
    long = long.select("conv", "block", *[F.bit_xor(f"b{i}").over(earlier).alias(f"b{i}") for i in (1, 2)]).where("block > 0")
    rows = rows.select("*", *[F.bit_xor(f"t{i}").over(inside).alias(f"x{i}") for i in (1, 2)]).join(long, ["conv", "block"], "left")
    key = lambda i: F.col(f"x{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0).cast("long")))
    return rows.select("conv", "depth", key(1).alias("k1"), key(2).alias("k2"), key(1).bitwiseXOR(F.col("t1")).alias("p1"),
                       key(2).bitwiseXOR(F.col("t2")).alias("p2"), "chars")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, whose blocks arrive in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if (k1, k2) != now:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (k1, k2), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    if now:
        yield _digest_rows([(*now, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                      ["k1", "k2", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """Per key, a digest of the conversations that end there. Ids are distinct,
    so a block holds at most ``BLOCK``; a digest takes them in order and
    therefore ends in one task, which reads one row a block."""
    blocks = (rows.groupBy(*KEY, F.floor(F.col("conv") / BLOCK).alias("block"))
                  .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")))
    return blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").mapInArrow(_digests, "k1 long, k2 long, ends_sha256 string")


def finish(parent: np.ndarray, weight: np.ndarray, sums: list[np.ndarray]) -> list[np.ndarray]:
    """Subtree totals of whole components, by centroid decomposition of all of
    them at once.

    Parents come before their children; a top is its own parent. ``weight``
    is that of each subtree. ``sums`` hold each node's own values.
    """
    # A node that stands alone already may come without a weight.
    parent, weight, own, sums = parent.copy(), np.maximum(weight, 1), sums, [s.copy() for s in sums]
    n = len(parent)
    top = _roots(parent.copy())
    live = np.arange(n)
    centre, jump = np.zeros(n, np.int64), np.arange(n)
    while len(live):
        tops = top[live]
        heavy = live[2 * weight[live] > weight[tops]]
        centre[tops] = 0
        np.maximum.at(centre, top[heavy], heavy)
        mid = centre[tops]
        # The piece a node falls into: that of a child of the centroid, or of the old top.
        stop = (live == mid) | (parent[live] == mid) | (live == tops)
        jump[live] = np.where(stop, live, parent[live])
        piece = _roots(jump)[live]
        below = (parent[piece] == mid) & (live != mid)
        path = heavy[heavy != centre[top[heavy]]]
        middle = centre[top[path]]
        for total, value in zip(sums, own):
            under = np.bincount(tops[below], value[live[below]], n).astype(np.int64)
            total[path] += value[middle] + under[top[path]]
            mids = np.unique(mid)
            total[mids] += under[top[mids]]
        weight[path] -= weight[middle]
        parent[piece[below]] = piece[below]
        top[live] = np.where(below, piece, tops)
        live = live[live != mid]
    return sums


def _roots(jump: np.ndarray) -> np.ndarray:
    """Where each node ends up by following ``jump``, in doubling steps."""
    while True:
        further = jump[jump]
        if np.array_equal(further, jump):
            return jump
        jump = further


def _finisher(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`finish` on components that arrive one after another, parents first."""
    held: list[pa.RecordBatch] = []

    def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
        k1, p1, comp, weight, own_leaf, own_saved, leaves, saved = (
            table.column(c).to_numpy() for c in ("k1", "p1", "c1", "weight", "own_leaves", "own_saved", "leaves", "saved"))
        place = np.arange(len(k1))
        # Keys repeat in no component of bounded size, but could across components.
        order = np.argsort(k1, kind="stable")
        parent = order[np.minimum(np.searchsorted(k1[order], p1), max(len(k1) - 1, 0))]
        parent = np.where(k1 == comp, place, parent)
        total = finish(parent, weight, [own_leaf, own_saved])
        yield from pa.table({"k1": k1, "k2": table.column("k2"), "leaves": leaves - own_leaf + total[0],
                             "saved": saved - own_saved + total[1]}).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _GATHERED:
            table = pa.Table.from_batches(held).combine_chunks()
            comp = table.column("c1").to_numpy()
            cut = int(np.flatnonzero(np.concatenate(([True], comp[1:] != comp[:-1])))[-1])
            if cut:
                yield from done(table.slice(0, cut))
            held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield from done(pa.Table.from_batches(held).combine_chunks())


def subtree_totals(nodes: DataFrame, rows: DataFrame, most: int = COMPONENT_TURNS) -> DataFrame:
    """``(k1, k2, leaves, saved)``: the node's ``own_leaves`` and ``own_saved``
    summed over its subtree. ``rows`` tell the key of each conversation at each
    depth, which is how a node finds the piece that it falls into."""
    state = nodes.select(*KEY, "p1", "depth", "conv", "weight", "own_leaves", "own_saved", F.lit(0).cast("long").alias("c1"),
                         F.lit(0).cast("long").alias("c2"), F.col("own_leaves").alias("leaves"), F.col("own_saved").alias("saved"))
    columns, ready = state.columns, []
    lookup = rows.select("conv", F.col("depth").alias("next"), F.col("k1").alias("n1"), F.col("k2").alias("n2"), F.col("p1").alias("q1"), F.col("p2").alias("q2"))
    while True:
        large = state.where("k1 = c1 and k2 = c2").where(F.col("weight") > most).select("c1", "c2", F.col("weight").alias("total"))
        if large.isEmpty():
            break
        state = save_table(state.join(large, ["c1", "c2"], "left"), "trie-components")
        ready.append(state.where("total is null").select(*columns))
        state = state.where("total is not null")
        mid = state.where("2 * weight > total").groupBy("c1", "c2").agg(
            F.max_by(F.struct(*KEY, "depth", "weight", "own_leaves", "own_saved"), "depth").alias("mid"))
        state = (state.join(mid, ["c1", "c2"]).withColumn("next", F.col("mid.depth") + 1)
                      .withColumn("is_mid", (F.col("k1") == F.col("mid.k1")) & (F.col("k2") == F.col("mid.k2"))))
        below = F.coalesce((F.col("depth") >= F.col("next")) & (F.col("q1") == F.col("mid.k1")) & (F.col("q2") == F.col("mid.k2")), F.lit(False))
        state = save_table(state.join(lookup, ["conv", "next"], "left").withColumn("below", below), "trie-pieces")
        under = state.where("below").groupBy("c1", "c2").agg(*[F.sum(f"own_{s}").alias(f"under_{s}") for s in _SUMS])
        state = state.join(under, ["c1", "c2"], "left")
        path = (2 * F.col("weight") > F.col("total")) & ~F.col("is_mid")
        more = lambda s: F.when(F.col("is_mid") | path, F.coalesce(f"under_{s}", F.lit(0))).otherwise(0) + F.when(path, F.col("mid")[f"own_{s}"]).otherwise(0)
        new = {"weight": F.when(F.col("is_mid"), 0).when(path, F.col("weight") - F.col("mid.weight")).otherwise(F.col("weight")),
               "c1": F.when(F.col("is_mid"), F.col("k1")).when(F.col("below"), F.col("n1")).otherwise(F.col("c1")),
               "c2": F.when(F.col("is_mid"), F.col("k2")).when(F.col("below"), F.col("n2")).otherwise(F.col("c2"))}
        new |= {s: F.col(s) + more(s) for s in _SUMS}
        state = save_table(state.select(*[new.get(c, F.col(c)).cast("long").alias(c) for c in columns]), "trie-nodes")
    state = reduce(DataFrame.unionAll, ready, state)
    return (state.repartition("c1", "c2").sortWithinPartitions("c1", "c2", "depth")
                 .mapInArrow(_finisher, "k1 long, k2 long, leaves long, saved long"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text", most: int = COMPONENT_TURNS) -> DataFrame:
    """One row for every different opening, from the empty one at depth 0:
    ``conv_id``, the smallest conversation that begins with it; ``depth``;
    ``parent_conv_id``; ``n_convs``, how many begin with it; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree; ``saved_tokens``, the code
    points that sharing saves in its subtree; and ``ends_sha256``, a digest of
    the ids that end with it.

    Turns are ordered by ``turn`` (null first), then by role and text. A null
    role or text counts as empty; repeated turns each count. Turns without a
    conversation id are left out. ``conversations`` may name ids that have no
    turn. Without any conversation the result is empty. Other columns are
    ignored.
    """
    rows = save_table(prefix_rows(turns, conv_id, turn, role, text), "opening-keys")
    lengths = rows.groupBy("conv").agg(F.max("depth").alias("length"))
    if conversations is not None:
        named = conversations.select(F.col(conv_id).alias("conv"), F.lit(0).cast("long").alias("length")).where("conv is not null")
        lengths = lengths.select("conv", F.col("length").cast("long").alias("length")).unionAll(named).groupBy("conv").agg(F.max("length").alias("length"))
    lengths = save_table(lengths, "conversation-lengths")
    zero = F.lit(0).cast("long")
    starts = lengths.select("conv", *[zero.alias(c) for c in ("depth", "k1", "k2", "p1", "p2", "chars")], "length")
    members = rows.join(lengths, "conv").select(*starts.columns).unionAll(starts)
    nodes = members.groupBy("depth", *KEY).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("p1").alias("p1"), F.max("p2").alias("p2"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), ((F.count(F.lit(1)) - 1) * F.max("chars")).alias("own_saved"))
    nodes = save_table(nodes, "openings")
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = save_table(nodes.withColumn("own_leaves", (F.col("n_children") == 0).cast("long")), "openings")

    parents = nodes.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv").alias("parent"), (F.col("depth") + 1).alias("depth"))
    ends = _ends(members.where("depth = length"))
    return (nodes.join(parents, ["p1", "p2", "depth"], "left").join(subtree_totals(nodes, rows, most), KEY).join(ends, KEY, "left")
                 .select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                         F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                         F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
