"""Questions about who is near whom in the follower graph: suggestions,
triangles and distances.

Edges are ``(src, dst)``, where ``src`` follows ``dst``. Repeated edges and
self-follows never count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.common import top_k_per_group
from tributary.session import default_parallelism, save_table

#: Two-step paths that a task forms or counts.
PATHS_PER_TASK = 1_000_000


def follow_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of different users."""
    return edges.select("src", "dst").where("src != dst").distinct()


def suggest(pairs: DataFrame, k: int = 10, paths_per_task: int = PATHS_PER_TASK) -> DataFrame:
    """``(id, pos, suggested, common)``: for every user the ``k`` accounts not
    yet followed that most of the accounts they follow do follow.

    ``pairs`` are distinct follow pairs. All two-step paths u -> v -> c are
    counted. There are far more of them than pairs, so their number sets the
    number of tasks. An account v with too many paths for a task has the longer
    of its two lists, followers or followees, dealt over several, each with a
    copy of the shorter. The paths of a user u meet in one task, which passes on
    only the ``k`` best; a user with too many has the suggested accounts dealt
    over several. Pairs that exist already enter the same aggregation as a mark,
    which saves a join.
    """
    into = pairs.groupBy(F.col("dst").alias("via")).agg(F.count(F.lit(1)).alias("followers"))
    out = pairs.groupBy(F.col("src").alias("via")).agg(F.count(F.lit(1)).alias("followees"))
    parts = F.ceil(F.col("followers") * F.col("followees") / paths_per_task).cast("int")
    middle = save_table(into.join(out, "via").select("via", "followers", "followees", parts.alias("parts")), "middle-accounts")
    # Each pair brings its paths and its mark to the count.
    counts = F.coalesce("followees", F.lit(0)) + 1
    steps = save_table(pairs.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(middle, "via", "left")
                            .select("id", "via", "followers", "followees", "parts", counts.alias("counts")), "first-steps")
    tasks = max(default_parallelism(pairs.sparkSession), math.ceil((steps.agg(F.sum("counts")).first()[0] or 0) / paths_per_task))
    # Several busy users may meet in a task, so each share is small next to what it can hold.
    shares = F.ceil(F.sum("counts") * 8 / paths_per_task).cast("int")
    busy = save_table(steps.groupBy("id").agg(shares.alias("shares")).where("shares > 1"), "busy-users")

    steps = steps.join(busy, "id", "left")
    longer = F.col("followers") >= F.col("followees")
    first = steps.where("parts > 0").select("id", "shares", "via", F.explode(_parts_of("id", longer)).alias("part"))
    second = (pairs.select(F.col("src").alias("via"), F.col("dst").alias("suggested")).join(middle, "via")
                   .select("via", "suggested", F.explode(_parts_of("suggested", ~longer)).alias("part")))
    paths = (first.repartition(tasks, "via", "part").join(second.repartition(tasks, "via", "part"), ["via", "part"])
                  .where("id != suggested").select("id", "shares", "suggested", F.lit(1).alias("path")))
    known = steps.select("id", "shares", F.col("via").alias("suggested"), F.lit(None).cast("int").alias("path"))
    share = F.pmod(F.xxhash64("suggested"), F.coalesce("shares", F.lit(1))).cast("int")
    counted = (paths.unionAll(known).select("id", share.alias("share"), "suggested", "path").repartition(tasks, "id", "share")
                    .groupBy("id", "share", "suggested")
                    .agg(F.count("path").alias("common"), F.count(F.lit(1)).alias("rows")).where("common = rows"))
    best = top_k_per_group(counted, ["id"], [F.col("common").desc(), F.col("suggested").asc()], k)
    return best.select("id", "pos", "suggested", "common")


def _parts_of(user: str, dealt: Column) -> Column:
    """The parts of an account's paths that need ``user``: one if its list is
    ``dealt`` over them, else all."""
    return F.when(dealt, F.array(F.pmod(F.xxhash64(user), "parts").cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))


def hide_latest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(remaining, hidden)`` follow pairs: of every user who follows two
    accounts or more, the pair with the latest first line is hidden."""
    dated = edges.where("src != dst").groupBy("src", "dst").agg(F.min("line_id").alias("line_id"))
    latest = dated.groupBy("src").agg(F.max(F.struct("line_id", "dst")).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hidden = latest.select("src", F.col("last.dst").alias("dst"))
    return dated.select("src", "dst").join(hidden, ["src", "dst"], "left_anti"), hidden


def triangles(edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` for every user with a neighbour.

    Each link points from the end with fewer neighbours to the one with more.
    Then no user has more than the square root of twice the links going out,
    hubs included, so lists of outgoing links stay short. A user sends each
    member of its list the members that come after it. Those that the receiver
    points to as well close a triangle, which is found once.
    """
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    pairs = save_table(pairs, "links")
    degree = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    degree = save_table(degree, "neighbour-counts")
    ends = (pairs.join(degree.select(F.col("id").alias("a"), F.col("neighbours").alias("x")), "a")
                 .join(degree.select(F.col("id").alias("b"), F.col("neighbours").alias("y")), "b")
                 .select(F.struct(F.col("x").alias("n"), F.col("a").alias("id")).alias("a"), F.struct(F.col("y").alias("n"), F.col("b").alias("id")).alias("b")))
    links = ends.select(F.least("a", "b").getField("id").alias("low"), F.greatest("a", "b").alias("high"))
    lists = save_table(links.groupBy("low").agg(F.array_sort(F.collect_list("high")).getField("id").alias("out")), "outgoing-links")
    later = (lists.where(F.size("out") > 1).select("low", "out", F.posexplode("out").alias("pos", "high")).where(F.col("pos") < F.size("out") - 1)
                  .select("low", "high", F.slice("out", F.col("pos") + 2, F.size("out")).alias("later")))
    shared = (later.join(lists.select(F.col("low").alias("high"), "out"), "high")
                   .select("low", "high", F.array_intersect("later", "out").alias("third")).where(F.size("third") > 0))
    # All corners leave in one step, so the lists are sent once.
    corners = shared.select(F.inline(F.concat(F.array(F.struct(F.col("low").alias("id"), F.size("third").alias("n")),
                                                      F.struct(F.col("high").alias("id"), F.size("third").alias("n"))),
                                              F.transform("third", lambda x: F.struct(x.alias("id"), F.lit(1).alias("n"))))))
    found = corners.groupBy("id").agg(F.sum("n").alias("triangles"))
    return degree.join(found, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def hops_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``(id, target, hops)``: the fewest edges on a path from each user to each
    of up to 63 ``targets`` (column ``id``) that the user can reach.

    All targets are searched at once, backwards along the edges. A bit per
    target tells which of them a user has reached, so a round moves one number
    for each newly reached user, summed up before the shuffle. Each round is
    written to the shared folder.
    """
    numbered = targets.select(F.col("id").alias("target"), (F.row_number().over(Window.orderBy("id")) - 1).alias("bit"))
    numbered = save_table(numbered, "search-targets")
    into = save_table(follow_pairs(edges), "follow-pairs")
    fresh = save_table(numbered.select(F.col("target").alias("id"), F.expr("shiftleft(1L, bit)").alias("bits")), "reached")
    reached, rounds, hops = fresh, [], 0
    while not fresh.isEmpty():
        rounds.append(fresh.withColumn("hops", F.lit(hops)))
        next_ = (into.join(fresh.withColumnRenamed("id", "dst"), "dst").groupBy(F.col("src").alias("id")).agg(F.bit_or("bits").alias("bits"))
                     .join(reached.withColumnRenamed("bits", "old"), "id", "left")
                     .select("id", F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("old", F.lit(0).cast("long")))).alias("bits")))
        fresh = save_table(next_.where("bits != 0"), "reached")
        reached = save_table(reached.unionAll(fresh).groupBy("id").agg(F.bit_or("bits").alias("bits")), "reached")
        hops += 1
    found = rounds[0] if rounds else fresh.withColumn("hops", F.lit(0))
    for more in rounds[1:]:
        found = found.unionAll(more)
    return (found.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(62)))).where("shiftright(bits, bit) & 1 = 1")
                 .join(F.broadcast(numbered), "bit").select("id", "target", "hops"))
