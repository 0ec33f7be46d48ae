"""Mix document sources to target weights by Sainte-Laguë apportionment.

All words are dealt out as blocks of equal length. Sources receive blocks by
the highest quotients of their targets, then each source's blocks are dealt to
its shards the same way, and every shard takes that many blocks from its
documents in a seeded order. Shards hold about ``SHARD_WORDS`` words, so even
a source with most of the words is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import save_table

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
#: No source, and no document, is taken more often than this.
REPEATS = 3


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``weight`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn. Their
    targets share all words by weight, but stop at ``REPEATS`` times the
    source's size; what is left over is shared again by weight. With sources
    sorted by the level at which they reach that limit, the final level is the
    highest of those that each prefix of full sources leaves to the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(w) for w in weights])
    limit = (F.col("source_size") * REPEATS).cast("double")
    table = sizes.withColumn("weight", F.get(listed, place % len(weights))).withColumn("limit", limit)
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(onward))
    return (table.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
                 .drop("limit", "level"))


def apportion(rows: DataFrame, group: str, share: str, seats: str, out: str) -> DataFrame:
    """Adds ``out``: how many of its group's ``seats`` each row gets, by the
    highest quotients share / 1, share / 3, share / 5, ... (Sainte-Laguë).

    Two divisors, one surely too large and one surely too small, bound every
    row's seats from both sides. Only the seats between them, at most about
    two a row, are ranked. Rows are told apart by all their columns.
    """
    own = Window.partitionBy(group)
    count, total = F.count(F.lit(1)).over(own), F.sum(share).over(own)
    even = F.when(total > 0, F.col(share) / total).otherwise(0.0)
    bound = lambda change: F.floor(even * F.greatest(F.col(seats) + change * count / 2, F.lit(0)) + 0.5)
    sided = rows.withColumns({"_low": bound(-1), "_high": bound(1)}).withColumn("_left", F.col(seats) - F.sum("_low").over(own))
    order = Window.partitionBy(group).orderBy(F.desc("_quotient"), *[F.col(c).asc_nulls_last() for c in rows.columns])
    extra = (sided.withColumn("_seat", F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high")))))
                  .withColumn("_quotient", F.when(F.col("_seat").isNotNull(), F.col(share) / (2 * F.col("_seat") - 1)).otherwise(-1.0))
                  .withColumn("_won", (F.col("_seat").isNotNull() & (F.row_number().over(order) <= F.col("_left"))).cast("long")))
    return extra.groupBy(*rows.columns).agg((F.first("_low") + F.sum("_won")).cast("long").alias(out))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``taken``.

    Within a shard the blocks are taken in whole passes over the documents and
    one partial pass in seeded order, so at most one document a shard is cut.
    The same seed and documents give the same mix. Null sources form a source;
    null and empty texts have size 0 and are taken 0 times; repeated rows
    count as documents of their own. Other columns are ignored.
    """
    sized = save_table(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")),
                       "document-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = (sources.withColumn("all", F.lit(1))
                      .withColumn("blocks", F.round(F.sum("source_size").over(Window.partitionBy("all")) / BLOCK_WORDS).cast("long")))
    sources = save_table(apportion(sources, "all", "target", "blocks", "quota"), "source-quotas")

    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    known = sources.select(F.col("source").alias("name"), "source_size", "target", "quota")
    dealt = (sized.join(known, F.col("source").eqNullSafe(F.col("name")))
                  .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
                  .withColumn("shard", F.xxhash64("name", F.pmod("turn", shards))))
    held = dealt.groupBy("name", "shard", "quota").agg(F.sum("size").alias("shard_size"))
    held = (apportion(held.withColumn("of", F.xxhash64("name")), "of", "shard_size", "quota", "part")
            .withColumn("pieces", F.greatest(F.round(F.col("shard_size") / BLOCK_WORDS), F.lit(1)).cast("long"))
            .withColumn("part", F.least("part", REPEATS * F.col("pieces")))
            .select(F.col("shard").alias("of_shard"), F.floor(F.col("part") / F.col("pieces")).alias("passes"),
                    F.floor(F.col("part") % F.col("pieces") * F.col("shard_size") / F.col("pieces")).alias("rest")))
    order = Window.partitionBy("shard").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    last = F.greatest(F.least(F.col("rest") - F.col("before"), "size"), F.lit(0))
    return (placed.join(held, F.col("shard") == F.col("of_shard"))
                  .select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + last).cast("long").alias("taken")))
