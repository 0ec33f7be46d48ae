"""Exact comparison of texts, block against block, inside tasks.

Texts go to blocks of bounded size. A task gets two blocks and counts the
shingles that each text of one shares with each text of the other, so no pair
becomes a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.word_hashes import hash_words, shingles

#: Weight of a block: a text weighs one, and one more for every 8 KB.
BLOCK = 512
_COLUMNS = 4096


def weight(text: str) -> Column:
    return F.lit(1) + F.floor(F.octet_length(text) / 8192)


def with_blocks(texts: DataFrame, owner: str) -> DataFrame:
    """``texts`` (text_key, weight and ``owner``) with the number of ``blocks``
    that their owner's texts are dealt to, and the ``block`` of each."""
    sizes = texts.groupBy(owner).agg(F.ceil(F.sum("weight") / BLOCK).alias("blocks"))
    return texts.join(sizes, owner).withColumn("block", F.pmod(F.xxhash64("text_key", F.lit("block")), "blocks"))


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with its number, and how many it has."""
    found = shingles(hash_words(texts))
    number = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    order = np.lexsort((number, found.hashes))
    hashes, number = found.hashes[order], number[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (number[1:] != number[:-1])
    return hashes[new], number[new], np.bincount(number[new], minlength=len(texts))


def similar(texts: pa.Array, others: pa.Array, threshold: float) -> np.ndarray:
    """A matrix that tells which of ``texts`` have a Jaccard similarity of
    ``threshold`` or more with which of ``others``."""
    one, two = _shingle_sets(texts), _shingle_sets(others)
    both = np.intersect1d(one[0], two[0])
    common = np.zeros((len(texts), len(others)))
    for start in range(0, len(both), _COLUMNS):
        part, sides = both[start: start + _COLUMNS], []
        for hashes, number, sizes in (one, two):
            low, high = np.searchsorted(hashes, part[0]), np.searchsorted(hashes, part[-1], "right")
            place = np.searchsorted(part, hashes[low:high])
            held = part[place] == hashes[low:high]
            side = np.zeros((len(sizes), len(part)), np.float32)
            side[number[low:high][held], place[held]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common >= threshold * (one[2][:, None] + two[2] - common)


def count_similar(texts: DataFrame, threshold: float) -> DataFrame:
    """(text_key, links): how many other texts of its class each text is similar to.

    ``texts`` has the columns text_key, class_key, text and weight. Small
    classes share tasks; the blocks of a large one meet in pairs.
    """
    dealt = with_blocks(texts, "class_key")
    small = dealt.where("blocks = 1").agg(F.sum("weight")).first()[0] or 0
    owner = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("class_key"), F.lit(small // BLOCK + 1))).otherwise(F.col("class_key"))
    meet = dealt.select("text_key", "class_key", "text", "blocks", "block", owner.alias("owner"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    meet = meet.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        sides = [table.filter(pa.array(block == side)) for side in (low, high)]
        keys, classes = ([side[c].to_numpy() for side in sides] for c in ("text_key", "class_key"))
        if low[0] != high[0] and not all(len(k) for k in keys):
            return table.select(["text_key"]).slice(0, 0).append_column("links", pa.array([], pa.int64()))
        hits = similar(*(side["text"].combine_chunks() for side in sides), threshold)
        hits &= (classes[0][:, None] == classes[1]) & (keys[0][:, None] != keys[1])
        links = hits.sum(axis=1)
        if low[0] != high[0]:
            keys, links = [np.concatenate(keys)], np.concatenate((links, hits.sum(axis=0)))
        return pa.table({"text_key": keys[0], "links": links.astype(np.int64)})

    counted = meet.groupBy("blocks", "owner", "low", "high").applyInArrow(run, "text_key long, links long")
    return counted.groupBy("text_key").agg(F.sum("links").alias("links"))


def find_links(asks: DataFrame, held: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Similar texts (a, b) of different groups, at least one for every text of
    ``asks`` and group with such a text in the blocks that it names.

    ``asks`` (text_key, group, unit) names blocks by ``unit``; ``held``
    (text_key, group, unit) lists their texts. Small blocks share tasks, and a
    block that many texts ask for is sent to several.
    """
    weights = texts.select("text_key", "weight")
    held = held.join(asks.select("unit").distinct(), "unit", "left_semi")
    tiles = (held.join(weights, "text_key").agg(F.sum("weight")).first()[0] or 0) // BLOCK + 1
    tile = F.pmod("unit", F.lit(tiles)).alias("tile")
    asks = asks.select("text_key", "group", tile).distinct()
    parts = asks.join(weights, "text_key").groupBy("tile").agg(F.ceil(F.sum("weight") / BLOCK).alias("parts"))
    asks = asks.join(parts, "tile").select("text_key", "group", "tile", F.pmod(F.xxhash64("text_key", F.lit("part")), "parts").alias("part"),
                                           F.lit(True).alias("asks"))
    held = held.select("text_key", "group", tile).join(parts, "tile").select(
        "text_key", "group", "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"))

    def run(table: pa.Table) -> pa.Table:
        asking = table["asks"].to_numpy()
        sides = [table.filter(pa.array(side)).combine_chunks() for side in (asking, ~asking)]
        if not all(side.num_rows for side in sides):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        keys, groups = ([side[c].to_numpy() for side in sides] for c in ("text_key", "group"))
        hits = similar(*(side["text"].combine_chunks() for side in sides), threshold)
        one, two = np.nonzero(hits & (groups[0][:, None] != groups[1]))
        # One link joins a text to a group.
        _, first = np.unique(np.stack((one, groups[1][two])), axis=1, return_index=True)
        a, b = keys[0][one[first]], keys[1][two[first]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    rows = asks.unionAll(held).join(texts.select("text_key", "text"), "text_key")
    return rows.groupBy("tile", "part").applyInArrow(run, "a long, b long")
