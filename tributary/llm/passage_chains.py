"""Passages that repeat across documents, exactly or with small changes.

Every text gives seeds: hashes of runs of ``SEED_WORDS`` words, thinned so that
any shared run of ``SEED_WORDS + SPREAD - 1`` words has one in common. A seed
is matched with the earliest document that holds it and with the nearest one
before, so a passage shared by very many documents yields two matches a document
and seed, never all pairs. The nearest one finds passages whose parts alone stand
in still earlier documents. Matches
between two texts are chained in order, with a cost for gaps; a Fenwick tree
finds the best chain that each match can continue. Each chain is then aligned
word by word to find where its fuzzy passages begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.word_hashes import bounded, hash_words, shingles
from tributary.session import save_table

SEED_WORDS, SPREAD = 8, 12
#: Chaining pays this much for every word skipped on either side.
GAP_COST = 0.1
#: In an alignment a differing word outweighs so many equal ones.
MISMATCH = 2
MIN_WORDS = 50
_PASSAGE = "array<struct<start int, end int, source_start int, equal int>>"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's seeds with every place of each, and a 16-bit code for every
    word."""
    for batch in bounded(batches, "text"):
        words = hash_words(batch.column(1))
        runs = shingles(words, SEED_WORDS, whole_if_short=False)
        # The least hash of every SPREAD neighbours in a text is a seed.
        n = len(runs.hashes)
        least = runs.hashes.copy()
        for k in range(1, SPREAD):
            np.minimum(least[: max(n - k, 0)], runs.hashes[k:], out=least[: max(n - k, 0)])
        seeds, places, counts = [], [], np.zeros(batch.num_rows, np.int64)
        for i in range(batch.num_rows):
            a, b = runs.offsets[i: i + 2]
            if b > a:
                own = runs.hashes[a:b]
                at = np.flatnonzero(np.isin(own, least[a: b - SPREAD + 1] if b - a >= SPREAD else own.min()))
                seeds.append(own[at])
                places.append(at)
                counts[i] = len(at)
        bounds = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        flat = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.zeros(0), kind)
        codes = (words.hashes >> np.uint64(48)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(bounds, flat([s.view(np.int64) for s in seeds], pa.int64())),
             pa.ListArray.from_arrays(bounds, flat(places, pa.int32())),
             pa.array([codes[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])], pa.binary())],
            ["text_key", "seeds", "places", "codes"])


def chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Split matches (x, y) into chains that ascend in both, best first.

    A match adds the new words it covers; reaching it from an earlier one costs
    ``GAP_COST`` a word on either side. That cost splits into a part of each
    match, so the best predecessor is a prefix maximum over y, kept in a
    Fenwick tree while x ascends.
    """
    order = np.lexsort((-y, x))
    xs, ys = x[order].tolist(), y[order].tolist()
    rank = (np.unique(y, return_inverse=True)[1] + 1)[order].tolist()
    size = max(rank, default=0)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, back = [], []
    for i, (a, b, r) in enumerate(zip(xs, ys, rank)):
        best, j = (-np.inf, -1)
        at = r - 1
        while at > 0:
            if tree[at][0] > best:
                best, j = tree[at]
            at &= at - 1
        gain = best - GAP_COST * (a + b)
        if j >= 0 and gain > 0 and xs[j] < a:
            score.append(gain + min(SEED_WORDS, a - xs[j]))
            back.append(j)
        else:
            score.append(float(SEED_WORDS))
            back.append(-1)
        entry = (score[-1] + GAP_COST * (a + b), i)
        at = r
        while at <= size:
            if entry[0] > tree[at][0]:
                tree[at] = entry
            at += at & -at
    used, chains = [False] * len(xs), []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        own = []
        while i >= 0 and not used[i]:
            used[i] = True
            own.append(order[i])
            i = back[i]
        if own:
            chains.append(np.array(own[::-1]))
    return chains


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, end, start in b, equal words) of every aligned stretch of ``a``
    along a chain of matches that has ``MIN_WORDS`` or more.

    Between matches on one diagonal, words are compared in place. Where the
    diagonal changes, the words before the change follow the old one and the
    rest the new one, split where most words agree. A chain may span several
    passages, so stretches are sought until every match lies in one.
    """
    shift = x - y
    turns = np.flatnonzero(np.diff(shift)) + 1
    along = np.empty(len(a), np.int64)
    begin = 0
    for t in turns:
        low, high = x[t - 1] + 1, x[t]
        place = np.arange(low, high)
        hits = [a[place] == b[np.clip(place - shift[s], 0, len(b) - 1)] for s in (t - 1, t)]
        split = low + int(np.argmax(np.concatenate(([0], np.cumsum(hits[0]))) - np.concatenate(([0], np.cumsum(hits[1])))))
        along[begin:split] = shift[t - 1]
        begin = split
    along[begin:] = shift[-1]
    place = np.arange(len(a)) - along
    inside = (place >= 0) & (place < len(b))
    equal = inside & (a == b[np.clip(place, 0, len(b) - 1)])
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -MISMATCH))))
    found: list[tuple[int, int, int, int]] = []
    while len(x):
        # The stretch around the middle of the matches left, between the passages
        # found: from its lowest total before to its highest after.
        middle = int(x[len(x) // 2])
        low = max((e for _, e, _, _ in found if e <= middle), default=0)
        high = min((s for s, _, _, _ in found if s > middle), default=len(a))
        start = middle - int(np.argmin(total[low: middle + 1][::-1]))
        end = middle + int(np.argmax(total[middle: high + 1]))
        if end - start >= MIN_WORDS:
            found.append((start, end, int(place[start]), int(equal[start:end].sum())))
        x = x[(x < start) | (x >= end)]
    return found


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain and align the matches of each pair of texts."""
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            matches = batch.column(2)[i].values
            x, y = (matches.field(k).to_numpy() for k in (0, 1))
            a, b = (np.frombuffer(batch.column(k)[i].as_py(), np.uint16) for k in (3, 4))
            own: list[tuple[int, int, int, int]] = []
            covered = np.zeros(len(a), bool)
            for links in chain(x, y):
                links = links[~covered[x[links]]]
                if len(links):
                    for passage in align(a, b, x[links], y[links]):
                        own.append(passage)
                        covered[passage[0]: passage[1]] = True
            found.append([dict(zip(("start", "end", "source_start", "equal"), p)) for p in sorted(set(own))])
        kind = pa.list_(pa.struct([(k, pa.int32()) for k in ("start", "end", "source_start", "equal")]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["text_key", "source", "passages"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for every passage of ``MIN_WORDS`` words or more that a document
    shares with an earlier one: ``doc_id``, ``start`` and ``end`` (words, end
    exclusive), ``source_id``, ``source_start`` and ``equal_words``.

    The source is the earliest document, by id with null last, that holds the
    passage's seeds, or the nearest one before if that shares a longer passage.
    Two runs of ``SEED_WORDS`` equal words make a passage a candidate. A text that equals an earlier document's is one passage
    of its whole length. Repeats inside one document are not reported. Null,
    empty and short texts have no passages. Other columns are ignored.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).where("text is not null")
    order = F.struct(F.col("id").isNull().alias("absent"), F.col("id").alias("id"), "text_key")
    owners = source.groupBy("text_key").agg(F.min(order).alias("owner"))
    texts = source.select("text_key", "text").mapInArrow(_seeds, "text_key long, seeds array<long>, places array<int>, codes binary")
    texts = texts.where(F.size("seeds") > 0).groupBy("text_key").agg(*[F.any_value(c).alias(c) for c in ("seeds", "places", "codes")])
    texts = save_table(texts.join(owners, "text_key"), "text-seeds")

    # The owner holds the text's key too, so a seed carries it once.
    seeds = texts.select("owner", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        F.col("s.seeds").alias("seed"), F.struct("owner", F.col("s.places").alias("place")).alias("at"))
    holders = Window.partitionBy("seed").orderBy("at")
    before = F.lag("at").over(holders)
    seeds = seeds.select("at", F.first("at").over(holders).alias("first"), F.when(before["owner"] != F.col("at.owner"), before).alias("turn"), "seed")
    # Further places of a seed in one text share the holder before its first.
    seeds = seeds.withColumn("near", F.last("turn", ignorenulls=True).over(holders)).where("at.owner != first.owner")
    matches = (seeds.select("at", F.explode(F.array_distinct(F.array("first", "near"))).alias("held"))
                    .groupBy(F.col("at.owner.text_key").alias("text_key"), F.col("held.owner.text_key").alias("source"))
                    .agg(F.collect_list(F.struct(F.col("at.place").alias("x"), F.col("held.place").alias("y"))).alias("matches")))
    codes = texts.select("text_key", "codes")
    pairs = (matches.where(F.size("matches") > 1).join(codes, "text_key")
                    .join(codes.select(F.col("text_key").alias("source"), F.col("codes").alias("source_codes")), "source"))
    found = pairs.select("text_key", "source", "matches", "codes", "source_codes").mapInArrow(
        _passages, f"text_key long, source long, passages {_PASSAGE}")
    found = found.select("text_key", "source", F.explode("passages").alias("p")).select("text_key", "source", "p.*")

    named = owners.select(F.col("text_key").alias("source"), F.col("owner.id").alias("source_id"))
    # Of passages found with several sources, one inside another is dropped.
    longer = Window.partitionBy("text_key").orderBy("start", F.col("end").desc(), F.col("source_id").asc_nulls_last(), "source_start").rowsBetween(
        Window.unboundedPreceding, -1)
    found = found.join(named, "source").withColumn("reached", F.max("end").over(longer)).where("reached is null or end > reached")
    found = found.select("text_key", "start", "end", "source_id", "source_start", F.col("equal").alias("equal_words"))
    whole = F.floor(F.octet_length("codes") / 2).cast("int")
    copies = texts.where(whole >= MIN_WORDS).select("text_key", "owner", whole.alias("n"))
    rows = source.select(F.col("id").alias("doc_id"), "text_key")
    copied = (rows.join(copies, "text_key").where(~F.col("doc_id").eqNullSafe(F.col("owner.id")))
                  .select("doc_id", F.lit(0).alias("start"), F.col("n").alias("end"), F.col("owner.id").alias("source_id"),
                          F.lit(0).alias("source_start"), F.col("n").alias("equal_words")))
    return rows.join(found, "text_key").drop("text_key").unionAll(copied)
