"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

Documents with equal texts are one *text* throughout. MinHash bands put texts
into buckets. Candidates from a bucket are pruned by comparing MinHash values
64 at a time: a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below ``TOLERANCE``. What is left is
verified exactly on the texts.

A group of near copies may be very large, so its pairs are never all formed.
In a few rounds every text is compared with leaders drawn at random in its
buckets, and verified links merge texts into groups. Then, within each bucket, only texts
of different groups still have to be compared, and only those outside the
leader's group are matched with the rest: with whole blocks of a group that
hold a likely partner. So any two texts that share a bucket are either in one
group already or compared. At last the links within each class are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.text_blocks import count_similar, find_links, weight, with_blocks
from tributary.llm.word_hashes import bounded, hash_words, mix, shingles
from tributary.operators.components import connected_components
from tributary.session import save_table

THRESHOLD = 0.8
#: 25 bands of 5 values: two texts of similarity 0.8 share no bucket in 0.005% of cases.
BANDS, ROWS = 25, 5
#: MinHash values compared, of which so many bits each are kept.
HASHES, PLANES = 256, 4
#: Values compared at a time, and the posterior below which a pair is dropped.
STEP, TOLERANCE = 64, 0.001
#: Leaders that a text is compared with in a round, the likeliest of up to 50.
#: The last step compares whatever the rounds leave in different classes.
FIRST_LEADERS, LEADER_ROUNDS = 6, 3
_SALTS = (mix(np.arange(101, 101 + HASHES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

_SKETCH = "text_key long, buckets array<long>, bits array<long>"


def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` for which the similarity still
    reaches ``threshold`` with a probability of ``tolerance`` or more.

    At similarity s, MinHash values agree with probability s, and the few bits
    kept of others by chance; the prior of s is uniform.
    """
    s = (np.arange(2000) + 0.5) / 2000
    same = s + (1 - s) / 2 ** PLANES
    agree = np.log(same), np.log(1 - same)
    for equal in range(compared + 1):
        weight = equal * agree[0] + (compared - equal) * agree[1]
        weight = np.exp(weight - weight.max())
        if weight[s >= threshold].sum() >= tolerance * weight.sum():
            return equal
    return compared


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys and MinHash bits of each text that has a word."""
    for batch in bounded(batches, "text"):
        found = shingles(hash_words(batch.column(1)))
        has = np.flatnonzero(np.diff(found.offsets))
        if not len(has):
            continue
        starts, short = found.offsets[has], (found.hashes >> np.uint64(32)).astype(np.uint32)
        minima = np.stack([np.minimum.reduceat(short * salt, starts) for salt in _SALTS])
        mixed = mix(minima.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64)[:, None] << np.uint64(32)))
        buckets = mix(np.add.reduceat(mixed[: BANDS * ROWS], np.arange(0, BANDS * ROWS, ROWS), axis=0))
        # Bits come from the mixed value: those of a minimum are not uniform enough.
        planes = (mixed[None] >> np.arange(PLANES, dtype=np.uint64)[:, None, None]) & np.uint64(1)
        planes = planes.reshape(PLANES, -1, STEP, len(has)) << np.arange(STEP, dtype=np.uint64)[None, None, :, None]
        words = planes.sum(axis=2, dtype=np.uint64).transpose(1, 0, 2).reshape(-1, len(has))
        lists = lambda x: pa.ListArray.from_arrays(
            pa.array(np.arange(len(has) + 1) * len(x), pa.int32()), pa.array(np.ascontiguousarray(x.T).reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(has)), lists(buckets), lists(words)],
                                         ["text_key", "buckets", "bits"])


def _differing(a: str | Column, b: str | Column, step: int) -> Column:
    """How many of one step's values differ between two arrays of bits."""
    planes = [F.get(a, i).bitwiseXOR(F.get(b, i)) for i in range(step * PLANES, (step + 1) * PLANES)]
    return F.bit_count(reduce(Column.bitwiseOR, planes))


def _likely(a: str | Column, b: str | Column, threshold: float) -> Column:
    """Whether the pair survives every step of the incremental comparison."""
    equal, passed = F.lit(0), F.lit(True)
    for i in range(HASHES // STEP):
        equal = equal + F.lit(STEP) - _differing(a, b, i)
        passed = passed & (equal >= least_matches((i + 1) * STEP, threshold))
    return passed


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose exact similarity reaches the threshold."""
    both = (pairs.join(texts.select(F.col("text_key").alias("a"), F.col("text").alias("text")), "a")
                 .join(texts.select(F.col("text_key").alias("b"), F.col("text").alias("other")), "b")
                 .select("a", "b", "text", "other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(bounded(batches, "text"), "other"):
            one, two = (shingles(hash_words(batch.column(i))) for i in (2, 3))
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x = np.unique(one.hashes[one.offsets[i]: one.offsets[i + 1]])
                y = np.unique(two.hashes[two.offsets[i]: two.offsets[i + 1]])
                common = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                keep[i] = common >= threshold * (len(x) + len(y) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    return both.mapInArrow(run, "a long, b long")


def text_links(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(links, classes, texts)`` of the different texts of ``docs``.

    ``links`` (a, b) are verified pairs that hold every class together;
    ``classes`` (text_key, class_key) covers the linked texts, and ``texts``
    (text_key, text, weight) those and others that were compared. A text's key
    is its 64-bit hash, ``xxhash64(text)``.
    """
    source = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).where("text is not null")
    sketches = save_table(source.mapInArrow(_sketches, _SKETCH), "sketches")
    rows = sketches.select("text_key", F.explode("buckets").alias("bucket"))
    several = rows.groupBy("bucket").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a != b").select("bucket")
    shared = save_table(rows.join(several, "bucket", "left_semi").distinct(), "shared-buckets")
    bits = sketches.groupBy("text_key").agg(F.any_value("bits").alias("bits"), F.any_value("buckets").alias("buckets"))
    shared = save_table(shared.join(bits, "text_key"), "bucket-sketches")
    texts = (source.groupBy("text_key").agg(F.any_value("text").alias("text"))
                   .join(shared.select("text_key").distinct(), "text_key", "left_semi").withColumn("weight", weight("text")))
    texts = save_table(texts, "shared-texts")

    members, links = shared.withColumn("group", F.col("text_key")), None
    for turn in range(LEADER_ROUNDS):
        found = _verified(_leader_pairs(members, turn, threshold), texts, threshold)
        links = save_table(found if links is None else links.unionAll(found), "links")
        members = _open_buckets(shared, links)
    links = save_table(links.unionAll(_remaining_links(members, texts, threshold)), "links")
    classes = connected_components(links, "a", "b").select(F.col("node").alias("text_key"), F.col("component").alias("class_key"))
    return links, classes, texts


def _leader_pairs(members: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Each text with the likeliest of the leaders drawn in its buckets, two a
    bucket, that belong to other groups."""
    leader = F.struct(F.xxhash64(F.lit(turn), "text_key", "bucket").alias("draw"), "text_key", "bits", "group")
    leaders = members.groupBy("bucket").agg(F.array(F.min(leader), F.max(leader)).alias("leaders"))
    apart = sum((_differing("bits", "lead.bits", i) for i in range(HASHES // STEP)), F.lit(0))
    tries = (members.join(leaders, "bucket").select("text_key", "bits", "group", F.explode("leaders").alias("lead"))
                    .where((F.col("group") != F.col("lead.group")) & _likely("bits", "lead.bits", threshold))
                    .groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct(apart.alias("apart"), F.col("lead.text_key").alias("b")))).alias("leads"))
                    .select("text_key", F.explode(F.slice("leads", 1, FIRST_LEADERS)).alias("lead")))
    return tries.select(F.least("text_key", "lead.b").alias("a"), F.greatest("text_key", "lead.b").alias("b")).distinct()


def _open_buckets(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several groups, with their groups."""
    groups = connected_components(links, "a", "b").select(F.col("node").alias("text_key"), F.col("component").alias("group"))
    members = save_table(shared.join(groups, "text_key", "left").withColumn("group", F.coalesce("group", "text_key")), "bucket-members")
    several = members.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("bucket")
    return save_table(members.join(several, "bucket", "left_semi"), "open-buckets")


def _remaining_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between texts that share a bucket but no group. One of the two is
    always outside the group of the bucket's leader; it is compared with each
    block of another group that holds a likely partner. Of several buckets that
    a pair shares, the lowest alone counts."""
    groups = with_blocks(members.select("text_key", "group").distinct().join(texts.select("text_key", "weight"), "text_key"), "group")
    held = save_table(groups.select("text_key", "group", F.xxhash64("group", "block").alias("unit")), "group-blocks")
    leader = F.struct(F.xxhash64("text_key", "bucket").alias("draw"), "group")
    members = members.join(members.groupBy("bucket").agg(F.min(leader)["group"].alias("main")), "bucket")
    outside = members.where("group != main").select("bucket", "text_key", "bits", "buckets", "group")
    blocks = (members.join(held.select("text_key", "unit"), "text_key").groupBy("bucket", F.col("group").alias("into"), "main", "unit")
                     .agg(F.collect_list(F.struct("text_key", "bits", "buckets")).alias("texts")))
    partner = lambda other: (((F.col("into") == F.col("main")) | (F.col("text_key") < other["text_key"]))
                             & _likely("bits", other["bits"], threshold)
                             & (F.array_min(F.array_intersect("buckets", other["buckets"])) == F.col("bucket")))
    asks = outside.join(blocks, "bucket").where((F.col("group") != F.col("into")) & F.exists("texts", partner))
    return find_links(save_table(asks.select("text_key", "group", "unit").distinct(), "open-questions"), held, texts, threshold)


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``links`` and ``similar_to``.

    Documents whose texts are equal, or joined by a chain of pairs with a
    similarity of ``threshold`` or more, have one class, named by its lowest
    document id. ``links`` counts the other texts that the document's text is
    that similar to. ``similar_to`` is the id of a document with one of these
    texts, null if there is none. A text without words is in a class of
    its own, as is a null. A text of under five words is compared as a whole.
    Repeated rows are each returned. Other columns are ignored.
    """
    links, classes, texts = text_links(docs, text, threshold)
    classes = save_table(classes, "text-classes")
    end = lambda one, other: F.struct(F.col(one).alias("text_key"), F.col(other).alias("partner"))
    ends = links.select(F.explode(F.array(end("a", "b"), end("b", "a"))).alias("end")).groupBy("end.text_key").agg(F.min("end.partner").alias("partner"))
    ends = ends.join(count_similar(texts.join(classes, "text_key"), threshold), "text_key")
    worded = F.col(text).rlike(r"[^\x20\x09-\x0D]")
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.when(worded, F.xxhash64(text)).alias("text_key"))
    keyed = (keyed.join(classes.join(ends, "text_key"), "text_key", "left")
                  .select("doc_id", "text_key", F.coalesce("partner", "text_key").alias("partner"), F.coalesce("class_key", "text_key").alias("class_key"),
                          F.coalesce("links", F.lit(0)).alias("links")))
    keyed = save_table(keyed, "document-classes")
    lowest = keyed.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    # A text without links stands as its own partner, which spreads these rows over the join and finds nothing.
    partners = keyed.where("links > 0").groupBy(F.col("text_key").alias("partner")).agg(F.min("doc_id").alias("similar_to"))
    return (keyed.join(lowest, "class_key", "left").join(partners, "partner", "left")
                 .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "links", "similar_to"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document left of each class of
    :func:`near_duplicate_classes`: the one with the lowest id (null last);
    among rows equal in id and text, any one. Documents without words stay.
    """
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    order = F.struct(F.col(doc_id).isNull().alias("absent"), F.col(doc_id).alias("id"))
    one = docs.where(worded).groupBy(F.xxhash64(text).alias("text_key")).agg(F.min_by(row, order).alias("row"), F.min(order).alias("order"))
    _, classes, _ = text_links(docs, text, threshold)
    ids = docs.where(worded).groupBy(F.xxhash64(text).alias("text_key")).agg(F.min(order).alias("order"))
    held = save_table(classes.join(ids, "text_key"), "class-members")
    best = held.groupBy("class_key").agg(F.min(F.struct("order", "text_key")).alias("best"))
    losers = held.join(best, "class_key").where("text_key != best.text_key").select("text_key")
    kept = one.join(losers, "text_key", "left_anti").select(*[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns)])
    return kept.unionAll(docs.where(~worded))
