"""Benchmark decontamination: find short test items inside long documents.

MinHash resemblance is useless between a 40-word item and a 20,000-word
document, because the union swamps the overlap. So items are partitioned by
size, and each size class has its own windows over the documents: overlapping
runs of three blocks, long enough to hold any item of the class wherever it
starts and never more than a few times its size. An item becomes a candidate
where one of its MinHash values equals that of a window. Items of up to three
shingles are too short for that and are looked up by the shingles themselves.
Candidates are verified by exact containment: the share of the item's distinct five-word
shingles that occur in the document.

The documents are read once and never shuffled. The items' shingles are sent
to the tasks in blocks of bounded size, one pass over the documents a block,
so a larger benchmark means more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.word_hashes import Words, bounded, hash_words, mix, shingles

#: MinHash functions. A window at most six times as long as the item it holds
#: resembles it by 1/6 at least; all 32 values then differ in under 0.3% of cases,
#: and items span two or more windows' worth of positions.
HASHES = 32
SMALLEST_BLOCK = 8
BLOCK_BYTES = 16 << 20
#: Items of so many distinct shingles or fewer are looked up without MinHash.
FEW_SHINGLES = 3
_SALTS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class ItemIndex(NamedTuple):
    """Items of one block: their distinct shingles and their MinHash values."""

    ids: list
    sizes: np.ndarray
    shingles: np.ndarray          # sorted (shingle, item) pairs
    owners: np.ndarray
    classes: dict[int, list[tuple[np.ndarray, np.ndarray]]]   # per class and function: sorted values, item of each
    few: tuple[np.ndarray, np.ndarray]                        # (shingle, item) pairs of the shortest items, sorted


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _class_of(size: int) -> int:
    """Blocks double in length from class to class; an item is at most two
    blocks long, so three neighbouring blocks hold it wherever it starts."""
    level = 0
    while 2 * (SMALLEST_BLOCK << level) < size:
        level += 1
    return level


def build_index(ids: list, texts: list[str | None]) -> ItemIndex:
    found = shingles(hash_words(pa.array(texts, pa.string())))
    sizes, pairs, owners, classes = np.zeros(len(ids), np.int64), [], [], {}
    for i in range(len(ids)):
        own = np.unique(found.hashes[found.offsets[i]: found.offsets[i + 1]])
        sizes[i] = len(own)
        if len(own):
            pairs.append(own)
            owners.append(np.full(len(own), i))
        if len(own) > FEW_SHINGLES:
            span = found.offsets[i + 1] - found.offsets[i]
            values = [(_short(own) * salt).min() for salt in _SALTS]
            classes.setdefault(_class_of(int(span)), []).append((np.array(values), np.full(HASHES, i)))
    if not pairs:
        return ItemIndex(ids, sizes, np.zeros(0, np.uint64), np.zeros(0, np.int64), {}, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    pairs, owners = np.concatenate(pairs), np.concatenate(owners)
    order = np.argsort(pairs, kind="stable")
    ready = {}
    for level, parts in classes.items():
        values, items = (np.stack(x, axis=1) for x in zip(*parts))
        by = np.argsort(values, axis=1, kind="stable")
        ready[level] = list(zip(np.take_along_axis(values, by, 1), np.take_along_axis(items, by, 1)))
    pairs, owners = pairs[order], owners[order]
    few = sizes[owners] <= FEW_SHINGLES
    return ItemIndex(ids, sizes, pairs, owners, ready, (pairs[few], owners[few]))


def _matches(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (position in ``values``, position in ``sorted_values``) with equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(sorted_values, values, "left")
    hit = np.flatnonzero(sorted_values[np.minimum(low, len(sorted_values) - 1)] == values)
    low = low[hit]
    count = np.searchsorted(sorted_values, values[hit], "right") - low
    at = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
    return np.repeat(hit, count), at


def _candidates(docs: Words, index: ItemIndex) -> set[tuple[int, int]]:
    """(document, item) pairs that share a MinHash value in a window of the
    item's class, or any shingle of one of the shortest items."""
    at, hit = _matches(index.few[0], docs.hashes)
    holder = np.searchsorted(docs.offsets, at, "right") - 1
    found = set(zip(holder.tolist(), index.few[1][hit].tolist()))
    if not len(docs.hashes) or not index.classes:
        return found
    blocks = -(-np.diff(docs.offsets) // SMALLEST_BLOCK)
    owner = np.repeat(np.arange(len(blocks)), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    # One row per position in a block; a document's last shingle fills up its last block.
    at = docs.offsets[owner] + place * SMALLEST_BLOCK
    grid = _short(docs.hashes)[np.minimum(at + np.arange(SMALLEST_BLOCK)[:, None], docs.offsets[owner + 1] - 1)]
    levels = []
    for level in range(max(index.classes) + 1):
        pairs = np.flatnonzero(place % 2 == 0) if level else None
        if level:
            owner, place = owner[pairs], place[pairs] // 2
        levels.append((pairs, owner, [owner[k:] == owner[:-k] for k in (1, 2)]))
    for j, salt in enumerate(_SALTS):
        minima = (grid * salt).min(axis=0)
        for level, (pairs, owner, same) in enumerate(levels):
            if level:
                minima = np.minimum.reduceat(minima, pairs)
            if level in index.classes:
                window = minima.copy()
                for k in (1, 2):
                    np.minimum(window[:-k], minima[k:], out=window[:-k], where=same[k - 1])
                values, items = index.classes[level][j]
                at, hit = _matches(values, window)
                found.update(zip(owner[at].tolist(), items[hit].tolist()))
    return found


def search(texts: pa.Array, index: ItemIndex, threshold: float) -> list[tuple[int, int, float]]:
    """(text, item, containment) for every item held by a text."""
    docs = shingles(hash_words(texts))
    out = []
    wanted: dict[int, set[int]] = {}
    for d, i in _candidates(docs, index):
        wanted.setdefault(d, set()).add(i)
    for d, items in sorted(wanted.items()):
        own = np.unique(docs.hashes[docs.offsets[d]: docs.offsets[d + 1]])
        _, at = _matches(index.shingles, own)
        held = np.bincount(index.owners[at], minlength=len(index.ids))
        out += [(d, i, held[i] / index.sizes[i]) for i in sorted(items) if held[i] >= threshold * index.sizes[i]]
    return out


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """The items, in blocks whose texts take about ``BLOCK_BYTES`` together."""
    items = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row for every document and item where the document's text holds at
    least ``threshold`` of the item's distinct five-word shingles:
    ``doc_id``, ``item_id`` and ``containment``.

    Null or empty texts hold nothing. An item of under five words is found
    where it is the whole text: inside others it would match ordinary prose. Repeated
    documents or items are each reported. Other columns are ignored.
    """
    kinds = docs.schema[doc_id].dataType, items.schema[item_id].dataType
    schema = T.StructType([T.StructField("doc_id", kinds[0]), T.StructField("item_id", kinds[1]),
                           T.StructField("containment", T.DoubleType())])
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = None
    for ids, texts in _item_blocks(items, item_id, item_text):
        part = source.mapInArrow(_reporter(docs.sparkSession.sparkContext.broadcast(build_index(ids, texts)),
                                           threshold, schema), schema)
        found = part if found is None else found.unionAll(part)
    return found


def _reporter(index, threshold: float, schema: T.StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hits = search(batch.column(1), index.value, threshold)
            ids = batch.column(0).take(pa.array([d for d, _, _ in hits], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([index.value.ids[i] for _, i, _ in hits], kinds), pa.array([c for _, _, c in hits], pa.float64())],
                ["doc_id", "item_id", "containment"])

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = to_arrow_type(schema["item_id"].dataType)
    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that :func:`find_items` would report,
    all columns and repeats kept. Documents without text stay."""
    for ids, texts in _item_blocks(items, item_id, item_text):
        docs = docs.mapInArrow(_keeper(docs.sparkSession.sparkContext.broadcast(build_index(ids, texts)),
                                       text, threshold), docs.schema)
    return docs


def _keeper(index, text: str, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text):
            keep = np.ones(batch.num_rows, bool)
            keep[[d for d, _, _ in search(batch.column(batch.schema.get_field_index(text)), index.value, threshold)]] = False
            yield batch.filter(pa.array(keep))

    return run
