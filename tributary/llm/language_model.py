"""Score texts with n-gram counts held in log-frequency Bloom filters.

Word and word-pair counts are gathered over all training texts. Pairs enter a
filter once for each level of their count on a logarithmic scale, so a pair's
count is read back by probing level after level until one is missing.
Probabilities mix the pair estimate with the smoothed word estimate.

Frequent words and pairs go to every worker. That part has a proven bound: at
most ``total / cut`` words or pairs can occur ``cut`` times or more, and ``cut``
grows with the corpus to keep that below ``ENTRIES``. Nothing below the cut is
lost: words get their exact counts from a join, and pairs are held in further
filters, one for each range of hashes. Their number grows with the corpus, and
each pair of a text is looked up in the filter of its range. What a batch of
texts asks of a range travels packed in one row, and so does the answer.

A count is read back rounded down. So the estimates of the words that followed
a word add up to at most 1, save for false positives of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.word_hashes import Words, bounded, hash_words, mix
from tributary.session import save_table

#: The most words or pairs that can reach the cut.
ENTRIES = 1 << 22
FILTER_BITS, PROBES = 1 << 27, 6
#: Bytes of text whose counts meet in one task.
BUCKET_BYTES = 16 << 20
END = np.uint64(0x5DEECE66D1234567)
#: ``size`` of the rows that hold the filter of a bucket; their ``gram`` is its number.
FILTER = 3
#: What a packed row asks for: pairs of known words, pairs with a rare word, rare words. RARE rows hold the counts of rare words.
PAIRS, OPEN_PAIRS, WORDS, RARE = range(4)


class LanguageModel(NamedTuple):
    words: np.ndarray      # sorted hashes of the words at or above word_cut
    counts: np.ndarray
    filter: np.ndarray
    cut: int
    word_cut: int          # at most the cut; 1 if all words are here
    total: int
    distinct: int
    pair_weight: float     # of the pair estimate against the word estimate

    @property
    def room(self) -> float:
        """What a word's count is divided by."""
        return self.total + 0.5 * (self.distinct + 1)

    @property
    def odds(self) -> float:
        return self.pair_weight / (1 - self.pair_weight)


def with_ends(words: Words) -> Words:
    """The words of each text followed by an end token."""
    texts = np.arange(len(words.offsets) - 1)
    return Words(np.insert(words.hashes, words.offsets[1:], END), np.append(words.offsets[:-1] + texts, len(words.hashes) + len(texts)))


def word_pairs(words: Words) -> np.ndarray:
    """A hash of every token with the one before it; a text begins after an end."""
    before = np.concatenate(([END], words.hashes[:-1]))
    return mix(before * np.uint64(3) + mix(words.hashes))


def pack(x: np.ndarray) -> bytes:
    """Whole numbers in as many bytes as the largest needs, the lowest bytes of
    all before the next ones: the zeros of small numbers then stand together and compress."""
    width = max((int(x.max()).bit_length() + 7) // 8, 1)
    return bytes([width]) + np.ascontiguousarray(x, np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8)[1:].reshape(data[0], -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :data[0]] = planes.T
    return whole.view(np.uint64).ravel()


def pack_ascending(x: np.ndarray) -> bytes:
    return pack(np.diff(x.astype(np.uint64), prepend=np.uint64(0)))


def unpack_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def _edges(buckets: int) -> np.ndarray:
    """The least hash of every bucket but the first."""
    return (np.arange(1, buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64)


def tagged(pairs: np.ndarray, buckets: int) -> np.ndarray:
    """Pairs by their bucket and the half of the hash that tells them apart in it."""
    bucket = ((pairs >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return bucket << np.uint64(32) | _short(pairs)


def _short(pairs: np.ndarray) -> np.ndarray:
    return pairs & np.uint64(0xFFFFFFFF)


def _counter(buckets: int):
    """Counts of one batch's tokens and pairs, packed by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 16 << 20):
            tokens = with_ends(hash_words(batch.column(0)))
            every = np.arange(1, buckets, dtype=np.uint64) << np.uint64(32)
            for size, grams, edges in ((1, tokens.hashes, _edges(buckets)), (2, tagged(word_pairs(tokens), buckets), every)):
                grams, counts = np.unique(grams, return_counts=True)
                # Sorted hashes fall into buckets by range.
                bounds = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
                grams = grams if size == 1 else _short(grams)
                some = np.flatnonzero(np.diff(bounds))
                cut = lambda x, packed: pa.array([packed(x[bounds[b]: bounds[b + 1]]) for b in some], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), size, np.int32)), pa.array(some, pa.int64()),
                                                  cut(grams, pack_ascending), cut(counts, pack)], ["size", "bucket", "grams", "counts"])

    return run


def _summer(cut: int):
    """Total counts of a bucket: all words, the pairs that reach the cut, and a
    filter of the other pairs with the number of those seen once."""
    def run(table: pa.Table) -> pa.Table:
        join = lambda name, read: np.concatenate([read(x.as_py()) for x in table.column(name)])
        size = table.column("size")[0].as_py()
        grams, counts = join("grams", unpack_ascending), join("counts", unpack)
        if size == 2:
            grams |= np.uint64(table.column("bucket")[0].as_py() << 32)
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        grams, sizes, filters = grams[first], np.full(len(first), size, np.int32), []
        if size == 2:
            below = totals < cut
            entries = int(levels_of(totals[below], 1).sum())
            filters = [build_filter(_short(grams[below]), totals[below], 1, 1 << max(10 * entries, 64).bit_length()).tobytes()]
            grams = np.append(grams[~below], table.column("bucket").to_numpy()[:1].astype(np.uint64))
            totals, sizes = np.append(totals[~below], (totals == 1).sum()), np.append(sizes[~below], np.int32(FILTER))
        return pa.table({"size": sizes, "gram": grams.view(np.int64), "n": totals,
                         "filter": pa.array([None] * (len(grams) - len(filters)) + filters, pa.binary())})

    return run


def count_grams(texts: DataFrame, entries: int = ENTRIES) -> tuple[DataFrame, int, int]:
    """``(size, gram, n, filter)`` over the column ``text``, as :func:`_summer`
    gives them, the cut and the number of buckets."""
    n, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    # A word takes two bytes with its separator, and every text has an end.
    cut, buckets = int((size / 2 + 2 * n) // entries) + 1, int(size // BUCKET_BYTES) + 8
    packed = texts.mapInArrow(_counter(buckets), "size int, bucket long, grams binary, counts binary")
    counts = packed.groupBy("size", "bucket").applyInArrow(_summer(cut), "size int, gram long, n long, filter binary")
    return save_table(counts, "gram-counts"), cut, buckets


def _place(grams: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """The filter bit that one probe of a gram at a level looks at."""
    h = mix(grams + np.uint64(0x9E3779B97F4A7C15 * level % (1 << 64)))
    return ((h + np.uint64(probe) * ((h >> np.uint64(32)) | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def levels_of(counts: np.ndarray, cut: int) -> np.ndarray:
    """1 for counts from the cut to under twice the cut, 2 up to four times, ..."""
    return np.floor(np.log2(counts / cut) + 1e-9).astype(np.int64) + 1


def level_count(levels: np.ndarray, cut: int) -> np.ndarray:
    """The least of the counts that share a level."""
    return cut * 2.0 ** (levels - 1)


def build_filter(grams: np.ndarray, counts: np.ndarray, cut: int, size: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter of ``size`` bits with an entry for each gram and level up to its own."""
    bits = np.zeros(size // 8, np.uint8)
    levels = levels_of(counts, cut) if len(grams) else np.zeros(0, np.int64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for probe in range(PROBES):
            at = _place(grams[levels >= level], level, probe, size)
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return bits


def read_levels(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level each gram was stored with; 0 for one that was not, save for
    rare false positives."""
    levels, left, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
    while len(left):
        level += 1
        for probe in range(PROBES):
            at = _place(grams[left], level, probe, 8 * len(bits))
            left = left[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        levels[left] = level
    return levels


def build_model(counts: DataFrame, cut: int, entries: int = ENTRIES) -> LanguageModel:
    """The part of the counts that goes to every worker: the pairs that reach
    the cut, and rarer words too while they are at most half of ``entries``."""
    words = counts.where("size = 1")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    single = counts.where(F.col("size") == FILTER).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    word_cut, held = cut, 0
    for bits, number in words.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        held += number
        if held > entries // 2:
            break
        word_cut = min(cut, 1 << (bits - 1))
    least = F.when(F.col("size") == 1, word_cut).when(F.col("size") == 2, cut)
    often = counts.where(F.col("n") >= least).select("size", "gram", "n").toArrow()
    size, gram, n = (often.column(c).to_numpy() for c in ("size", "gram", "n"))
    gram = gram.view(np.uint64)
    order = np.argsort(gram[size == 1])
    # Pairs weigh as much as the chance that the next one was seen before, by the share of those seen once.
    weight = min(max(1 - single / max(total, 1), 0.01), 0.9)
    return LanguageModel(gram[size == 1][order], n[size == 1][order], build_filter(gram[size == 2], n[size == 2], cut),
                         cut, word_cut, total, distinct, float(weight))


def _by_bucket(batch: int, kind: int, places: np.ndarray, grams: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Tagged pairs or words, packed by bucket: their ascending places in the
    batch, the pairs or words, and what belongs to each."""
    bucket = (grams if kind in (PAIRS, OPEN_PAIRS) else tagged(grams, buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    bounds = np.concatenate(([0], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))))
    some = np.flatnonzero(np.diff(bounds))
    places, grams, values = places[order], grams[order], values[order]
    grams = grams.astype(np.uint32) if kind in (PAIRS, OPEN_PAIRS) else grams
    cut = lambda x, packed=np.ndarray.tobytes: pa.array([packed(x[bounds[b]: bounds[b + 1]]) for b in some], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(some), batch)), pa.array(some, pa.int64()), pa.array(np.full(len(some), kind, np.int32)),
         cut(places, pack_ascending), cut(grams), cut(values)], ["batch", "bucket", "kind", "places", "grams", "values"])


def _filled(rows: pa.RecordBatch | pa.Table, schema: pa.Schema) -> pa.RecordBatch | pa.Table:
    """``rows`` with all columns of ``schema``, null where they have none."""
    columns = [rows.column(f.name) if f.name in rows.schema.names else pa.nulls(rows.num_rows, f.type) for f in schema]
    return type(rows).from_arrays(columns, schema.names)


def _scorer(shared, buckets: int):
    """One row for each text with what the frequent words and pairs give, and
    packed rows of the pairs and words to look up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            model: LanguageModel = shared.value
            tokens = with_ends(hash_words(batch.column(2)))
            begin, pairs = tokens.offsets[:-1], tagged(word_pairs(tokens), buckets)
            at = np.minimum(np.searchsorted(model.words, tokens.hashes), max(len(model.words) - 1, 0))
            often = model.words[at] == tokens.hashes if len(model.words) else np.zeros(len(at), bool)
            count = np.where(often, model.counts[at] if len(model.words) else 0, 0)
            word = (count + 0.5) / model.room
            before = np.concatenate(([0], count[:-1]))
            before[begin] = count[tokens.offsets[1:] - 1]
            odds = model.odds / word
            both = often & (before > 0)
            # With all words at hand, one that is missing was never seen.
            whole = model.word_cut == 1
            level = np.zeros(len(at), np.int64)
            level[both] = read_levels(model.filter, pairs[both])
            pair = np.where(level > 0, np.minimum(level_count(level, model.cut) / np.maximum(before, 1), 1), 0)
            add = lambda x, where=often: np.add.reduceat(np.where(where, x, 0.0), begin)
            first, own = batch.column(0)[0].as_py(), np.arange(batch.num_rows)
            texts = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(own), first)), pa.array(own), batch.column(1), pa.array(np.diff(tokens.offsets)), pa.array(add(1.0).astype(np.int64)),
                 pa.array(add(np.log10(word), often | whole)), pa.array(add(np.log10(1 + odds * pair))),
                 # Texts pass through the same shuffle, in a group for each batch.
                 pa.array(np.full(len(own), -1 - first))],
                ["batch", "text", "id", "n_tokens", "known", "word_sum", "gain", "bucket"])
            left = both & (level == 0)
            asked = [_by_bucket(first, PAIRS, np.repeat(own, np.diff(tokens.offsets))[left], pairs[left],
                                (odds[left] / before[left]).astype(np.float32), buckets)]
            if not whole:
                # A pair's factor lacks the counts of its rare words, which two bits of its place name.
                left, places = np.flatnonzero(~both), 4 * np.arange(len(at)) + ~often + 2 * (before == 0)
                factor = np.where(often, odds, model.odds * model.room) / np.maximum(before, 1)
                asked.append(_by_bucket(first, OPEN_PAIRS, places[left], pairs[left], factor[left].astype(np.float32), buckets))
                left = np.flatnonzero(~often)
                asked.append(_by_bucket(first, WORDS, left, tokens.hashes[left], np.zeros(len(left), np.uint8), buckets))
            schema = pa.unify_schemas([texts.schema, asked[0].schema])
            yield from (_filled(rows, schema) for rows in [texts, *asked])

    return run


def _rare_words(buckets: int):
    """Words and their counts, packed by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            rows = _by_bucket(0, RARE, np.arange(len(n)), gram, n.astype(np.uint64), buckets)
            yield rows.select(["bucket", "kind", "grams", "values"])

    return run


def _answers(table: pa.Table) -> pa.Table:
    """What one bucket knows of the pairs and words it is asked for, packed by
    batch; a group of texts stays as it is.

    Pairs of known words give their gain for each text, other pairs their factor
    times their count, and words their count. What was never seen is left out.
    """
    schema = pa.schema([f for f in table.schema if f.name not in ("bucket", "grams", "filter")])
    if table.column("bucket")[0].as_py() < 0:
        return table.select(schema.names)
    bits = np.frombuffer(b"".join(x for x in table.column("filter").to_pylist() if x), np.uint8)
    of_kind = lambda kind: table.filter(pc.equal(table.column("kind"), kind))
    join = lambda rows, name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    rare = of_kind(RARE)
    words, counts = join(rare, "grams", np.uint64), join(rare, "values", np.uint64)
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    found = []
    for kind in (PAIRS, OPEN_PAIRS, WORDS):
        asked = of_kind(kind)
        if not len(asked):
            continue
        places = [unpack_ascending(x.as_py()) for x in asked.column("places")]
        row, places = np.repeat(np.arange(len(asked)), [len(x) for x in places]), np.concatenate(places)
        if kind == WORDS:
            grams = join(asked, "grams", np.uint64)
            at = np.minimum(np.searchsorted(words, grams), max(len(words) - 1, 0))
            seen = words[at] == grams if len(words) else np.zeros(len(grams), bool)
            values = counts[at[seen]] if len(words) else counts
        else:
            level = read_levels(bits, join(asked, "grams", np.uint32).astype(np.uint64)) if len(bits) else np.zeros(len(row), np.int64)
            seen = level > 0
            values = join(asked, "values", np.float32)[seen].astype(np.float64) * level_count(level[seen], 1)
        row, places = row[seen], places[seen]
        if not len(row):
            continue
        if kind == PAIRS:
            first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (places[1:] != places[:-1]))))
            row, places, values = row[first], places[first], np.add.reduceat(np.log10(1 + values), first)
        bounds = np.searchsorted(row, np.arange(len(asked) + 1))
        some = np.flatnonzero(np.diff(bounds))
        values = values.astype(np.uint64 if kind == WORDS else np.float32)
        cut = lambda x, packed: pa.array([packed(x[bounds[b]: bounds[b + 1]]) for b in some], pa.binary())
        found.append(_filled(pa.table({
            "batch": asked.column("batch").take(pa.array(some)), "kind": pa.array(np.full(len(some), kind, np.int32)),
            "places": cut(places, pack_ascending), "values": cut(values, pack if kind == WORDS else np.ndarray.tobytes)}), schema))
    return pa.concat_tables(found) if found else schema.empty_table()


def _adder(room: float, whole: bool):
    """The texts of one batch with all that was found for them."""
    def run(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_valid(table.column("text"))).sort_by("text")
        n_tokens, known, word_sum, gain = (texts.column(c).to_numpy().copy() for c in ("n_tokens", "known", "word_sum", "gain"))
        offsets = np.concatenate(([0], np.cumsum(n_tokens)))

        def found(kind: int, read) -> tuple[np.ndarray, np.ndarray]:
            rows = table.filter(pc.equal(table.column("kind"), kind))
            join = lambda name, read, none: np.concatenate([none, *(read(x.as_py()) for x in rows.column(name))])
            return join("places", unpack_ascending, np.zeros(0, np.uint64)).astype(np.int64), join("values", read, np.zeros(0))

        floats = lambda data: np.frombuffer(data, np.float32)
        own, more = found(PAIRS, floats)
        gain += np.bincount(own, more, len(texts))
        if not whole:
            at, n = found(WORDS, unpack)
            own, count = np.searchsorted(offsets, at, "right") - 1, np.zeros(offsets[-1])
            count[at] = n
            known += np.bincount(own, minlength=len(texts))
            word_sum += np.bincount(own, np.log10((n + 0.5) / room), len(texts)) + (n_tokens - known) * np.log10(0.5 / room)
            places, factor = found(OPEN_PAIRS, floats)
            at = places >> 2
            own = np.searchsorted(offsets, at, "right") - 1
            # A text begins after an end, and its own end has the same count.
            before = np.where(at == offsets[own], offsets[own + 1], at) - 1
            word_n, before_n = np.where(places & 1, count[at], np.inf), np.where(places & 2, count[before], np.inf)
            seen = (word_n > 0) & (before_n > 0)
            factor = factor / np.where(places & 1, word_n + 0.5, 1) / np.where(places & 2, np.maximum(before_n, 1), 1)
            gain += np.bincount(own[seen], np.log10(1 + factor[seen]), len(texts))
        return pa.table({"id": texts.column("id"), "n_tokens": n_tokens, "known": known, "word_sum": word_sum, "gain": gain})

    return run


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", entries: int = ENTRIES) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score all: ``doc_id``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the sum of the smoothed log10 probabilities of the words,
    ``score`` that of the mixed model. A null or empty text consists of its end
    alone. Words are told apart by 64-bit hashes. Repeated rows are each
    learned from and returned. Other columns are ignored.
    """
    counts, cut, buckets = count_grams(docs.where(learn).select(F.coalesce(text, F.lit("")).alias("text")), entries)
    model = build_model(counts, cut, entries)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scores = f"id {docs.schema[doc_id].dataType.simpleString()}, n_tokens long, known long, word_sum double, gain double"
    answers = f"batch long, text long, {scores}, kind int, places binary, values binary"
    asked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _scorer(shared, buckets), f"batch long, text long, {scores}, bucket long, kind int, places binary, grams binary, values binary")
    known = counts.where(F.col("size") == FILTER).select(F.col("gram").alias("bucket"), "filter")
    if model.word_cut > 1:
        rare = counts.where((F.col("size") == 1) & (F.col("n") < model.word_cut)).select("gram", "n")
        known = known.unionByName(rare.mapInArrow(_rare_words(buckets), "bucket long, kind int, grams binary, values binary"), allowMissingColumns=True)
    found = asked.unionByName(known, allowMissingColumns=True).groupBy("bucket").applyInArrow(_answers, answers)
    scored = found.groupBy("batch").applyInArrow(_adder(model.room, model.word_cut == 1), scores)
    return scored.select(
        F.col("id").alias("doc_id"), "n_tokens", F.col("known").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        F.col("word_sum").alias("base_score"),
        (F.col("word_sum") + F.col("n_tokens") * float(np.log10(1 - model.pair_weight)) + F.col("gain")).alias("score"))
