"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE (a ``tokenizers`` JSON file), B a
``sentencepiece`` BPE with byte fallback. A text is encoded with a leading
space, which B adds by itself. Where a token of A and one of B end at the same
byte, the two are linked and the text is cut; the tokens between two cuts form
a group.

Neither tokenizer joins a word with what follows it, so each batch encodes its
different words once. The merge then advances all texts in lockstep: one vector
holds the next A token of every text, another the next B token. A step moves
whichever ends first, notes a link where both end together, and drops the texts
that are through. Long texts take several places in the vectors, split between
words.

How often each pair of ids is linked is summed over all texts. The frequent
pairs go to every worker. Their number is bounded; links of rarer pairs get
their counts from a join, whose keys are rare and so never hot.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.word_hashes import bounded, hash_spans, text_bytes
from tributary.session import save_table

#: The most pairs whose counts go to every worker.
PAIRS = 1 << 21
#: Bytes of a long text that take one place in the lockstep vectors.
LANE_BYTES = 2048
#: Bytes of text in one batch: a larger one repeats more words, but takes more memory.
BATCH_BYTES = 8 << 20
#: Bytes of words encoded in one call.
CALL_BYTES = 1 << 16
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\0"))
#: Bytes of text whose tokens are merged together, or one text.
GROUP_BYTES = 1 << 20
_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links_a", "links_b")
#: Different pairs that a task counts before it passes them on.
HELD_PAIRS = 1 << 19
#: Bytes of packed links that are unpacked together.
LINK_BYTES = 1 << 20


class Tokenizers(NamedTuple):
    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    sizes_a: np.ndarray
    sizes_b: np.ndarray


def _byte_alphabet() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes bytes: printable
    ones stand for themselves, the rest follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def load_tokenizers(file_a: str, file_b: bytes) -> Tokenizers:
    """The tokenizers from the contents of their files."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(file_a), SentencePieceProcessor(model_proto=file_b)
    a.encode_special_tokens = True
    alphabet = _byte_alphabet()
    vocab = a.get_vocab(with_added_tokens=True)
    bytes_a = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        bytes_a[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
    encode_a = lambda texts: [e.ids for e in a.encode_batch_fast(texts, add_special_tokens=False)]
    encode_b = lambda texts: b.encode([t[1:] for t in texts], num_threads=1)
    sizes = lambda table: np.array([len(x) for x in table])
    return Tokenizers(encode_a, encode_b, bytes_a, bytes_b, sizes(bytes_a), sizes(bytes_b))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts can be cut for both tokenizers, and whether a piece can be
    encoded in a row with others.

    A cut lies before a space that follows a character other than white space
    and has one somewhere behind it. White space beyond ASCII starts with one
    of the bytes C2, E1, E2 and E3, so no cut follows a character with these.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    solid = ~_BLANK[data]
    lead = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    for k in (1, 2):
        solid[k:] &= ~lead[:-k]
    solid &= ~lead
    space = data == 32
    # The end of each run of spaces must be followed by something solid in the same text.
    stops = np.append(np.flatnonzero(space[:-1] & ~space[1:]) + 1, n)
    follows = lambda at: np.where(space[at], stops[np.searchsorted(stops, at, "right")], at)
    at = np.flatnonzero(space[1:] & solid[:-1]) + 1
    behind = follows(at)
    good = (behind < offsets[np.searchsorted(offsets, at, "right")]) & solid[np.minimum(behind, n - 1)]
    begins = np.zeros(n, bool)
    begins[at[good]] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends, behind = np.append(starts[1:], n), follows(starts)
    joinable = solid[ends - 1] & solid[np.minimum(behind, n - 1)] & (behind < ends)
    return starts, joinable


def _encode(words: list[bytes], encode, table: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the words, all encoded in a row, and how many each has; -1
    for a word that its tokens do not spell. If the whole is not spelled, its
    halves are tried apart."""
    text = b"".join(words)
    ids = encode([text.decode()])[0]
    if b"".join([table[i] for i in ids]) == text:
        ids = np.array(ids, np.int64)
        upto = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(w) for w in words]), "right")
        return ids, np.diff(upto, prepend=0)
    if len(words) == 1:
        return np.zeros(0, np.int64), np.array([-1])
    half = len(words) // 2
    parts = _encode(words[:half], encode, table, sizes), _encode(words[half:], encode, table, sizes)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _encode_all(words: list[bytes], joinable: int, encode, table: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_encode`; the first ``joinable`` words are encoded in rows of
    about ``CALL_BYTES``, the others one by one."""
    size = np.cumsum([len(w) for w in words[:joinable]]) // CALL_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), *range(joinable, len(words) + 1)]
    parts = [_encode(words[i:j], encode, table, sizes) for i, j in zip(cuts, cuts[1:]) if j > i]
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2


def _spread(flat: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the words ``which``, one after another, and the bounds of each."""
    size = np.maximum(size, 0)
    first = np.cumsum(size) - size
    bounds = np.concatenate(([0], np.cumsum(size[which])))
    at = np.arange(bounds[-1]) + np.repeat(first[which] - bounds[:-1], size[which])
    return flat[at], bounds


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
             last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (A token, B token) of all texts, merged side by side.

    ``ends`` are the bytes at which tokens end, ascending over the batch. Text
    i starts at ``first_a[i]`` and ``first_b[i]``, and its A tokens end before
    ``last_a[i]``. Both sides of a text end at the same byte.
    """
    a, b, last = first_a.copy(), first_b.copy(), last_a
    links_a, links_b = [], []
    open_ = a < last
    while True:
        if not open_.all():
            a, b, last = a[open_], b[open_], last[open_]
        if not len(a):
            break
        x, y = ends_a[a], ends_b[b]
        both = x == y
        links_a.append(a[both])
        links_b.append(b[both])
        a, b = a + (x <= y), b + (y <= x)
        open_ = a < last
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    links_a, links_b = join(links_a), join(links_b)
    order = np.argsort(links_a)
    return links_a[order], links_b[order]


def _spell(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` as bytes over the whole batch, and where each A
    token's part begins."""
    # A token stands behind all B tokens of earlier groups, and B tokens behind their group's A tokens.
    upto_a, upto_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    place_a = np.arange(len(ids_a)) + np.repeat(np.append(0, upto_b[:-1])[: len(upto_a)], np.diff(upto_a, prepend=0))
    place_b = np.arange(len(ids_b)) + np.repeat(upto_a, np.diff(upto_b, prepend=0))
    ids, mark = (np.empty(len(ids_a) + len(ids_b), kind) for kind in (np.int32, np.uint8))
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark[place_a], mark[place_b] = np.where(cut_a, ord("|"), ord(",")), np.where(cut_b, ord(";"), ord(","))
    digits = len(str(int(ids.max(initial=0))))
    size = np.ones(len(ids), np.int64)
    for k in range(digits):
        size += ids >= (10 ** k if k else 0)
    end = np.cumsum(size)
    out = np.empty(end[-1] if len(end) else 0, np.uint8)
    out[end - 1] = mark
    # Digits from the last to the first; ``end`` is where each id's text ends.
    at, left = end - 2, ids
    while len(at):
        out[at] = left % 10 + 48
        left = left // 10
        more = left > 0
        at, left = at[more] - 1, left[more]
    return out, np.append(end - size, end[-1:] if len(end) else 0)[np.append(place_a, len(ids))]


def align_texts(texts: pa.Array, tools: Tokenizers) -> dict[str, list]:
    """Per text: token, group and link counts, the digest of its groups and its
    links, packed as pairs of ids."""
    data, offsets = text_bytes(texts)
    full = np.flatnonzero(np.diff(offsets) > 0)
    # Each text gets its leading space.
    data = np.insert(data, offsets[full], np.uint8(32))
    offsets = offsets + np.searchsorted(full, np.arange(len(texts) + 1))
    starts, joinable = _pieces(data, offsets)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, one, which = np.unique(hash_spans(data, starts, ends, fold=False), return_index=True, return_inverse=True)
    # Words that can be encoded in a row come first.
    order = np.argsort(~joinable[one], kind="stable")
    one, which = one[order], np.argsort(order)[which]
    raw = data.tobytes()
    words = [raw[i:j] for i, j in zip(starts[one].tolist(), ends[one].tolist())]
    found = [_encode_all(words, int(joinable[one].sum()), *side) for side in
             ((tools.encode_a, tools.bytes_a, tools.sizes_a), (tools.encode_b, tools.bytes_b, tools.sizes_b))]
    fails = (found[0][1] < 0) | (found[1][1] < 0)
    owner = np.searchsorted(offsets, starts, "right") - 1
    bad = np.zeros(len(texts), bool)
    bad[owner[fails[which]]] = True
    sound = ~bad[owner]
    starts, which, owner = starts[sound], which[sound], owner[sound]
    # Tokens take many times the memory of their text, so they are merged for a few texts at a time.
    group = offsets[:-1] // GROUP_BYTES
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(texts))
    parts = []
    for i, j in zip(edges, edges[1:]):
        own = slice(*np.searchsorted(owner, (i, j)))
        parts.append(_align_words(starts[own] - offsets[owner[own]], which[own], owner[own] - i, j - i, found, tools))
    return {c: [x for part in parts for x in part[c]] for c in _COLUMNS}


def _align_words(starts: np.ndarray, which: np.ndarray, owner: np.ndarray, n: int, found: list, tools: Tokenizers) -> dict[str, list]:
    """The alignment of ``n`` texts, given their words: the first byte of each
    in its text, its tokens' place in ``found`` and its text."""
    (ids_a, a), (ids_b, b) = (_spread(*side, which) for side in found)
    ends_a, ends_b = np.cumsum(tools.sizes_a[ids_a]), np.cumsum(tools.sizes_b[ids_b])
    lane = starts // LANE_BYTES
    first = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(lane) != 0)))[: len(starts)])
    link_a, link_b = lockstep(ends_a, ends_b, a[first], b[first], a[np.append(first[1:], len(starts))[: len(first)]])

    cut_a, cut_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    cut_a[link_a] = cut_b[link_b] = True
    spelled, begin = _spell(ids_a, ids_b, cut_a, cut_b)
    spelled = spelled.tobytes()
    bounds = np.searchsorted(owner, np.arange(n + 1))
    bound_a, bound_b = a[bounds], b[bounds]
    bound_links = np.searchsorted(link_a, bound_a)
    kind = id_kind(tools)
    packed = lambda ids: [ids[i:j].astype(kind).tobytes() for i, j in zip(bound_links, bound_links[1:])]
    links = np.diff(bound_links).tolist()
    digests = [hashlib.sha256(spelled[begin[i]: begin[j] - 1]).hexdigest() if j > i else "" for i, j in zip(bound_a, bound_a[1:])]
    return dict(zip(_COLUMNS, (np.diff(bound_a).tolist(), np.diff(bound_b).tolist(), links, links, digests,
                               packed(ids_a[link_a]), packed(ids_b[link_b]))))


def id_kind(tools: Tokenizers) -> type:
    """The narrowest type that holds the ids of both."""
    return np.uint16 if max(len(tools.bytes_a), len(tools.bytes_b)) <= 1 << 16 else np.uint32


def _pairs(a: pa.Array, b: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of a batch as one number each, and the bounds of its texts."""
    flat = [np.frombuffer(b"".join(x.to_pylist()), kind).astype(np.int64) for x in (a, b)]
    size = pc.binary_length(a).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
    return flat[0] << 32 | flat[1], np.concatenate(([0], np.cumsum(size))).astype(np.int64)


def _few_links(batches: Iterator[pa.RecordBatch], links: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the column ``links`` holds about ``LINK_BYTES``, or one row."""
    for batch in batches:
        group = np.cumsum(pc.binary_length(batch.column(links)).to_numpy(zero_copy_only=False)) // LINK_BYTES
        edges = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in zip(edges, edges[1:]))


def _merge(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(at, counts, len(pairs)).astype(np.int64)


def _pair_counter(kind: type):
    """How often each pair is linked in a task's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _few_links(batches, 0):
            found = np.unique(_pairs(batch.column(0), batch.column(1), kind)[0], return_counts=True)
            held = _merge(*(np.concatenate(x) for x in zip(held, found)))
            if len(held[0]) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", "n"])
                held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", "n"])

    return run


def _summer(shared, kind: type):
    """Per text, how many links have the count that is their B id's highest, the
    sum of the counts, and the pairs whose count is not at hand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in _few_links(batches, 6):
            pairs, bounds = _pairs(batch.column(6), batch.column(7), kind)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            has = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total = lambda x: np.diff(np.concatenate(([0], np.cumsum(np.where(has, x[at], 0) if len(known) else np.zeros(len(pairs), np.int64))))[bounds])
            missing = np.flatnonzero(~has)
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, bounds), pa.int32()), pa.array(pairs[missing]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(total(best.astype(np.int64))), pa.array(total(n)), rare, batch.column(8)],
                [*batch.schema.names[:6], "n_best", "count_sum", "rare", "row"])

    return run


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text",
                     most_pairs: int = PAIRS) -> tuple[DataFrame, DataFrame]:
    """``(texts, pairs)``: the alignment of every text, and how often each pair
    of ids is linked over all of them.

    ``texts`` has ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups`` and
    ``n_links``; ``n_best``, the links whose pair is the most frequent one of
    its B id, ties included; ``count_sum``, the counts of all links added up;
    and ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` has ``a_id``, ``b_id``, ``n`` and ``best``.

    Null and empty texts, and those that one of the tokenizers changes, have no
    tokens: counts of zero and an empty digest. Strings of special tokens are
    plain text. Repeated rows each count and are each returned. Other columns
    are ignored. The files are read where this function is called.
    """
    spark = docs.sparkSession
    with open(path_a, encoding="utf-8") as a, open(path_b, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    tools = load_tokenizers(*files.value)
    width, kind = id_kind(tools), docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", BATCH_BYTES):
            found = align_texts(batch.column(1), load_tokenizers(*files.value))
            kinds = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array(x, k) for x, k in zip(found.values(), kinds)], ["doc_id", *found])

    aligned = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links_a binary, links_b binary")
    aligned = save_table(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")

    counts = aligned.select("links_a", "links_b").mapInArrow(_pair_counter(width), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = save_table(counts.withColumn("b_id", F.col("pair").bitwiseAND(0xFFFFFFFF)), "linked-pairs")
    # At most as many rows as B has ids.
    top = counts.groupBy("b_id").agg(F.max("n").alias("top"))
    counts = counts.join(F.broadcast(top), "b_id").select("pair", F.shiftright("pair", 32).alias("a_id"), "b_id", "n", (F.col("n") == F.col("top")).alias("best"))

    least, held = None, 0
    for bits, number in counts.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        held += number
        if held > most_pairs:
            break
        least = 1 << (bits - 1)
    often = counts.where(F.col("n") >= least if least else F.lit(False)).select("pair", "n", "best").orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(often.column(c).to_numpy() for c in ("pair", "n", "best")))
    texts = aligned.mapInArrow(_summer(shared, width), f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                               "n_best long, count_sum long, rare array<long>, row long")
    if held > most_pairs:
        # Pairs below the cut are rare, so no key of this join is hot.
        texts = save_table(texts, "counted-texts")
        more = (texts.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least if least else F.lit(True)), "pair")
                     .groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more")))
        zero = F.lit(0).cast("long")
        texts = (texts.join(more, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", zero))
                      .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", zero)))
    return (texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"),
            counts.select("a_id", "b_id", "n", "best"))
