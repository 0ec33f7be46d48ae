"""Quality rules on repetition within a text, by a suffix array of its words.

All texts of an Arrow batch share one suffix array. A word counts as a
different symbol in every text, so no common prefix reaches across texts. The
array is built by prefix doubling, which sorts again only what is still tied.
Neighbouring suffixes and their longest common prefixes give the intervals of
suffixes that begin alike; each interval is a repeated run of words. The runs
that no longer one contains are the maximal repeats. Their union and the
longest of them decide whether a text repeats itself too much.

Texts are read once, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.word_hashes import bounded, hash_spans, mix, text_bytes, word_spans

#: Shorter runs of words are ordinary phrases, not repeats.
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Limits of the suffix-array rule: the share of a text's characters inside
#: maximal repeats, and the longest repeat against the words of the text.
MAX_COVERED, MAX_LONGEST = 0.3, 0.1
#: A repeat of up to so many words, such as a refrain, is never too long.
ALLOWED_LONGEST = 50

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_chars", "longest_repeat")
_RESULT = ", ".join(f"{c} long" for c in _COUNTS) + ", repeats array<struct<start long, end long>>"


class Repeats(NamedTuple):
    """Maximal repeats of a batch: place and length in words."""

    start: np.ndarray
    length: np.ndarray


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for k = 1, 2, 4, ... each suffix's rank
    by its first k symbols, up to the k that tells all suffixes apart."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    head = np.concatenate(([True], ordered[1:] != ordered[:-1])) if n else np.zeros(0, bool)
    place = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = place
    # Suffixes still tied with a neighbour, by their place in the order.
    tied = np.flatnonzero(~(head & np.append(head[1:], True)))
    ranks, k = [rank], 1
    while len(tied):
        suffix = order[tied]
        own = rank[suffix]
        after = np.where(suffix + k < n, rank[np.minimum(suffix + k, n - 1)], -1)
        by = np.lexsort((after, own))
        suffix, own, after = suffix[by], own[by], after[by]
        order[tied] = suffix
        head = np.concatenate(([True], (own[1:] != own[:-1]) | (after[1:] != after[:-1])))
        rank = rank.copy()
        rank[suffix] = np.maximum.accumulate(np.where(head, tied, 0))
        tied = tied[~(head & np.append(head[1:], True))]
        ranks.append(rank)
        k *= 2
    return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """For every suffix in the order, how many symbols it shares with the one before."""
    n = len(order)
    length = np.zeros(n, np.int64)
    # Few suffixes share WINDOW symbols with a neighbour; the others are left at 0.
    level = min(WINDOW.bit_length() - 1, len(ranks) - 1)
    near = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]]) + 1
    a, b, shared = order[near], order[near - 1], np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < n
        same = inside & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        shared += same << level
    length[near] = shared
    return length


def maximal_repeats(symbols: np.ndarray, least: int = WINDOW) -> Repeats:
    """Runs of ``least`` symbols or more that occur elsewhere too, without
    those inside a longer one. Occurrences may overlap.

    The deepest prefix interval that holds a suffix is the longer of the common
    prefixes with its two neighbours in the order.
    """
    if not len(symbols):
        return Repeats(np.zeros(0, np.int64), np.zeros(0, np.int64))
    order, ranks = suffix_array(symbols)
    shared = common_prefixes(order, ranks)
    length = np.empty(len(order), np.int64)
    length[order] = np.maximum(shared, np.append(shared[1:], 0))
    # A run that begins one symbol after another and ends with it lies inside it.
    inner = np.concatenate(([False], length[1:] == length[:-1] - 1))
    start = np.flatnonzero((length >= least) & ~inner)
    return Repeats(start, length[start])


def _within(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many of the ascending ``places`` each text has."""
    return np.diff(np.searchsorted(places, offsets))


def measure(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """The columns of ``_RESULT`` for every text."""
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words))
    repeats = maximal_repeats(hash_spans(data, starts, ends, fold=False) ^ mix(owner + np.uint64(1)))

    # A code point has one byte that does not continue another.
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.concatenate(([0], np.cumsum(points[ends] - points[starts])))
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, repeats.start, 1)
    np.add.at(covered, repeats.start + repeats.length, -1)
    covered = np.cumsum(covered[:-1]) > 0
    within = np.concatenate(([0], np.cumsum(np.where(covered, np.diff(chars), 0))))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner[repeats.start].astype(np.int64), repeats.length)

    # Lines with a word that equal an earlier one of their text.
    breaks = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    first = first[first < len(data)]
    last = np.append(first[1:], len(data))
    last = np.where(np.isin(last - 1, breaks), last - 1, last)
    worded = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[worded], last[worded]
    line_owner = np.searchsorted(offsets, first, "right") - 1
    lines = hash_spans(data, first, last, fold=False) ^ mix(line_owner.astype(np.uint64) + np.uint64(1))
    fresh = np.sort(np.unique(lines, return_index=True)[1])

    # Spans of the union, cut where a text ends.
    edge = np.concatenate(([False], covered, [False]))
    begins = edge[1:-1] & (~edge[:-2] | np.isin(np.arange(len(covered)), words))
    stops = edge[1:-1] & (~edge[2:] | np.isin(np.arange(1, len(covered) + 1), words))
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    base = words[:-1][owner[begin].astype(np.int64)]
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, words), pa.int32()), pa.StructArray.from_arrays(
        [pa.array(begin - base, pa.int64()), pa.array(stop - base, pa.int64())], ["start", "end"]))
    return {"n_words": np.diff(words), "word_chars": np.diff(chars[words]),
            "n_symbols": _within(offsets, np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))),
            "n_dup_lines": np.bincount(line_owner, minlength=len(texts)) - _within(offsets, first[fresh]),
            "n_repeat_words": _within(words, np.flatnonzero(covered)),
            "covered_chars": np.diff(within[words]), "longest_repeat": longest, "repeats": spans}


def with_repetition(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and, for every text: ``n_words``; ``word_chars``, the code
    points in its words; ``n_symbols``; ``n_dup_lines``, lines with a word that
    equal an earlier one; ``n_repeat_words`` and ``covered_chars``, the words
    inside repeats of ``WINDOW`` words or more and their code points;
    ``longest_repeat`` in words; the spans ``repeats`` (words, end exclusive);
    and the verdicts ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under ``MIN_WORDS`` words or with more
    than ``MAX_REPEATED_PERCENT`` percent of their words in repeats. ``kept``
    also asks that repeats take at most ``MAX_COVERED`` of the characters, and
    that none is longer than both ``ALLOWED_LONGEST`` words and ``MAX_LONGEST``
    of the text. Null and empty texts have no word and fail. Repeated rows are
    each returned. Other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array(x) for x in found.values()], ["doc_id", *found])

    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, {_RESULT}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    varied = ((F.col("covered_chars") <= MAX_COVERED * F.col("word_chars"))
              & (F.col("longest_repeat") <= F.greatest(F.lit(float(ALLOWED_LONGEST)), MAX_LONGEST * F.col("n_words"))))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & varied)
