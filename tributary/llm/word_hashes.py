"""Vectorised hashing of words and word shingles inside Arrow tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ASCII letters count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Hashed words of several texts; text i owns ``[offsets[i], offsets[i+1])``."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=2)
def byte_values(fold: bool = True) -> np.ndarray:
    """A value for every byte; with ``fold``, ASCII letters of either case share one."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        values[65:91] = values[97:123]
    return values


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets in them; a
    null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    size = max(_PIECE, 1 << int(len(data) - 1).bit_length()) if len(data) else _PIECE
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text, a megabyte at a time."""
    data, offsets = text_bytes(texts)
    starts, ends, offsets = word_spans(data, offsets)
    return Words(hash_spans(data, starts, ends), offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and each text's offsets in them."""
    space = _is_space(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    word = ~space
    before = np.concatenate(([False], word[:-1])) if len(word) else word
    starts = np.flatnonzero(word & (first[:-1] | ~before))
    after = np.concatenate((word[1:], [False])) if len(word) else word
    ends = np.flatnonzero(word & (first[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of the given words, in order of their place in ``data``."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + _PIECE, "right")))
        hashes[done:upto] = _hash_piece(data[begin: ends[upto - 1]], starts[done:upto] - begin, ends[done:upto] - begin, fold)
        done = upto
    return hashes


def shingles(words: Words, size: int = SHINGLE_WORDS, whole_if_short: bool = True) -> Words:
    """Hash every run of ``size`` words of each text, in order.

    A text of fewer words gives one shingle of all its words, or none if
    ``whole_if_short`` is off; a text without words gives none.
    """
    hashes, offsets = words
    n = len(hashes)
    lengths = np.diff(offsets)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    first = offsets[:-1][short]
    total = np.zeros(n, np.uint64)
    part = np.zeros(len(short), np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total[: max(n - i, 0)] += hashes[i:] * np.uint64(factor)
        has = lengths[short] > i
        part[has] += hashes[first[has] + i] * np.uint64(factor)
    keep = np.ones(n, bool)
    for i in range(1, size):
        keep[np.maximum(offsets[1:] - i, 0)[lengths >= i]] = False
    counts = np.maximum(lengths - size + 1, 0)
    if whole_if_short:
        total[first] = part
        keep[first] = True
        counts[short] = 1
    return Words(mix(total[keep]), np.concatenate(([0], np.cumsum(counts))))


def bounded(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``text``, or
    one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
