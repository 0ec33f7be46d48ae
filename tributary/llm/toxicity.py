"""Toxicity scores from a bidirectional gated recurrent network.

Each word enters the network as a few numbers read from two tables: how much
likelier the word is in toxic texts, and the same for its character runs, so
that unseen forms of a known stem still count. A forward and a backward gated
recurrent unit read overlapping windows of words, attention pools their states
into one vector a window, and a document's score comes from its worst window.
All windows of the whole text are scored. The network is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.training import Adam, fit_in_task, fit_logistic, labelled_sample, sigmoid
from tributary.llm.word_hashes import bounded, byte_values, hash_spans, mix, text_bytes, word_spans

WINDOW, STEP = 24, 16
STATES = 6
INPUTS = 4
TABLE_BITS = 18
RUNS = (3, 4, 5, 6, 7)
#: Labelled documents learned from, at most so many of each label.
SAMPLE = 1500


class ToxicityModel(NamedTuple):
    words: np.ndarray
    runs: np.ndarray
    weights: dict[str, np.ndarray]
    last: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _character_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, table slot) of every run of characters, one length at a time.
    The start of a word counts as a character."""
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(word)) - first[word]
    value = np.where(place == 0, np.uint64(977), byte_values()[data[np.maximum(starts[word] + place - 1, 0)]])
    total = np.zeros(len(word), np.uint64)
    for i in range(max(RUNS)):
        total = total[: len(value) - i] * np.uint64(0x9E3779B97F4A7C15) + value[i:]
        if i + 1 in RUNS:
            inside = np.flatnonzero(place[: len(total)] + i < sizes[word[: len(total)]])
            yield word[inside].astype(np.int32), _slots(total[inside] + np.uint64(i)).astype(np.int32)


def _distinct_words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    starts, ends, offsets = word_spans(data, offsets)
    hashes, at, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    return data, starts[at], ends[at], hashes, which.astype(np.int32), offsets


def _odds_tables(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of toxic against other documents for each slot of a word table
    and a character-run table."""
    data, starts, ends, hashes, which, offsets = _distinct_words(pa.array(texts, pa.string()))
    runs = [np.concatenate(x) for x in zip(*_character_runs(data, starts, ends))] if len(hashes) else [np.zeros(0, np.int64)] * 2
    order = np.argsort(runs[0], kind="stable")
    slots, bounds = runs[1][order], np.searchsorted(runs[0][order], np.arange(len(hashes) + 1))
    words, seen = _slots(hashes), np.zeros((2, 2, 1 << TABLE_BITS), np.float32)
    for i, label in enumerate(toxic):
        own = np.unique(which[offsets[i]: offsets[i + 1]])
        seen[0, int(label), np.unique(words[own])] += 1
        if len(own):
            seen[1, int(label), np.unique(np.concatenate([slots[bounds[w]: bounds[w + 1]] for w in own]))] += 1
    total = np.array([(toxic == 0).sum() + 1, (toxic == 1).sum() + 1], np.float32)
    rate = (seen + 0.3 * total[None, :, None] / total.sum()) / total[None, :, None]
    odds = np.log(rate[:, 1] / rate[:, 0]).astype(np.float32)
    return odds[0], odds[1]


def _word_inputs(texts: pa.Array, words: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of each distinct word, which of them each word is, and text offsets."""
    data, starts, ends, hashes, which, offsets = _distinct_words(texts)
    inputs = np.zeros((len(hashes) + 1, INPUTS), np.float32)
    top, total, count = (np.zeros(len(hashes), np.float32) for _ in range(3))
    if len(hashes):
        for word, slot in _character_runs(data, starts, ends):
            if len(word):
                begin = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
                odds, own = runs[slot], word[begin]
                top[own] = np.maximum(top[own], np.maximum.reduceat(odds, begin))
                total[own] += np.add.reduceat(odds, begin)
                count[own] += np.diff(np.append(begin, len(word)))
        inputs[:-1] = np.column_stack([words[_slots(hashes)], top, total / np.maximum(count, 1), np.ones(len(hashes))]) / 2
    return inputs, which, offsets


def _windows(which: np.ndarray, offsets: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in each overlapping window, and its text. A text without
    words has one blank window."""
    sizes = np.diff(offsets)
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    at = start[:, None] + np.arange(WINDOW)
    return np.append(which, blank)[np.where(at < offsets[owner + 1][:, None], at, len(which))], owner


def _read(x: np.ndarray, w: dict[str, np.ndarray], way: str, keep: bool = False):
    """States of one recurrent unit over x[time, window, input]."""
    h, states, kept = np.zeros((x.shape[1], STATES), np.float32), [], []
    for t in range(len(x)):
        a, u = x[t], h @ w[way + "U"]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (a[:, : 2 * STATES] + u[:, : 2 * STATES]))
        z, r = gates[:, :STATES], gates[:, STATES:]
        n = np.tanh(a[:, 2 * STATES:] + r * u[:, 2 * STATES:])
        if keep:
            kept.append((h, z, r, n, u[:, 2 * STATES:]))
        h = n + z * (h - n)
        states.append(h)
    return np.stack(states), kept


def _forward(inputs: np.ndarray, windows: np.ndarray, w: dict[str, np.ndarray], keep: bool = False):
    """The logit of each window."""
    at = windows.T
    forth, k1 = _read((inputs @ w["fW"] + w["fb"])[at], w, "f", keep)
    back, k2 = _read((inputs @ w["bW"] + w["bb"])[at[::-1]], w, "b", keep)
    states = np.concatenate([forth, back[::-1]], axis=2)
    focus = np.tanh(states @ w["A"])
    weight = np.exp(focus @ w["v"])
    weight /= weight.sum(axis=0)
    pooled = (states * weight[:, :, None]).sum(axis=0)
    return pooled @ w["o"] + w["c"][0], (states, focus, weight, pooled, k1, k2)


def _logits(inputs: np.ndarray, windows: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """The logits of any number of windows, some thousand at a time."""
    return np.concatenate([_forward(inputs, windows[i: i + 2048], w)[0] for i in range(0, len(windows), 2048)])


def _unread(grad: np.ndarray, x: np.ndarray, kept: list, w: dict[str, np.ndarray], way: str, slopes: dict) -> None:
    """Back-propagation through one recurrent unit."""
    carry = np.zeros_like(grad[0])
    W, U, b = np.zeros_like(w[way + "W"]), np.zeros_like(w[way + "U"]), np.zeros_like(w[way + "b"])
    for t in range(len(x) - 1, -1, -1):
        h, z, r, n, un = kept[t]
        g = grad[t] + carry
        gn = g * (1 - z) * (1 - n * n)
        gz, gr = g * (h - n) * z * (1 - z), gn * un * r * (1 - r)
        to_a, to_u = np.hstack([gz, gr, gn]), np.hstack([gz, gr, gn * r])
        W += x[t].T @ to_a
        b += to_a.sum(axis=0)
        U += h.T @ to_u
        carry = g * z + to_u @ w[way + "U"].T
    slopes.update({way + "W": W, way + "U": U, way + "b": b})


def _slopes(inputs: np.ndarray, windows: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    logit, (states, focus, weight, pooled, k1, k2) = _forward(inputs, windows, w, True)
    g = ((sigmoid(logit) - y) / len(y)).astype(np.float32)
    to_pool = g[:, None] * w["o"]
    to_weight = (states * to_pool).sum(axis=2)
    to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
    to_focus = to_score[:, :, None] * w["v"] * (1 - focus * focus)
    to_states = weight[:, :, None] * to_pool + to_focus @ w["A"].T
    slopes = {"o": pooled.T @ g, "c": g.sum(keepdims=True), "v": np.einsum("tw,twk->k", to_score, focus),
              "A": np.einsum("twi,twk->ik", states, to_focus)}
    x = inputs[windows.T]
    _unread(to_states[:, :, :STATES], x, k1, w, "f", slopes)
    _unread(to_states[::-1, :, STATES:], x[::-1], k2, w, "b", slopes)
    return slopes


def _new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    one = {k: v for way in "fb" for k, v in ((way + "W", draw(INPUTS, 3 * STATES)), (way + "U", draw(STATES, 3 * STATES)),
                                             (way + "b", np.zeros(3 * STATES, np.float32)))}
    return one | {"A": draw(2 * STATES, STATES), "v": draw(STATES), "o": draw(2 * STATES), "c": np.zeros(1, np.float32)}


def _worst(logits: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return np.maximum.reduceat(logits, begin), np.diff(np.append(begin, len(owner)))


def fit(sample: pd.DataFrame, steps: int = 600, batch: int = 256, seed: int = 7) -> ToxicityModel | None:
    """Train on ``text`` and ``label``; None unless both labels occur twice.

    The tables are learned from one half of the documents and the network from
    the other, which meets them as it will meet new texts. A toxic document is
    represented by the window with the strongest inputs, then by the one that
    the network itself rates worst; others by their worst and random windows.
    """
    label = sample["label"].to_numpy()
    if min((label == 0).sum(), (label == 1).sum()) < 2:
        return None
    rng = np.random.default_rng(seed)
    turn = np.zeros(len(label), np.int64)
    for v in (0, 1):
        turn[label == v] = np.arange((label == v).sum())
    texts = sample["text"].to_numpy()
    weights = _new_weights(rng)
    adam = Adam(weights, 0.01)
    parts = []
    for half in (0, 1):
        tables = _odds_tables(list(texts[turn % 2 == half]), label[turn % 2 == half])
        rest = turn % 2 != half
        inputs, which, offsets = _word_inputs(pa.array(texts[rest], pa.string()), *tables)
        windows, owner = _windows(which, offsets, len(inputs) - 1)
        parts.append((inputs, windows, owner, label[rest]))
    groups = [None, None]
    for step in range(steps):
        half = step % 2
        inputs, windows, owner, y = parts[half]
        if step % 50 < 2:
            rate = inputs[:, :3].sum(axis=1)[windows].max(axis=1) if step < 100 else _logits(inputs, windows, weights)
            order = np.lexsort((-rate, owner))
            worst = order[np.searchsorted(owner[order], np.arange(len(y)))]
            groups[half] = worst[y == 1], worst[y == 0], np.flatnonzero(y[owner] == 0)
        pick = np.concatenate([rng.choice(g, n) for g, n in zip(groups[half], (batch // 2, batch // 4, batch // 4))])
        adam.step(_slopes(inputs, windows[pick], y[owner[pick]], weights))
    seen = [(_worst(_logits(inputs, windows, weights), owner), y) for inputs, windows, owner, y in parts]
    x = np.concatenate([np.column_stack([top, np.log(n)]) for (top, n), _ in seen])
    last = fit_logistic(x, np.concatenate([y for _, y in seen]), penalty=0.1)
    del parts, inputs, windows, owner, rate, order
    return ToxicityModel(*_odds_tables(list(texts), label), weights, last)


def score_texts(texts: pa.Array, model: ToxicityModel | None) -> np.ndarray:
    """The probability that each text is toxic; 0 for all without a model."""
    if model is None or not len(texts):
        return np.zeros(len(texts))
    inputs, which, offsets = _word_inputs(texts, model.words, model.runs)
    windows, owner = _windows(which, offsets, len(inputs) - 1)
    top, count = _worst(_logits(inputs, windows, model.weights), owner)
    return sigmoid(np.column_stack([top, np.log(count), np.ones(len(top))]) @ model.last)


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", doc_id: str = "doc_id",
          text: str = "text", per_label: int = SAMPLE) -> ToxicityModel | None:
    """A model learned from at most ``per_label`` documents of each label among
    those where ``learn``, a condition on ``labels``, holds."""
    return fit_in_task(labelled_sample(docs, labels, label, learn, per_label, doc_id, text), fit)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, replacing one of that name.

    Null and empty texts are scored as texts without words. Rows are neither
    dropped nor merged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    blank = docs.withColumn(score, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text, 2 << 20):
            found = pa.array(score_texts(batch.column(batch.schema.get_field_index(text)), shared.value), pa.float64())
            yield batch.set_column(batch.schema.get_field_index(score), score, found)

    return blank.mapInArrow(run, blank.schema)
