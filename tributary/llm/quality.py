"""Text quality from a byte-level convolutional network.

Every text is cut into overlapping chunks of bytes that together cover all of
it. Learned filters slide over each chunk; the highest response of every
filter describes the chunk, and a small dense layer turns it into a logit. The
mean over the chunks gives the document's probability. The network is trained
in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.training import Adam, fit_in_task, fit_logistic, labelled_sample, sigmoid
from tributary.llm.word_hashes import bounded, text_bytes

CHUNK, STRIDE = 192, 128
#: A byte is looked up as so many numbers; a filter sees so many bytes.
DEPTH, WIDTH, FILTERS, HIDDEN = 4, 6, 24, 16
#: Labelled documents learned from, at most so many of each label.
SAMPLE = 1500

Weights = dict[str, np.ndarray]


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with room after the last; the start, text and length of each chunk.

    The last chunk of a text ends where the text ends; one shorter than a
    chunk is filled up with spaces, and its length is told to the network.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    short = np.flatnonzero(sizes < CHUNK)
    fill = np.full((len(short), CHUNK), 32, np.uint8)
    for row, i in zip(fill, short):
        if sizes[i]:
            row[: sizes[i]] = data[offsets[i]: offsets[i + 1]]
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[owner] + np.minimum(place * STRIDE, np.maximum(sizes[owner] - CHUNK, 0))
    start[np.cumsum(counts)[short] - 1] = len(data) + np.arange(len(short)) * CHUNK
    return np.concatenate((data, fill.reshape(-1))), start, owner, np.minimum(sizes[owner], CHUNK)


def _forward(pieces: np.ndarray, sizes: np.ndarray, w: Weights):
    """Logit of every chunk, and what training needs of the way there."""
    spots = CHUNK - WIDTH + 1
    seen = np.lib.stride_tricks.sliding_window_view(w["look"][pieces].reshape(len(pieces), -1), WIDTH * DEPTH, axis=1)[:, ::DEPTH]
    response = np.ascontiguousarray(seen).reshape(-1, WIDTH * DEPTH) @ w["filters"]
    response = response.reshape(len(pieces), spots, FILTERS)
    short = np.log2((sizes + 1) / (CHUNK + 1))[:, None].astype(np.float32)
    top = np.hstack([response.max(axis=1), short, short * short / 4])
    hidden = np.tanh(top @ w["dense"] + w["bias"])
    return hidden @ w["out"] + w["last"][0], (response, top, hidden)


def _slopes(pieces: np.ndarray, sizes: np.ndarray, y: np.ndarray, w: Weights) -> Weights:
    logit, (response, top, hidden) = _forward(pieces, sizes, w)
    g = ((sigmoid(logit) - y) / len(y)).astype(np.float32)
    to_hidden = g[:, None] * w["out"] * (1 - hidden * hidden)
    to_top = to_hidden @ w["dense"][:FILTERS].T
    # Only the place with the highest response of each filter carries a slope.
    at = response.argmax(axis=1)[:, :, None] + np.arange(WIDTH)
    bytes_seen = pieces[np.arange(len(pieces))[:, None, None], at]
    looked = w["look"][bytes_seen].reshape(len(pieces), FILTERS, WIDTH * DEPTH)
    to_look = (to_top[:, :, None] * w["filters"].T).reshape(len(pieces), FILTERS, WIDTH, DEPTH)
    look = np.zeros_like(w["look"])
    np.add.at(look, bytes_seen, to_look)
    return {"out": hidden.T @ g, "last": g.sum(keepdims=True), "dense": top.T @ to_hidden, "bias": to_hidden.sum(axis=0),
            "filters": np.einsum("bf,bfk->kf", to_top, looked), "look": look}


def _document_logits(texts: pa.Array, w: Weights) -> np.ndarray:
    data, start, owner, sizes = _chunks(texts)
    logits = np.concatenate([_forward(data[start[i: i + 256, None] + np.arange(CHUNK)], sizes[i: i + 256], w)[0]
                             for i in range(0, len(start), 256)])
    return np.bincount(owner, logits) / np.bincount(owner)


def fit(sample: pd.DataFrame, steps: int = 700, batch: int = 128, seed: int = 5) -> Weights | None:
    """Train on ``text`` and ``label``; None unless both labels occur.

    Labels are drawn equally often; a last logistic step over the documents
    restores their balance in the sample.
    """
    label = sample["label"].to_numpy()
    if len(set(label)) < 2:
        return None
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {"look": rng.normal(size=(256, DEPTH)).astype(np.float32), "filters": draw(WIDTH * DEPTH, FILTERS), "dense": draw(FILTERS + 2, HIDDEN) / 2,
         "bias": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN), "last": np.zeros(1, np.float32)}
    texts = pa.array(sample["text"], pa.string())
    data, start, owner, sizes = _chunks(texts)
    bounds = np.searchsorted(owner, np.arange(len(label) + 1))
    adam = Adam(w, 0.005)
    groups = [np.flatnonzero(label == v) for v in (0, 1)]
    for _ in range(steps):
        own = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        pick = (bounds[own] + rng.random(len(own)) * (bounds[own + 1] - bounds[own])).astype(np.int64)
        adam.step(_slopes(data[start[pick][:, None] + np.arange(CHUNK)], sizes[pick], label[own], w))
    slope, shift = fit_logistic(_document_logits(texts, w)[:, None], label, penalty=0.1)
    return w | {"scale": np.array([slope, shift])}


def score_texts(texts: pa.Array, model: Weights | None) -> np.ndarray:
    """The probability that each text is good; 1 for all without a model."""
    if model is None or not len(texts):
        return np.ones(len(texts))
    return sigmoid(_document_logits(texts, model) * model["scale"][0] + model["scale"][1])


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", doc_id: str = "doc_id",
          text: str = "text", per_label: int = SAMPLE) -> Weights | None:
    """A model learned from at most ``per_label`` documents of each label among
    those where ``learn``, a condition on ``labels``, holds."""
    return fit_in_task(labelled_sample(docs, labels, label, learn, per_label, doc_id, text), fit)


def with_quality(docs: DataFrame, model: Weights | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, replacing one of that name.

    Null and empty texts are scored as blank. Rows are neither dropped nor
    merged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    blank = docs.withColumn(score, F.lit(1.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text):
            found = pa.array(score_texts(batch.column(batch.schema.get_field_index(text)), shared.value), pa.float64())
            yield batch.set_column(batch.schema.get_field_index(score), score, found)

    return blank.mapInArrow(run, blank.schema)
