"""What the classifiers share: the labelled sample and the optimiser."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole texts with their labels: at most ``per_label`` documents of each
    label, chosen by a hash of the id among those where ``learn`` holds.

    The chosen ids are few by construction, so they go to the scan of the
    documents and no text is shuffled.
    """
    known = labels.where(learn).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(per_label) for v in (0, 1)]
    chosen = F.broadcast(chosen[0].unionAll(chosen[1]))
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null").join(chosen, "id")


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], Any]) -> Any:
    """The model that ``fit`` learns from a bounded ``sample``; None without rows.

    Training runs in one task: a lost executor only repeats it, and neither the
    texts nor the memory of training burden the driver.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [pickle.dumps(fit(rows.sort_values(["id", "text"], ignore_index=True)))]})

    found = sample.groupBy().applyInPandas(run, "model binary").first()
    return None if found is None else pickle.loads(found["model"])


class Adam:
    """Adam steps over a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (self.rate * self.mean[k] / (1 - 0.9 ** self.turn)
                                / (np.sqrt(self.square[k] / (1 - 0.999 ** self.turn)) + 1e-8)).astype(self.weights[k].dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, turns: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, x.T @ (p - y) + penalty * w), -5, 5)
    return w
