"""Bounded training samples of labelled documents, and a small linear model."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column | None = None) -> DataFrame:
    """Texts of at most ``per_class`` documents labelled 0 and as many labelled 1: (doc_id, text, label).

    The choice depends on a hash of doc_id only. ``usable`` restricts the ids.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    if usable is not None:
        known = known.where(usable)
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    # At most 2 * per_class rows of two numbers, whatever the size of the corpus.
    return docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, picked)), "doc_id")


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 150) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression in which both labels count alike, however rare one is.

    The last weight is the intercept, which is not penalised. Without rows
    labelled 0, nothing can be told apart and all weights are zero.
    """
    if not (y != 1).any():
        return np.zeros(x.shape[1] + 1)
    share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y != 1).sum(), 1))
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge / len(x))
    penalty[-1] = 0
    rate = 4 / max(float((x * x).sum(axis=1) @ share) + 4 * ridge / len(x), 1e-9)
    for k in range(steps):  # accelerated gradient descent
        slope = x.T @ ((sigmoid(x @ ahead) - y) * share) + penalty * ahead
        new = ahead - rate * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])
