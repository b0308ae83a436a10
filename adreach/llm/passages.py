"""Text quality from document labels by attention over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.labelled import labelled_sample, sigmoid
from adreach.llm.storage import read

WORDS = 64  # words of a passage
PER_CLASS = 2000
SIZE = 12  # numbers of an encoded passage
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"!?", b"0123456789", b".,;:", bytes(range(0x80, 0xC0)))
FEATURES = len(GROUPS) + 6


def passage_features(text: bytes | None) -> np.ndarray:
    """A row of shape measures for each passage of 64 words; a text without words is one empty passage."""
    words = (text or b"").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    rows, before = [], set()
    for i in range(0, len(words), WORDS):
        part = words[i : i + WORDS]
        joined, kinds = b" ".join(part), set(part)
        size = len(joined)
        rows.append(
            [(size - len(joined.translate(None, g))) / size for g in GROUPS]
            + [
                1.0,
                len(part) / WORDS,
                min(size / len(part), 40) / 10,
                len(kinds) / len(part),
                len(set(zip(part, part[1:]))) / max(1, len(part) - 1),
                len(kinds & before) / len(kinds),
            ]
        )
        before |= kinds
    return np.array(rows, np.float32)


class AttentionModel:
    """Gated attention over encoded passages (Ilse, Tomczak and Welling, 2018).

    h = tanh(x W), attention = softmax(w (tanh(h V) * sigmoid(h U))), and the
    document's score is the logistic value of the attention-weighted sum of h.
    """

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {
            "W": draw(0, 0.3, (FEATURES + 1, SIZE)), "V": draw(0, 0.3, (SIZE, SIZE)), "U": draw(0, 0.3, (SIZE, SIZE)),
            "w": draw(0, 0.3, SIZE), "c": draw(0, 0.3, SIZE), "d": np.zeros(1),
        }

    def forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple:
        p = self.p
        x = np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])
        h = np.tanh(x @ p["W"])
        left, gate = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        e = (left * gate) @ p["w"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return x, h, left, gate, a, z, sigmoid(z @ p["c"] + p["d"][0])

    def slopes(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        x, h, left, gate, a, z, score = self.forward(x, starts, sizes)
        error = (score - y) / len(y)
        wide = np.repeat(error, sizes)
        part = h @ p["c"]
        e = a * wide * (part - np.repeat(z @ p["c"], sizes))
        dl, dg = e[:, None] * p["w"] * gate * (1 - left**2), e[:, None] * p["w"] * left * gate * (1 - gate)
        dh = (a * wide)[:, None] * p["c"] + dl @ p["V"].T + dg @ p["U"].T
        return {
            "W": x.T @ (dh * (1 - h**2)), "V": h.T @ dl, "U": h.T @ dg, "w": (left * gate).T @ e,
            "c": z.T @ error, "d": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        if not bags:
            return
        x, sizes = np.concatenate(bags).astype(float), np.array([len(b) for b in bags])
        starts = np.cumsum(sizes) - sizes
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, steps + 1):  # Adam
            for k, g in self.slopes(x, starts, sizes, y).items():
                g = g + 1e-4 * self.p[k]
                m[k], s[k] = 0.9 * m[k] + 0.1 * g, 0.99 * s[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(s[k] / (1 - 0.99**t)) + 1e-8)

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        sizes = np.array([len(b) for b in bags])
        return self.forward(np.concatenate(bags), np.cumsum(sizes) - sizes, sizes)[-1]


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = PER_CLASS) -> AttentionModel:
    """Fit the model to at most ``per_class`` documents of each quality label whose ids are ``usable``."""
    sample = labelled_sample(docs, labels, "quality", per_class, usable)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "x": [passage_features(t).tobytes() for t in batch["text"]], "y": batch["label"]})

    rows = sample.withColumn("text", F.col("text").cast("binary")).mapInPandas(features, "doc_id string, x binary, y int").collect()
    rows.sort(key=lambda r: r.doc_id)
    model = AttentionModel()
    model.fit([np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.y for r in rows], float))
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the probability of good quality. A missing text counts as empty."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score([passage_features(t) for t in texts.iloc[i : i + 256]]) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("score", run(F.col("text").cast("binary")))


def quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of training to measure accuracy."""
    docs = read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_quality(docs, read(spark, source_dir, "labels"), ~held_out)
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
