"""Toxicity categories predicted one after another by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm.labelled import fit_logistic, labelled_sample, predict
from adreach.llm.storage import read, stored

#: Words that tell which kind of abuse a document labelled toxic holds.
CATEGORY_WORDS = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}
LAST = "toxic"
PER_CLASS = 4000
TERMS = 400
#: Bytes of ASCII letters in lower case, all others of ASCII as spaces.
LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> set[bytes]:
    """The distinct words of a text, and their first four and five bytes, which inflected forms share."""
    words = set((text or b"").translate(LETTERS).split())
    return words | {b"<" + w[:5] for w in words if len(w) > 5} | {b"<" + w[:4] for w in words if len(w) > 4}


def _split_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            yield pd.DataFrame({"term": list(terms(text)), "label": label})


class Chain:
    """One logistic model for each category; each sees the terms and the probabilities of the categories before it."""

    def __init__(self, vocabulary: list[bytes], categories: list[str]):
        self.columns = {t: i for i, t in enumerate(vocabulary)}
        self.categories = categories
        self.models: list[np.ndarray] = []

    def vector(self, text: bytes | None) -> np.ndarray:
        out = np.zeros(len(self.columns) + 1, np.float32)
        found = [self.columns[t] for t in terms(text) & self.columns.keys()]
        out[found] = 1
        out[-1] = np.log1p(len(found))
        return out

    def fit(self, x: np.ndarray, labels: dict[str, np.ndarray], folds: int = 5) -> None:
        """Fit the chain. Labels are 0, 1 or -1 for unknown; unknown rows are left out of that category's model.

        Later models learn from out-of-fold predictions of the earlier ones,
        so they rely on them no more than they can on new texts.
        """
        fold = np.arange(len(x)) % folds
        for category in self.categories:
            y = labels[category]
            ahead = np.zeros(len(x), np.float32)
            for k in range(folds):
                train = (fold != k) & (y >= 0)
                ahead[fold == k] = predict(x[fold == k], fit_logistic(x[train], y[train]))
            self.models.append(fit_logistic(x[y >= 0], y[y >= 0]))
            x = np.hstack([x, ahead[:, None]])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        out = []
        for model in self.models:
            out.append(predict(x, model))
            x = np.hstack([x, out[-1][:, None].astype(np.float32)])
        return np.stack(out, axis=1)


def train_chain(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, max_terms: int = TERMS) -> Chain:
    """Learn the categories from at most ``per_class`` documents labelled toxic and as many labelled clean.

    Terms in at least 1.5 % of the toxic part that are eight times as common
    there as in the clean part become features, at most ``max_terms``. A toxic document that names none of the category words is
    unknown in those categories and counts for the last one only.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class).select(F.col("text").cast("binary").alias("text"), "label")
    sample = stored(sample, "toxicity_sample")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    times = sample.mapInPandas(_split_terms, "term binary, label int").groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good")
    )
    telling = times.where((F.col("bad") >= max(2, 0.015 * bad)) & (F.col("good") * 8 * max(bad, 1) <= F.col("bad") * max(good, 1)))
    vocabulary = [bytes(r.term) for r in telling.orderBy(F.desc("bad"), "term").limit(max_terms).collect()]
    chain = Chain(vocabulary, [*CATEGORY_WORDS, LAST])
    named = {c: {w.encode() for w in words} for c, words in CATEGORY_WORDS.items()}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                seen = terms(text)
                kinds = [label and bool(seen & words) for words in named.values()]
                known = not label or any(kinds)
                rows.append((np.packbits(chain.vector(text)[:-1] > 0).tobytes(), [int(k) if known else -1 for k in kinds] + [label]))
            yield pd.DataFrame(rows, columns=["x", "y"])

    # The sample is bounded, and so is what comes back: a bit for each document and term.
    rows = sample.mapInPandas(vectors, "x binary, y array<int>").collect()
    width = len(vocabulary)
    x = np.zeros((len(rows), width + 1), np.float32)
    for i, r in enumerate(rows):
        x[i, :width] = np.unpackbits(np.frombuffer(r.x, np.uint8), count=width)
    x[:, -1] = np.log1p(x[:, :width].sum(axis=1))
    y = np.array([r.y for r in rows], np.int64).reshape(-1, len(chain.categories))
    order = np.lexsort(x.T[:8]) if len(x) else np.zeros(0, int)
    chain.fit(x[order], {c: y[order, i] for i, c in enumerate(chain.categories)})
    return chain


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add a struct ``toxicity`` with the probability of each category.

    A missing or empty text has no terms and gets what the models give such a
    text; without any toxic label to learn from that is one half or less.
    """

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for i in range(0, len(texts), 1024):
                found.append(chain.probabilities(np.stack([chain.vector(t) for t in texts.iloc[i : i + 1024]])))
            rows = np.concatenate(found) if found else np.zeros((0, len(chain.categories)))
            yield pd.DataFrame(rows, columns=chain.categories)

    return docs.withColumn("toxicity", run(F.col("text").cast("binary")))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop the documents whose probability of being toxic is above ``threshold``.

    Each row is judged by its text alone, so repeated rows share their fate,
    and rows without a text stay. All columns are kept as they are.
    """
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), train_chain(docs, labels))
    return scored.where(F.col("toxicity.toxic") <= threshold).select("doc.*")


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category probabilities and verdict for every document."""
    docs = read(spark, source_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), train_chain(docs, read(spark, source_dir, "labels")))
    return scored.select("doc_id", "toxicity.*").withColumnRenamed("toxic", "toxic_probability").withColumn(
        "toxic", F.col("toxic_probability") > 0.5
    )
