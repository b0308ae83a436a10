"""Held-out accuracy of the classifiers, gradients of the attention model, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.llm import passages, toxicity

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{SOURCE}/labels.parquet")
    found = passages.quality_scores_job(spark, SOURCE).join(labels, "doc_id").where("held_out").toPandas()
    right = found["predicted"] == found["quality"]
    assert right[found["quality"] == 1].mean() > 0.93 and right[found["quality"] == 0].mean() > 0.85


def test_toxicity_of_documents_not_learned_from(spark):
    docs, labels = spark.read.parquet(f"{SOURCE}/documents.parquet"), spark.read.parquet(f"{SOURCE}/labels.parquet")
    unseen = F.col("doc_id") % 4 == 0
    chain = toxicity.train_chain(docs, labels.where(~unseen))
    scored = toxicity.score_toxicity(docs.where(unseen), chain).join(labels, "doc_id")
    rows = scored.select(F.col("toxicity.toxic").alias("p"), F.col("toxic").alias("label")).toPandas()
    assert (rows.loc[rows["label"] == 1, "p"] > 0.5).mean() > 0.85
    assert (rows.loc[rows["label"] == 0, "p"] > 0.5).mean() < 0.02


def test_attention_gradients():
    rng = np.random.default_rng(0)
    model, sizes = passages.AttentionModel(), np.array([3, 1, 4])
    x, y, starts = rng.normal(size=(8, passages.FEATURES)), np.array([1.0, 0, 1]), np.array([0, 3, 4])

    def loss():
        p = model.forward(x, starts, sizes)[-1]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = model.slopes(x, starts, sizes, y)
    for name, value in model.p.items():
        at = (0,) * value.ndim
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
        value[at] += 1e-5


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, None, "x", "y"), (2, "", "x", "y"), (None, "a b", None, None), (4, "é " * 5000, "x", "y")],
        "doc_id long, text string, score string, toxicity string",
    )
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        scores = passages.score_quality(docs, passages.train_quality(docs, known)).collect()
        assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)
        kept = toxicity.without_toxic(docs, known)
        assert kept.columns == docs.columns
        kept.collect()
    assert passages.score_quality(docs.limit(0), passages.AttentionModel()).count() == 0
