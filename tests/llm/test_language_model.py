"""Automaton scores against the smoothing formula applied word by word."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adreach.llm import language_model

SCHEMA = "doc_id long, text string, score string, learn boolean"


def plain_scores(rows, order, strength):
    split = {i: ["<s>", *(t or "").lower().split(), "</s>"] for i, t, _, _ in rows}
    grams = Counter()
    for i, _, _, learn in rows:
        if learn:
            for n in range(1, order + 1):
                grams.update(tuple(split[i][k : k + n]) for k in range(len(split[i]) - n + 1))
    words = {g[0]: c for g, c in grams.items() if len(g) == 1 and g != ("<s>",)}
    total, types = sum(words.values()), len(words)

    def p(context, word):
        if not context:
            return (words.get(word, 0) + 1) / (total + types + 1)
        return (grams[(*context, word)] + strength * p(context[1:], word)) / (grams[context] + strength)

    out = {}
    for i, seq in split.items():
        logs = [math.log10(p(tuple(seq[max(0, k - order + 1) : k]), seq[k])) for k in range(1, len(seq))]
        base = sum(math.log10(p((), w)) for w in seq[1:])
        out[i] = (len(seq) - 1, sum(w in words for w in seq[1:]), total, base, sum(logs))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_follow_the_formula(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BUCKET_NGRAMS", 300)
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices("a B c d e f".split(), k=rng.randint(0, 30))), "x", i % 5 != 0) for i in range(60)]
    rows += [(100, None, None, True), (101, "", None, None), (102, "new words only", None, False), (103, "é É a\tb\n", "x", True)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language_model.score_documents(docs, F.col("learn"), order, 2.0).collect()
    want = plain_scores([(i, t and t.replace(" ", "_"), x, y) for i, t, x, y in rows], order, 2.0)
    assert len(found) == len(rows)
    for r in found:
        got = (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
        assert got == pytest.approx(want[r.doc_id], rel=1e-9), r


def test_empty_table_and_nothing_to_learn(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model.score_documents(empty, F.lit(True)).count() == 0
    docs = spark.createDataFrame([(1, "a b", None, False)], SCHEMA)
    row = language_model.score_documents(docs, F.col("learn")).first()
    assert (row.n_known, row.train_tokens, row.score) == (0, 0, 0.0)
