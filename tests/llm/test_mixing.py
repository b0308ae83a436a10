"""Token budgets and selections against a recursive version."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adreach.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, budget string"
LEVELS = ["a", "b"]


def fill(total, children):
    """Share a total over {name: (weight, capacity)}, one full child at a time."""
    out, left = {}, dict(children)
    while left:
        weight = sum(w for w, _ in left.values())
        full = [n for n, (w, c) in left.items() if weight and c <= total * w / weight]
        if not full:
            return out | {n: total * w / weight if weight else 0 for n, (w, _) in left.items()}
        for n in full:
            out[n] = left.pop(n)[1]
        total -= sum(out[n] for n in full)
    return out


@pytest.mark.parametrize("total", [0, 50, 900, 4000, 10**6])
def test_budgets_go_to_siblings_before_ancestors(spark, total):
    rng = random.Random(total)
    rows = [(f"a{i}", f"b{j}", i + 1.0, float(j), rng.randint(0, 400)) for i in range(5) for j in range(4)]
    rows.append((None, None, 1.0, 1.0, 30))
    leaves = spark.createDataFrame(rows, "a string, b string, w_a double, w_b double, capacity long")
    found = {(r.a, r.b): r.budget for r in mixing.budgets(leaves, LEVELS, total).collect()}
    top = defaultdict(lambda: [0, 0])
    for a, _, w, inner, c in rows:
        top[a] = [w, top[a][1] + (c if inner else 0)]
    want = {}
    for a, given in fill(total, top).items():
        inner = fill(given, {b: (w, c) for x, b, _, w, c in rows if x == a and w})
        want |= {(a, b): inner.get(b, 0) for x, b, *_ in rows if x == a}
    assert found == pytest.approx(want)


def test_selection_fits_budgets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 9), "en" if i % 3 else "de", f"s{i % 4}", "x") for i in range(600)]
    rows += [(None, "w w", None, None, None), (700, None, "en", "s0", None), (701, "", None, None, None), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    tree = {"lang": (F.col("lang"), F.when(F.col("lang") == "de", 3).otherwise(1)), "source": (F.col("source"), F.lit(1))}
    found = mixing.mix(docs, tree, size=0.9, epochs=2).collect()
    again = mixing.mix(docs.repartition(5), tree, size=0.9, epochs=2).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    tokens, used = defaultdict(int), defaultdict(int)
    weights = {}
    for _, text, lang, source, _ in rows:
        tokens[lang, source] += len((text or "").split())
        weights[lang] = 3 if lang == "de" else 1
    for r in found:
        used[r.lang, r.source] += r.n_tokens
        assert 0 <= r.epoch < 2
    total = 0.9 * sum(tokens.values())
    top = {x: (weights[x], 2 * sum(c for (y, _), c in tokens.items() if y == x)) for x in weights}
    for lang, given in fill(total, top).items():
        inner = fill(given, {s: (1, 2 * c) for (x, s), c in tokens.items() if x == lang})
        for source, budget in inner.items():
            assert budget - 20 < used[lang, source] <= budget + 1e-6


def test_a_branch_without_weight_is_no_room(spark):
    rows = [("x", "used", 1.0, 1.0, 10), ("x", "off", 1.0, 0.0, 1000), ("y", "used", 1.0, 1.0, 500)]
    leaves = spark.createDataFrame(rows, "a string, b string, w_a double, w_b double, capacity long")
    assert {(r.a, r.b): r.budget for r in mixing.budgets(leaves, LEVELS, 100).collect()} == {
        ("x", "used"): 10, ("x", "off"): 0, ("y", "used"): 90
    }


@pytest.mark.parametrize("seed", range(4))
def test_less_is_left_than_any_unused_document_needs(spark, seed):
    rng = random.Random(seed)
    rows = [(i, "w " * rng.choice([1, 2, 3, 5, 40, 90, 0]), "en", "s", "x") for i in range(60)] + [(7, "w w", "en", "s", "x")]
    total = sum(len(r[1].split()) for r in rows)
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA), {"source": (F.col("source"), F.lit(1))}, 0.5, 1, seed).collect()
    left = total * 0.5 - sum(r.n_tokens for r in found)
    used = {(r.doc_id, r.text) for r in found}
    # Document 7 has two rows of different length that may go separately.
    assert 0 <= left < min(len(r[1].split()) for r in rows if (r[0], r[1]) not in used)


def test_long_documents_do_not_hold_up_others(spark):
    rows = [(0, "w " * 1000, "en", "long", "x"), (1, "w " * 1000, "en", "mixed", "x")]
    rows += [(i, "w " * 5, "en", "mixed", "x") for i in range(2, 102)] + [(i, "w " * 5, "en", "short", "x") for i in range(102, 402)]
    tree = {"source": (F.col("source"), F.lit(1))}
    # Each source gets 600 tokens at first; one has no document of that size, and another only 500 tokens in such documents.
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA), tree, size=1800 / 4000, epochs=1).collect()
    used = defaultdict(int)
    for r in found:
        used[r.source] += r.n_tokens
    assert used == {"mixed": 500, "short": 1300}


def test_whole_corpus_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s", None), (2, None, None, None, None)], SCHEMA)
    assert sorted(r.doc_id for r in mixing.mix(docs, mixing.balanced_tree(), 1.0, 1).collect()) == [1, 2]
    assert mixing.mix(spark.createDataFrame([], SCHEMA), mixing.balanced_tree()).count() == 0
