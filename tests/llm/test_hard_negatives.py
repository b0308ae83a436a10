"""Hard negatives against a comparison of every anchor with every row."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, codes string"


def plain(rows, positives=5, negatives=10):
    chosen = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        chosen[vec_id] = min(row, chosen.get(vec_id, row))
    out = set()
    for anchor, (label, vector) in chosen.items():
        if anchor % 10:
            continue
        best = defaultdict(list)
        for other, (its, theirs) in chosen.items():
            if other != anchor:
                best[its == label].append((-sum(a * b for a, b in zip(vector, theirs)), other))
        for p, positive in sorted(best[True])[:positives]:
            fits = sorted(n for n in best[False] if 30 * -p <= 100 * -n[0] <= 90 * -p)[:negatives]
            out |= {(anchor, positive, i + 1, other, -p, -n) for i, (n, other) in enumerate(fits)}
    return out


def table(rows, dims, seed, grid=None):
    draw = random.Random(seed)
    number = (lambda: draw.choice(grid)) if grid else (lambda: float.fromhex("0x1p-12") * draw.randint(-4096, 4096))
    return [(i, [number() for _ in range(dims)], draw.choice([0, 0, 0, 1, 2, 3]), "s", "r", "c") for i in range(rows)]


CASES = {
    "spread": table(900, 12, 1),
    "ties": table(700, 3, 2, [0.0, 0.25, -0.25]),
    "odd": table(80, 4, 3)
    + [(None, [1.0] * 4, 1, "s", "r", "c"), (90, None, 1, "s", "r", "c"), (100, [1.0] * 4, None, "s", "r", "c")]
    + [(110, [1.0, None], 1, "s", "r", "c"), (120, [1.0, float("nan")], 0, "s", "r", "c"), (130, [float("-inf")], 0, "s", "r", "c")]
    + [(140, [0.5], 0, "s", "r", "c"), (150, [], 1, "s", "r", "c"), (3, [0.25] * 6, 0, "s", "r", "c"), (160, [300.0] * 4, 0, "s", "r", "c")],
    "few": [(0, [1.0], 0, "s", "r", "c"), (1, [1.0], 0, "s", "r", "c"), (2, [0.5], 1, "s", "r", "c")],
}


@pytest.mark.parametrize("name", CASES)
def test_equal_to_comparing_all(spark, name):
    vectors = spark.createDataFrame(CASES[name], SCHEMA).repartition(3)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    expected = plain(CASES[name])
    assert len(found) == len(expected) > 0
    assert {tuple(r) for r in found} == expected


def test_rounds_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROUND_ANCHORS", 30)
    rows = CASES["spread"][:500]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain(rows)
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("same", [True, False])
def test_trees_of_many_leaves(monkeypatch, same):
    monkeypatch.setattr(mining, "LEAF_ROWS", 8)
    draw = np.random.default_rng(4)
    codes = draw.integers(-9, 10, (3000, 4)).astype(np.int32)
    codes[:300] = codes[0]
    labels, ids = np.sort(draw.integers(0, 5, 3000)), draw.permutation(3000)
    few = slice(None, None, 100)
    high = draw.integers(-50, 200, (30, 2))
    low = high - draw.integers(-5, 150, (30, 2))
    search = mining.Search(ids[few], labels[few], codes[few], low, high, 4, same)
    for part in np.array_split(np.arange(3000), 2):
        leaves = list(mining.tiles(part, [labels, *codes.T]))
        rows = np.concatenate(leaves)
        assert sorted(rows) == sorted(part) and max(map(len, leaves)) <= 8
        search.visit(ids[rows], labels[rows], codes[rows], np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
    found = {tuple(r.values()) for r in search.results().to_pylist()}
    expected = set()
    for a, (anchor, label, vector) in enumerate(zip(ids[few], labels[few], codes[few])):
        scores = codes @ vector
        for slot in range(2):
            fits = ((labels == label) == same) & (ids != anchor) & (scores >= low[a, slot]) & (scores <= high[a, slot])
            expected |= {(anchor, slot, -s, i) for s, i in sorted(zip(-scores[fits], ids[fits]))[:4]}
    assert found == expected
