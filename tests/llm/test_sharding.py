"""Permutation, shard sizes and reproducibility."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adreach.llm import sharding

SCHEMA = "doc_id long, text string, shard string, row_number string"


@pytest.mark.parametrize("total", [1, 2, 3, 5, 10, 97, 1000, 1023])
def test_permutation_is_one_to_one(spark, total):
    ids = spark.range(total).select(sharding.permuted(F.col("id"), total, 7).alias("p"))
    places = [r.p for r in ids.collect()]
    assert sorted(places) == list(range(total))
    if total > 90:
        assert places != sorted(places)


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i, f"text {i}", "x", "y") for i in range(500)] + [(7, "text 7", "x", "y"), (None, None, None, None), (None, "", None, None)]
    runs = []
    for parts in (1, 7):
        docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        found = sharding.shuffled_shards(docs, 8).collect()
        assert len(found) == len(rows)
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        sizes = [len(s) for s in slots.values()]
        assert len(slots) == 8 and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        runs.append(Counter((r.doc_id, r.text, r.shard, r.slot) for r in found))
    assert runs[0] == runs[1]


def test_empty_table(spark):
    assert sharding.shuffled_shards(spark.createDataFrame([], SCHEMA)).count() == 0
