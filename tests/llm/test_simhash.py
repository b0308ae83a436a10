"""Fingerprints and groups of near-duplicates against a plain all-pairs version."""

import random

import pytest
import xxhash
from pyspark.sql import Row

from adreach.llm import simhash
from adreach.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, component_id string"


def plain_fingerprint(text, width=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)) for _ in range(8)]
    texts = {}
    for i in range(160):  # near copies: a few words replaced
        words = base[i % 8].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = "Other"
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: " \n\t ", 203: "one two", 204: "ONE  two", 205: "é É", 206: base[0].upper()}
    rows = [(i, t, "mine", "mine") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", want[i]) for i in texts}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("tile_rows", [3, 4096])
def test_links_connect_what_all_pairs_connect(spark, tile_rows):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(300)}
    prints |= {rng.getrandbits(64) for _ in range(300)}
    signed = [p - (p >> 63 << 64) for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long"), tile_rows=tile_rows).collect()

    def distance(a, b):
        return ((a ^ b) % (1 << 64)).bit_count()

    assert all(distance(r.a, r.b) <= 4 for r in found)
    pairs = {(r.a, r.b) for r in found} | {(r.b, r.a) for r in found}
    want = plain_components(sorted(signed), lambda a, b: distance(a, b) <= 4)
    assert plain_components(sorted(signed), lambda a, b: (a, b) in pairs) == want


def test_components_of_a_long_chain(spark):
    rng = random.Random(1)
    names = rng.sample(range(1000), 200)
    chain = spark.createDataFrame([Row(a=a, b=b) for a, b in zip(names, names[1:])] + [Row(a=5000, b=5000)])
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(n, min(names)) for n in names}


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b", None, None), (None, "a b", None, None)], SCHEMA)
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [None, None]
    assert simhash.without_near_duplicates(docs).count() == 1


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copies, other, third = "one text that is there three times", "quite another text under the same id", "and a last one without any id"
    rows = [(5, copies, "a", "b"), (5, other, "a", "b"), (None, copies, "a", "b"), (None, copies, "a", "b"), (6, other, "a", "b"), (None, third, "a", "b")]
    rows += [(5, copies, "a", "b"), (None, None, None, None), (None, "", None, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(5, copies), (5, other), (0, third), (0, "")])
