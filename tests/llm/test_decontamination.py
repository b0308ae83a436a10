"""Benchmark passages found by the join against a search at every place."""

import random
import re

from adreach.llm import decontamination

DOCS = "doc_id long, text string, items string, word string"
ITEMS = "item_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(text, items, width):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        item_words = words(body)
        size = min(width, len(item_words))
        for s in range(len(item_words) - size + 1) if size else []:
            for i in range(len(doc) - size + 1):
                if doc[i : i + size] == item_words[s : s + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_a_search_at_every_place(spark):
    rng = random.Random(8)
    some = "Alpha beta gamma delta épsilon ÉTA zeta 7 the the a".split()
    items = [(i, " ".join(rng.choices(some, k=rng.choice([0, 2, 3, 6, 12])))) for i in range(20)] + [(30, None), (3, "zeta 7")]
    texts = [", ".join(rng.choices(some, k=rng.choice([0, 1, 5, 40]))) for _ in range(60)]
    texts += [f"before {items[4][1]} and {items[4][1]}!", None, "", "...", "the " * 500]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], None, None), (0, texts[60], None, None), (None, texts[60], None, None)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    found = decontamination.contamination(docs, benchmark, width=4).collect()
    want = sorted((str(i), *plain(t, items, 4)) for i, t, _, _ in rows)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.items) for r in found) == want
    assert all(r.n_items == len(r["items"]) for r in found)
    shuffled = decontamination.contamination(docs, benchmark, width=4, broadcast_windows=0).collect()
    assert sorted(map(str, shuffled)) == sorted(map(str, found))
    kept = decontamination.without_contaminated(docs, benchmark, width=4)
    assert kept.columns == docs.columns
    assert kept.count() == sum(n == 0 for _, _, n, _ in want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", None, None)], DOCS), spark.createDataFrame([], ITEMS)
    assert [r.n_hit for r in decontamination.contamination(docs, items).collect()] == [0]
    assert decontamination.contamination(docs.limit(0), items).count() == 0
