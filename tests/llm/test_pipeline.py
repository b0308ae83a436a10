"""The corpus pipeline end to end on the small tables, and stage by stage on odd rows."""

import os

import pytest

import corpus_pipeline


def test_pipeline(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = corpus_pipeline.run(spark, source)
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.collect()
    assert 100 < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len({(r.shard, r.slot) for r in rows}) == len(rows)


#: Names that the stages use for columns of their own.
CLASHING = ["toxicity", "epoch", "n_tokens", "_tie", "doc", "tie", "level_lang", "_own", "first"]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_keep_their_values(spark, empty):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extra = [f"{c} value" for c in CLASHING]
    texts = ["A plain sentence about rivers and boats.", "", None, "Another one on gardens, trees and rain. " * 20_000, "Short."]
    rows = [(i, t, "en", "web", 1, *extra) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0], None, None, None, *extra), (None, "No id here, but a text of its own.", None, None, None, *extra), (0, "The same id, another text.", "en", "web", 1, *extra)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    docs = spark.createDataFrame([] if empty else rows, schema)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, source)
        expected = [c for c in docs.columns] + (["shard", "slot"] if name == "sharding" else [])
        assert kept.columns == expected, name
        found = [tuple(r)[: len(docs.columns)] for r in kept.collect()]
        assert set(found) <= set(rows) and bool(found) != empty, name
        if name == "near_duplicates" and not empty:
            assert len(found) == len({r[1] or "" for r in rows})
