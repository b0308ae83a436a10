"""The lifelike dataset follows the frequencies of the given tables."""

import math
from collections import Counter

from helpers import data_dir, duck
from pyspark.sql import functions as F

from adreach.plans import generated
from adreach.schemas import SCHEMAS
from adreach.sources import catalog, lifelike

COUNTS = {"campaigns": 6, "ads": 40, "viewers": 300, "exposures": 20_000, "conversions": 500}


def _given(spark, rows):
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in generated.SIZED_TABLES}


def _small(spark):
    """Made-up tables: one hot ad, a null, an unknown ad and a repeated impression."""
    ads = [(f"a{i}", "c1", "video", 15) for i in range(12)]
    ads[3] = ("a3", None, "Video ", None)
    seen = ["a5"] * 60 + ["a1"] * 20 + [f"a{i}" for i in range(12)] + [None, "gone"]
    exposures = [(f"e{i}", a, "v1" if i % 3 else "v2", None, "tv", None) for i, a in enumerate(seen)]
    return _given(
        spark,
        {
            "campaigns": [("c1", None, None, None, None)],
            "ads": ads,
            "viewers": [("v1", 30, "f", None), ("v2", None, None, None), ("v3", 30, "m", None)],
            "exposures": exposures + exposures[:1] * 9,
        },
    )


def test_shares_and_generated_rows(spark):
    given = _small(spark)
    rows = generated.generate_lifelike_dataset(spark, given, COUNTS, namespace="lifelike_small").collect()
    found = {(r.table_name, r.column_name, r.value): r for r in rows}
    assert len(found) == len(rows)
    ads = [found["exposures", "ad_id", f"AD{i:04d}"].given_share for i in range(1, 13)]
    assert [round(s * 92) for s in ads] == [61, 21] + [1] * 10
    assert found["viewers", "age", "30"].given_share == 1 and found["ads", "ad_format", "Video "].given_share == 1 / 12
    assert not any(r.table_name == "conversions" for r in rows)
    for r in rows:
        expected = r.given_share * COUNTS[r.table_name]
        assert abs(r.generated_rows - expected) <= 6 * math.sqrt(expected) + 6, r
    stored = {name: catalog.read_stored(spark, "lifelike_small", name) for name in (*COUNTS, "attributions")}
    assert {name: stored[name].count() for name in COUNTS} == COUNTS
    for name, df in stored.items():
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
    for child, parent, key in (("exposures", "ads", "ad_id"), ("exposures", "viewers", "viewer_id"), ("conversions", "viewers", "viewer_id")):
        assert stored[child].join(stored[parent], key, "left_anti").count() == 0


def test_fewer_parents_than_given_keys(spark):
    tables, _ = lifelike.dataset(spark, _small(spark), {**COUNTS, "ads": 2})
    shown = Counter(r.ad_id for r in tables["exposures"].collect())
    assert set(shown) == {"AD0001", "AD0002"} and sum(shown.values()) == COUNTS["exposures"]
    assert abs(shown["AD0001"] / COUNTS["exposures"] - 61 / 82) < 0.03


def test_same_rows_whatever_the_partitioning(spark):
    def digest(given):
        tables, _ = lifelike.dataset(spark, given, COUNTS, seed=3)
        return [tables[t].agg(F.sum(F.xxhash64(*tables[t].columns) % 1_000_003)).first()[0] for t in sorted(tables)]

    given = _small(spark)
    assert digest(given) == digest({name: df.repartition(7) for name, df in given.items()})


def test_empty_tables_fall_back_to_equal_odds(spark):
    assert generated.generate_lifelike_dataset(spark, _given(spark, {}), COUNTS, namespace="lifelike_empty").count() == 0
    assert catalog.read_stored(spark, "lifelike_empty", "exposures").where("ad_id is null").count() == 0


def test_shares_of_whole_tables(spark):
    for folder in ("sf0.001", "odd"):
        source = data_dir(folder)
        rows = generated.generate_lifelike_dataset_job(spark, source).collect()
        got = sorted(r.given_share for r in rows if (r.table_name, r.column_name) == ("exposures", "viewer_id"))
        want = duck(source).execute(
            """SELECT count(*) / sum(count(*)) OVER () FROM (SELECT DISTINCT exposure_id, viewer_id FROM exposures)
            WHERE viewer_id IN (SELECT viewer_id FROM viewers) GROUP BY viewer_id ORDER BY 1"""
        ).fetchall()
        assert len(got) == len(want) and all(math.isclose(a, b) for a, (b,) in zip(got, want))
        sizes = generated.sizes_of(spark, source)
        for r in rows:
            expected = r.given_share * sizes[r.table_name]
            assert abs(r.generated_rows - expected) <= 6 * math.sqrt(expected) + 6, r
