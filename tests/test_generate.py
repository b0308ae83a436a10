"""Properties of the synthetic dataset generator."""

import pytest
from pyspark.sql import functions as F

from adreach import schemas
from adreach.sources import generate

COUNTS = {"campaigns": 120, "ads": 1100, "viewers": 100_500, "exposures": 5000, "conversions": 700}


@pytest.fixture(scope="module")
def data(spark):
    return generate.dataset(spark, COUNTS, seed=42)


def test_row_counts_and_unique_keys(data):
    for name, key in [
        ("campaigns", "campaign_id"),
        ("ads", "ad_id"),
        ("viewers", "viewer_id"),
        ("exposures", "exposure_id"),
        ("conversions", "conversion_id"),
        ("attributions", "attribution_id"),
    ]:
        df = data[name]
        want = COUNTS.get(name, COUNTS["conversions"])
        assert df.count() == want
        assert df.select(key).distinct().count() == want
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.SCHEMAS[name]]


def test_key_widths_are_minimums(data):
    ids = [r[0] for r in data["viewers"].orderBy(F.length("viewer_id"), "viewer_id").select("viewer_id").collect()]
    assert ids[0] == "VIEW00001" and "VIEW100000" in ids and "VIEW100500" in ids
    assert data["campaigns"].where("campaign_id = 'CAMP120'").count() == 1


def test_foreign_keys_resolve(data):
    assert data["ads"].join(data["campaigns"], "campaign_id", "left_anti").count() == 0
    assert data["exposures"].join(data["ads"], "ad_id", "left_anti").count() == 0
    assert data["exposures"].join(data["viewers"], "viewer_id", "left_anti").count() == 0
    assert data["conversions"].join(data["viewers"], "viewer_id", "left_anti").count() == 0
    assert data["attributions"].join(data["conversions"], "conversion_id", "left_anti").count() == 0
    assert data["attributions"].join(data["exposures"], "exposure_id", "left_anti").count() == 0


def test_value_domains(data):
    c = data["campaigns"].agg(F.min("budget"), F.max("budget"), F.min("start_date"), F.max("end_date")).first()
    assert 10_000 <= c[0] and c[1] <= 1_000_000
    assert str(c[2]) >= "2024-01-01" and str(c[3]) <= "2024-08-24 00:00:00"
    v = data["viewers"].agg(F.min("age"), F.max("age"), F.min(F.length("location"))).first()
    assert 18 <= v[0] and v[1] <= 80 and v[2] > 0
    assert data["viewers"].where(~F.col("gender").isin(*schemas.GENDERS)).count() == 0
    x = data["conversions"].agg(F.min("value"), F.max("value")).first()
    assert 0 <= x[0] and x[1] < 100
    w = data["attributions"].agg(F.min("attribution_weight"), F.max("attribution_weight")).first()
    assert 0 <= w[0] and w[1] < 1
    e = data["exposures"]
    assert e.where(F.col("timestamp") != F.date_trunc("second", "timestamp")).count() == 0
    assert e.where(~F.col("device_type").isin(*schemas.DEVICE_TYPES)).count() == 0
    assert e.where(F.col("content").isNull() | (F.length("content") == 0)).count() == 0


def test_draws_are_roughly_uniform(data):
    shares = {r["device_type"]: r["count"] / COUNTS["exposures"] for r in data["exposures"].groupBy("device_type").count().collect()}
    assert all(abs(s - 0.25) < 0.04 for s in shares.values())


def test_same_rows_whatever_the_partitioning(spark):
    def digest(df):
        return df.select(F.sum(F.xxhash64(*df.columns) % 1_000_003)).first()[0]

    a = generate.exposures(spark, 3000, 50, 400, seed=7)
    b = generate.exposures(spark, 3000, 50, 400, seed=7).repartition(13)
    assert digest(a) == digest(b)
    assert digest(a) != digest(generate.exposures(spark, 3000, 50, 400, seed=8))


def test_generation_has_no_shuffle(spark):
    plan = generate.exposures(spark, 1000, 10, 100)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
