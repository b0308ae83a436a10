"""Jobs without a fixed output: held-out accuracy, sketch error bounds and generator laws."""

from pyspark.sql import functions as F

from adreach.operators import propensity
from adreach.plans import analytics, generated, reports

from helpers import data_dir


def test_propensity_is_held_out_and_calibrated(spark):
    scored = reports.conversion_propensity(spark, data_dir("odd")).cache()
    stats = scored.agg(F.avg("score").alias("s"), F.avg("label").alias("l"), F.min("score"), F.max("score")).first()
    assert propensity.auc(scored) >= 0.62
    assert abs(stats["s"] - stats["l"]) <= 0.05
    assert 0 <= stats[2] and stats[3] <= 1
    assert scored.count() == scored.select("viewer_id").distinct().count()


def test_propensity_features_never_use_conversions():
    assert not any("conv" in f for f in propensity.FEATURES)


def test_approximate_reach_is_within_bounds(spark):
    src = data_dir("odd")
    approx = analytics.approx_campaign_reach(spark, src)
    exact = analytics.campaign_reach(spark, src)
    for r in approx.join(exact, "campaign_id").collect():
        allowed = 5 if r["total_viewers"] < 100 else 0.05 * r["total_viewers"]
        assert abs(r["approx_viewers"] - r["total_viewers"]) <= allowed
    daily = analytics.approx_daily_reach(spark, src)
    raw = analytics.raw(spark, src, "viewer_id", "exposure_timestamp").where("exposure_timestamp IS NOT NULL")
    exact_daily = raw.groupBy(F.to_date("exposure_timestamp").alias("day")).agg(F.countDistinct("viewer_id").alias("n"))
    for r in daily.join(exact_daily, "day").collect():
        assert abs(r["approx_viewers"] - r["n"]) <= max(5, 0.05 * r["n"])


def test_generated_kpis_obey_their_laws(spark):
    out = generated.generated_kpis(
        spark, {"campaigns": 30, "ads": 90, "viewers": 2000, "exposures": 6000, "conversions": 300}, seed=3
    ).collect()
    assert sum(r["total_exposures"] for r in out) == 6000
    for r in out:
        assert 10_000 <= r["total_budget"] <= 1_000_000
        assert 18 <= r["avg_age"] <= 80 and r["total_viewers"] <= r["total_exposures"]
        q25, q75 = r["age_quartiles"]
        assert 18 <= q25 <= r["median_age"] <= q75 <= 80
