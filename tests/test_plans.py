"""Physical plans: no Python evaluation in the hot path, pruned scans, no needless shuffles."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from adreach.operators import enrich, kpis, periods
from adreach.plans import analytics, reports
from adreach.sources.files import ad_tables

from helpers import data_dir, spark_rows

SF = data_dir("sf0.001")


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        analytics.campaign_reach,
        analytics.kpi_rollup,
        analytics.audience_overlap,
        analytics.campaign_cumulative_reach,
        reports.last_touch_attribution,
        reports.linear_attribution,
        reports.validate_exposures,
        reports.data_quality_report,
    ],
)
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, SF))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reach_reads_only_the_columns_it_needs(spark):
    plan = plan_of(analytics.campaign_reach(spark, SF))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("content" not in s and "device_type" not in s for s in scans)


def test_kpis_single_pass_over_the_fact_rows(spark):
    raw = analytics.raw(spark, SF, "viewer_id", "age", "budget")
    plan = plan_of(kpis.campaign_kpis(raw))
    # One scan of exposures, and the quantile window reuses the histogram's campaign partitioning.
    assert plan.count("exposures.parquet") == 1


def test_impressions_are_shuffled_once_to_drop_copies_and_find_their_viewer(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_of(analytics.raw(spark, SF, "viewer_id", "age"))
    finally:
        spark.conf.set(key, before)
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    # Exposures and viewers by viewer, then exposures and ads by ad, and ads and campaigns by campaign.
    assert sorted(line.split("(")[1].split("#")[0] for line in shuffles) == ["ad_id"] * 2 + ["campaign_id"] * 2 + ["viewer_id"] * 2


def shuffle_keys(df):
    lines = [line for line in plan_of(df).splitlines() if line.startswith("Arguments: hashpartitioning(")]
    return sorted(line.split("(")[1].split("#")[0] for line in lines)


def test_impressions_are_not_shuffled_to_find_their_ad(spark, monkeypatch):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        raw = analytics.raw(spark, SF, "viewer_id", "age", "budget")
        assert shuffle_keys(raw) == ["viewer_id"] * 2
        monkeypatch.setattr(enrich, "BROADCAST_ROWS", 1)
        many = analytics.raw(spark, SF, "viewer_id", "age", "budget")
        assert "ad_id" in shuffle_keys(many) and spark_rows(many) == spark_rows(raw)
    finally:
        spark.conf.set(key, before)


def test_sketches_of_days_are_shuffled_once(spark):
    rows = [("A", 1, dt.datetime(2024, 1, 1)), ("B", 1, dt.datetime(2024, 1, 2))]
    daily = periods.daily_viewers(spark.createDataFrame(rows, "campaign_id string, viewer_id long, exposure_timestamp timestamp_ntz"))
    found = periods.period_reach(daily.localCheckpoint(), [(dt.date(2024, 1, 1), dt.date(2024, 1, 31))], "A")
    assert set(shuffle_keys(found)) == {"campaign_id"}


def test_pairs_of_advertisers_are_counted_in_as_many_tasks_as_they_need(spark, monkeypatch):
    rows = [(f"A{i}", v) for v in range(20) for i in range(v % 5 + 1)] + [("A0", 1)]
    raw = spark.createDataFrame(rows, "advertiser string, viewer_id long")
    monkeypatch.setattr(kpis, "PAIRS_PER_TASK", 8)
    found = kpis.advertiser_audience_overlap(raw)
    # 4 viewers each have 1, 3, 6 and 10 pairs.
    assert "hashpartitioning(viewer_id" in plan_of(found) and ", 10)" in plan_of(found)
    assert {(r.advertiser_a, r.advertiser_b): (r.shared_viewers, r.viewers_a, r.viewers_b) for r in found.collect()} == {
        (f"A{i}", f"A{j}"): (20 - 4 * j, 20 - 4 * i, 20 - 4 * j) for j in range(5) for i in range(j)
    }


def test_impressions_are_matched_in_tasks_of_limited_size(spark, monkeypatch):
    t = ad_tables(spark, SF)
    whole = spark_rows(enrich.campaign_raw(t.exposures, t.viewers, t.ads, t.campaigns))
    monkeypatch.setattr(enrich, "TASK_ROWS", 100)
    for column in ("exposure_id", "viewer_id"):
        tasks = enrich.unique_exposures(t.exposures.where("viewer_id is not null"), partition_by=column).groupBy(F.spark_partition_id()).count()
        assert tasks.count() > 20
    assert spark_rows(enrich.campaign_raw(t.exposures, t.viewers, t.ads, t.campaigns)) == whole
