"""Campaign reports: each reads the raw files and returns a DataFrame.

campaign_raw is computed with only the columns a report needs, so the scans
read (and the shuffles move) just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.operators import attribution, breaks, delivery, enrich, incremental_reach as coverage, kpis, protection
from adreach.schemas import CAMPAIGN_RAW_COLUMNS
from adreach.sources import catalog
from adreach.sources.files import ad_tables

TRAFFIC_NAMESPACE = "ad_traffic"


def raw(spark: SparkSession, source_dir: str, *columns: str, repeats: bool = False) -> DataFrame:
    """campaign_raw with the given columns; ``repeats`` keeps re-delivered impressions, for results they cannot change."""
    t = ad_tables(spark, source_dir)
    cols = list(dict.fromkeys(["campaign_id", "exposure_id", *columns]))
    return enrich.campaign_raw(t.exposures, t.viewers, t.ads, t.campaigns, cols, repeats)


def exposure_viewers(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return enrich.exposure_viewers(t.exposures, t.viewers)


def exposure_ads(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return enrich.exposure_ads(t.exposures, t.ads)


def exposure_campaigns(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return enrich.exposure_campaigns(t.exposures, t.ads, t.campaigns)


def exposures_with_year(spark, source_dir):
    return enrich.exposures_with_year(ad_tables(spark, source_dir).exposures)


def campaign_reach(spark, source_dir):
    return kpis.campaign_reach(raw(spark, source_dir, "viewer_id", repeats=True))


def campaign_impressions(spark, source_dir):
    return kpis.campaign_impressions(raw(spark, source_dir))


def campaign_budget(spark, source_dir):
    return kpis.campaign_budget(raw(spark, source_dir, "budget", repeats=True))


def campaign_avg_age(spark, source_dir):
    return kpis.campaign_avg_age(raw(spark, source_dir, "age"))


def campaign_median_age(spark, source_dir):
    return kpis.campaign_median_age(raw(spark, source_dir, "age"))


def campaign_age_quartiles(spark, source_dir):
    return kpis.campaign_age_quartiles(raw(spark, source_dir, "age"))


def audience_profile(spark, source_dir):
    return kpis.audience_profile(raw(spark, source_dir, "viewer_id", "gender", "age"))


def protected_audience_report(spark, source_dir, minimum: int = 10):
    return protection.protected_audience_report(audience_profile(spark, source_dir), minimum)


def kpi_rollup(spark, source_dir):
    return kpis.kpi_rollup(raw(spark, source_dir, "viewer_id", "advertiser"))


def audience_overlap(spark, source_dir):
    return kpis.audience_overlap(raw(spark, source_dir, "viewer_id", "advertiser", repeats=True))


def top_campaigns_by_reach(spark, source_dir):
    return kpis.top_campaigns_by_reach(raw(spark, source_dir, "viewer_id"))


def location_reach(spark, source_dir):
    return kpis.location_reach(raw(spark, source_dir, "viewer_id", "location"))


def campaign_flight_compliance(spark, source_dir):
    cols = ("exposure_timestamp", "campaign_start_date", "campaign_end_date")
    return kpis.campaign_flight_compliance(raw(spark, source_dir, *cols))


def approx_campaign_reach(spark, source_dir):
    return kpis.approx_campaign_reach(raw(spark, source_dir, "viewer_id"))


def approx_daily_reach(spark, source_dir):
    return kpis.approx_daily_reach(raw(spark, source_dir, "viewer_id", "exposure_timestamp"))


def advertiser_kpis(spark, source_dir):
    return kpis.advertiser_kpis(raw(spark, source_dir, "viewer_id", "advertiser", "budget"))


def campaign_daily_kpis(spark, source_dir):
    return kpis.campaign_daily_kpis(raw(spark, source_dir, "viewer_id", "exposure_timestamp"))


def campaign_frequency(spark, source_dir):
    return kpis.campaign_frequency(raw(spark, source_dir, "viewer_id"))


def campaign_cumulative_reach(spark, source_dir):
    return kpis.campaign_cumulative_reach(raw(spark, source_dir, "viewer_id", "exposure_timestamp", repeats=True))


def kpis_by_device(spark, source_dir):
    return kpis.kpis_by_device(raw(spark, source_dir, "viewer_id", "device_type"))


def kpis_by_format(spark, source_dir):
    return kpis.kpis_by_format(raw(spark, source_dir, "viewer_id", "ad_format", "ad_duration"))


def frequency_cap_report(spark, source_dir, cap: int = 3):
    return kpis.frequency_cap_report(raw(spark, source_dir, "viewer_id", "exposure_timestamp"), cap)


def advertiser_audience_overlap(spark, source_dir):
    return kpis.advertiser_audience_overlap(raw(spark, source_dir, "viewer_id", "advertiser", repeats=True))


def incremental_reach(spark, source_dir):
    return coverage.incremental_reach(raw(spark, source_dir, "viewer_id", "advertiser", repeats=True))


def delivery_breaks(spark, source_dir):
    return breaks.delivery_breaks(raw(spark, source_dir, "exposure_timestamp"))


def campaign_pacing(spark, source_dir, tolerance_percent: int = 10):
    t = ad_tables(spark, source_dir)
    last_day = t.exposures.agg(F.to_date(F.max("timestamp"))).first()[0]
    impressions = raw(spark, source_dir, "exposure_timestamp")
    return delivery.campaign_pacing(impressions, t.campaigns, t.media_plans, last_day, tolerance_percent)


def campaign_cost_report(spark, source_dir):
    t = ad_tables(spark, source_dir)
    touches = attribution.touch_candidates(t.exposures, t.ads, t.campaigns)
    credited = attribution.last_touch(touches, attribution.unique_conversions(t.conversions))
    return delivery.campaign_cost_report(raw(spark, source_dir, "viewer_id"), t.campaigns, t.media_plans, credited)


def invalid_traffic_filter(spark, source_dir, daily_limit: int = 50, namespace: str = TRAFFIC_NAMESPACE):
    """Store the impressions once, marked, with a view of the valid and one of the invalid ones; report per campaign."""
    t = ad_tables(spark, source_dir)
    marked = delivery.mark_invalid_traffic(enrich.campaign_raw(t.exposures, t.viewers, t.ads, t.campaigns), daily_limit)
    stored = catalog.replace_table(marked, namespace, "impressions_checked", partition_by=("is_invalid",), rebalance=False)
    columns = list(CAMPAIGN_RAW_COLUMNS)
    catalog.replace_view(spark, namespace, "impressions_valid", "impressions_checked", columns, "NOT is_invalid")
    catalog.replace_view(spark, namespace, "impressions_invalid", "impressions_checked", columns, "is_invalid")
    return delivery.invalid_traffic_report(stored)
