"""Attribution, conversion and data-quality jobs over the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreach.operators import attribution as attr
from adreach.operators import quality
from adreach.plans.analytics import raw
from adreach.sources import catalog
from adreach.sources.files import ad_tables

QUALITY_NAMESPACE = "ad_quality"


def _inputs(spark: SparkSession, source_dir: str, repeats: bool = False):
    t = ad_tables(spark, source_dir)
    return attr.touch_candidates(t.exposures, t.ads, t.campaigns, repeats), attr.unique_conversions(t.conversions)


def last_touch_attribution(spark, source_dir):
    return attr.last_touch(*_inputs(spark, source_dir))


def first_touch_attribution(spark, source_dir):
    return attr.first_touch(*_inputs(spark, source_dir, repeats=True))


def linear_attribution(spark, source_dir):
    return attr.linear(*_inputs(spark, source_dir))


def time_decay_attribution(spark, source_dir, half_life_days: float = 7.0):
    return attr.time_decay(*_inputs(spark, source_dir), half_life_days=half_life_days)


def attribution_model_comparison(spark, source_dir):
    return attr.model_comparison(*_inputs(spark, source_dir))


def viewer_journeys(spark, source_dir):
    return attr.viewer_journeys(*_inputs(spark, source_dir))


def time_to_conversion(spark, source_dir):
    return attr.time_to_conversion(*_inputs(spark, source_dir))


def attributed_value_by_campaign(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return attr.attributed_value_by_campaign(t.attributions, t.conversions, t.exposures, t.ads, t.campaigns)


def campaign_conversion_rate(spark, source_dir):
    r = raw(spark, source_dir, "viewer_id", "exposure_timestamp", repeats=True)
    return attr.campaign_conversion_rate(r, ad_tables(spark, source_dir).conversions)


def conversions_daily(spark, source_dir):
    return attr.conversions_daily(ad_tables(spark, source_dir).conversions)


def device_conversion_mix(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return attr.device_conversion_mix(t.exposures, t.conversions)


def validate_exposures(spark: SparkSession, source_dir: str, namespace: str = QUALITY_NAMESPACE) -> DataFrame:
    """Split impressions into a clean table and a quarantine table with reasons; return the verdicts.

    The checked impressions are stored once, apart by verdict; both tables are views of their part.
    """
    t = ad_tables(spark, source_dir)
    checked = catalog.replace_table(
        quality.validate_exposures(t.exposures, t.viewers, t.ads, t.campaigns), namespace, "exposure_checks",
        partition_by=("is_valid",),
    )
    columns = t.exposures.columns
    catalog.replace_view(spark, namespace, "exposures_clean", "exposure_checks", columns, "is_valid")
    rejected = [*columns, "copies", "reasons"]
    catalog.replace_view(spark, namespace, "exposures_quarantine", "exposure_checks", rejected, "NOT is_valid")
    return checked.select("exposure_id", "copies", "reasons", "is_valid")


def orphan_key_report(spark, source_dir):
    return quality.orphan_key_report(ad_tables(spark, source_dir))


def campaign_flight_check(spark, source_dir):
    return quality.campaign_flight_check(ad_tables(spark, source_dir).campaigns)


def data_quality_report(spark, source_dir):
    return quality.data_quality_report(ad_tables(spark, source_dir))


def conversion_propensity(spark, source_dir, folds: int = 5):
    from adreach.operators import propensity

    t = ad_tables(spark, source_dir)
    return propensity.conversion_propensity(t.exposures, t.viewers, t.conversions, folds)


def markov_chain_attribution(spark, source_dir):
    from adreach.operators import markov

    t = ad_tables(spark, source_dir)
    touches = attr.touch_candidates(t.exposures, t.ads, t.campaigns)
    return markov.markov_attribution(touches, attr.unique_conversions(t.conversions))


def attribution_coverage(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return attr.attribution_coverage(attr.touch_candidates(t.exposures, t.ads, t.campaigns, repeats=True), t.conversions)


def attribution_audit(spark, source_dir):
    t = ad_tables(spark, source_dir)
    return attr.attribution_audit(t.attributions, t.conversions, t.exposures, t.ads, t.campaigns)
