"""Store daily summaries once, and answer any period from them alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.operators import attribution, periods
from adreach.plans import analytics, warehouse
from adreach.sources.files import ad_tables

NAMESPACE = "ad_summaries"
#: July 2023, when the oldest impressions were delivered, to August 2024.
MONTHS = periods.month_runs(dt.date(2023, 7, 1), 14)


def store_daily_viewers(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """The viewers of each campaign and day, stored unless the tables have not changed since they last were."""

    def build() -> DataFrame:
        return periods.daily_viewers(analytics.raw(spark, source_dir, "viewer_id", "exposure_timestamp"))

    return warehouse.ensure_table(spark, source_dir, namespace, "daily_viewers", warehouse.RAW_INPUTS, build)


def store_daily_conversions(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """The conversions credited to each campaign's last impressions on each day, stored like :func:`store_daily_viewers`."""

    def build() -> DataFrame:
        t = ad_tables(spark, source_dir)
        touches = attribution.touch_candidates(t.exposures, t.ads, t.campaigns)
        rows = attribution.last_touch_rows(touches, attribution.unique_conversions(t.conversions))
        hours = F.expr("timestampdiff(SECOND, touch_ts, conversion_ts)") / 3600.0
        return periods.daily_conversions(rows.withColumn("hours", hours))

    return warehouse.ensure_table(
        spark, source_dir, namespace, "daily_conversions", ("exposures", "ads", "campaigns", "conversions"), build
    )


def period_reach(
    spark: SparkSession, source_dir: str, chosen: Iterable[periods.Period] = tuple(MONTHS), compared: str = "CAMP032"
) -> DataFrame:
    """Each campaign's estimated viewers in every run of calendar months, and those it shares with one campaign."""
    return periods.period_reach(store_daily_viewers(spark, source_dir), chosen, compared)


def conversion_quantiles(spark: SparkSession, source_dir: str, chosen: Iterable[periods.Period] = tuple(MONTHS)) -> DataFrame:
    """Typical and high value and delay of each campaign's conversions in every run of calendar months."""
    return periods.conversion_quantiles(store_daily_conversions(spark, source_dir), chosen)
