"""Enrich impressions with their viewer, ad and campaign.

Re-delivered exposure rows are exact copies, so one row per exposure_id is a
``distinct()`` over the projected exposure columns after hash-partitioning
by a column that all copies share: one shuffle and no pointless map-side
combining of near-unique keys. Where the viewers are joined next, that column
is viewer_id, so that the join needs no shuffle of its own; elsewhere it is
exposure_id, which is balanced because the ids are (almost) unique.
Projecting first keeps the long ``content`` text out of the shuffle unless it
is asked for.

Joins are inner equi-joins on keys exactly as stored; null keys never match.
Ads and campaigns go to every machine where their counted rows allow it, as
finding an impression's ad by a shuffle would move and sort all impressions
once more. Other joins are left to adaptive execution, which broadcasts a
dimension only when its measured size is under the broadcast threshold and
otherwise runs a sort-merge join, splitting a hot key's partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.schemas import CAMPAIGN_RAW_COLUMNS

EXPOSURE_FIELDS = ("exposure_id", "ad_id", "viewer_id", "timestamp", "device_type", "content")
VIEWER_FIELDS = ("age", "gender", "location")
AD_FIELDS = ("ad_format", "ad_duration")
CAMPAIGN_FIELDS = {
    "advertiser": "advertiser",
    "campaign_start_date": "start_date",
    "campaign_end_date": "end_date",
    "budget": "budget",
}

# Ads, and campaigns, that are sent to every machine to join impressions: about 100 bytes of memory each.
BROADCAST_ROWS = 3_000_000
# Impressions in one task: their copies are dropped, and they are sorted to find their viewers, without spilling.
TASK_ROWS = 250_000


def dealt_out(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows hash-partitioned by some columns, in tasks of about :data:`TASK_ROWS` rows.

    Adaptive execution would join partitions up to a size on disk, which says
    little about the memory that narrow, well compressed rows take. Few rows
    are left to it, as it shares them out over all cores.
    """
    tasks = math.ceil(rows.count() / TASK_ROWS)
    return rows.repartition(tasks, *columns) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(*columns)


def unique_exposures(
    exposures: DataFrame, columns: tuple[str, ...] | list[str] = EXPOSURE_FIELDS, partition_by: str = "exposure_id"
) -> DataFrame:
    """One row per exposure_id with the requested exposure columns.

    Rows are hash-partitioned by ``partition_by`` first, one of these columns:
    that one shuffle already clusters every copy together, so the distinct
    runs without a second exchange, in tasks of limited size, and without a
    map-side pre-aggregation that could remove only the few copies.
    """
    cols = list(dict.fromkeys(["exposure_id", *columns]))
    return dealt_out(exposures.select(*cols), partition_by).distinct()


def _chosen_exposures(exposures: DataFrame, columns: tuple[str, ...] | list[str], repeats: bool) -> DataFrame:
    if repeats:
        return exposures.select(*dict.fromkeys(["exposure_id", *columns]))
    # Rows without a viewer match none; they would all lie in one partition.
    return unique_exposures(exposures.where(F.col("viewer_id").isNotNull()), columns, "viewer_id")


def exposures_with_year(exposures: DataFrame) -> DataFrame:
    """Every exposure row, repeats included, plus the calendar year it was shown."""
    return exposures.withColumn("exposure_year", F.year("timestamp"))


def exposure_viewers(exposures: DataFrame, viewers: DataFrame) -> DataFrame:
    """Distinct impressions of known viewers, with the viewer's demographics."""
    return unique_exposures(exposures).join(viewers, "viewer_id", "inner").select(
        "viewer_id", "exposure_id", "ad_id", "timestamp", "device_type", "content", "age", "gender", "location"
    )


def exposure_ads(exposures: DataFrame, ads: DataFrame) -> DataFrame:
    """Distinct impressions of known ads, with the ad's campaign, format and duration."""
    return unique_exposures(exposures).join(ads, "ad_id", "inner").select(
        "ad_id", "exposure_id", "viewer_id", "timestamp", "device_type", "content", "campaign_id", "ad_format", "ad_duration"
    )


def ad_campaigns(ads: DataFrame, campaigns: DataFrame, ad_columns=(), campaign_columns=()) -> DataFrame:
    """Ads whose campaign exists, with the requested campaign attributes."""
    a = ads.select(F.col("ad_id").cast("string").alias("ad_id"), "campaign_id", *ad_columns)
    c = campaigns.select(F.col("campaign_id").cast("string").alias("campaign_id"), *campaign_columns)
    return a.join(c, "campaign_id", "inner")


def _with_ads(impressions: DataFrame, ads: DataFrame, campaigns: DataFrame, ad_columns, campaign_columns) -> DataFrame:
    """Impressions whose ad and campaign exist, with the requested attributes of both.

    The planner takes the ads joined with their campaigns for far larger than
    they are, so they are counted here. A session that has switched broadcasts
    off gets none.
    """
    allowed = not impressions.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if not (allowed and all(t.count() <= BROADCAST_ROWS for t in (ads, campaigns))):
        return impressions.join(ad_campaigns(ads, campaigns, ad_columns, campaign_columns), "ad_id", "inner")
    a = ads.select(F.col("ad_id").cast("string").alias("ad_id"), "campaign_id", *ad_columns)
    c = campaigns.select(F.col("campaign_id").cast("string").alias("campaign_id"), *campaign_columns)
    return impressions.join(F.broadcast(a), "ad_id", "inner").join(F.broadcast(c), "campaign_id", "inner")


def exposure_campaigns(exposures: DataFrame, ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct impressions attached to their campaign through their ad."""
    e = unique_exposures(exposures, ("ad_id", "viewer_id", "timestamp"))
    return _with_ads(e, ads, campaigns, (), ("advertiser", "start_date", "end_date", "budget")).select(
        "campaign_id",
        "ad_id",
        "exposure_id",
        "viewer_id",
        F.col("timestamp").alias("exposure_timestamp"),
        "advertiser",
        F.col("start_date").alias("campaign_start_date"),
        F.col("end_date").alias("campaign_end_date"),
        "budget",
    )


def campaign_raw(
    exposures: DataFrame,
    viewers: DataFrame,
    ads: DataFrame,
    campaigns: DataFrame,
    columns: tuple[str, ...] | list[str] = CAMPAIGN_RAW_COLUMNS,
    repeats: bool = False,
) -> DataFrame:
    """The wide fact table: one row per distinct exposure whose viewer, ad and campaign exist.

    ``columns`` selects a subset of the sixteen columns; only the inputs
    those columns need are read and shuffled. With ``repeats``, re-delivered
    impressions stay: that saves a shuffle of all of them where copies cannot
    change the result, as in distinct counts, minima and maxima.
    """
    wanted = list(columns)
    exp_cols = ["ad_id", "viewer_id"]
    for out, src in (("exposure_timestamp", "timestamp"), ("device_type", "device_type"), ("content", "content")):
        if out in wanted:
            exp_cols.append(src)
    e = _chosen_exposures(exposures, exp_cols, repeats)
    # Dimension keys are compared as strings; the casts vanish when keys already are strings.
    v = viewers.select(F.col("viewer_id").cast("string").alias("viewer_id"), *[c for c in VIEWER_FIELDS if c in wanted])
    joined = _with_ads(
        e.join(v, "viewer_id", "inner"),
        ads,
        campaigns,
        [c for c in AD_FIELDS if c in wanted],
        [src for out, src in CAMPAIGN_FIELDS.items() if out in wanted],
    )
    renames = {"timestamp": "exposure_timestamp", **{src: out for out, src in CAMPAIGN_FIELDS.items()}}
    for src, out in renames.items():
        if src in joined.columns and src != out:
            joined = joined.withColumnRenamed(src, out)
    return joined.select(*wanted)


def with_exposure_year(raw: DataFrame) -> DataFrame:
    """campaign_raw plus exposure_year; an existing exposure_year is replaced, not duplicated."""
    return raw.withColumn("exposure_year", F.year("exposure_timestamp"))
