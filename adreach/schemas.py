"""Declared schemas and value domains of the ad tables.

Every reader uses these schemas instead of inferring types, so a file whose
layout drifts is caught instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", S),
        T.StructField("advertiser", S),
        T.StructField("start_date", TS),
        T.StructField("end_date", TS),
        T.StructField("budget", L),
    ]
)

ADS = T.StructType(
    [
        T.StructField("ad_id", S),
        T.StructField("campaign_id", S),
        T.StructField("ad_format", S),
        T.StructField("ad_duration", L),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("viewer_id", S),
        T.StructField("age", L),
        T.StructField("gender", S),
        T.StructField("location", S),
    ]
)

EXPOSURES = T.StructType(
    [
        T.StructField("exposure_id", S),
        T.StructField("ad_id", S),
        T.StructField("viewer_id", S),
        T.StructField("timestamp", TS),
        T.StructField("device_type", S),
        T.StructField("content", S),
    ]
)

CONVERSIONS = T.StructType(
    [
        T.StructField("conversion_id", S),
        T.StructField("viewer_id", S),
        T.StructField("conversion_type", S),
        T.StructField("timestamp", TS),
        T.StructField("value", D),
    ]
)

ATTRIBUTIONS = T.StructType(
    [
        T.StructField("attribution_id", S),
        T.StructField("conversion_id", S),
        T.StructField("exposure_id", S),
        T.StructField("attribution_model", S),
        T.StructField("attribution_weight", D),
    ]
)

FILTER = T.StructType(
    [
        T.StructField("column", S),
        T.StructField("op", S),
        T.StructField("value", S),
    ]
)

SHARE_ACTIONS = T.StructType(
    [
        T.StructField("seq", L),
        T.StructField("acted_at", TS),
        T.StructField("share", S),
        T.StructField("action", S),
        T.StructField("source", S),
        T.StructField("is_schema", T.BooleanType()),
        T.StructField("alias", S),
        T.StructField("with_history", T.BooleanType()),
        T.StructField("filters", T.ArrayType(FILTER)),
    ]
)

SHARE_GRANTS = T.StructType(
    [
        T.StructField("recipient", S),
        T.StructField("share", S),
        T.StructField("granted_at", TS),
    ]
)

# The six raw ad tables, in the order they are loaded (parents first).
BASE_TABLES = ("campaigns", "ads", "viewers", "exposures", "conversions", "attributions")

MEDIA_PLANS = T.StructType(
    [
        T.StructField("plan_id", L),
        T.StructField("campaign_id", S),
        T.StructField("currency", S),
        T.StructField("impression_goal", L),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "campaigns": CAMPAIGNS,
    "ads": ADS,
    "viewers": VIEWERS,
    "exposures": EXPOSURES,
    "conversions": CONVERSIONS,
    "attributions": ATTRIBUTIONS,
    "share_actions": SHARE_ACTIONS,
    "share_grants": SHARE_GRANTS,
    "media_plans": MEDIA_PLANS,
}

# campaign_raw: one enriched impression per row, in logical column order.
CAMPAIGN_RAW_COLUMNS = (
    "campaign_id",
    "ad_id",
    "viewer_id",
    "exposure_id",
    "exposure_timestamp",
    "device_type",
    "content",
    "age",
    "gender",
    "location",
    "ad_format",
    "ad_duration",
    "advertiser",
    "campaign_start_date",
    "campaign_end_date",
    "budget",
)

CAMPAIGN_RAW_PARTITIONED_COLUMNS = CAMPAIGN_RAW_COLUMNS + ("exposure_year",)


def campaign_raw_partitioned_schema() -> T.StructType:
    types = {
        "exposure_timestamp": TS, "age": L, "ad_duration": L, "campaign_start_date": TS, "campaign_end_date": TS,
        "budget": L, "exposure_year": T.IntegerType(),
    }
    return T.StructType([T.StructField(c, types.get(c, S)) for c in CAMPAIGN_RAW_PARTITIONED_COLUMNS])


CAMPAIGN_KPI_COLUMNS = (
    "campaign_id",
    "total_viewers",
    "total_exposures",
    "total_budget",
    "avg_age",
    "median_age",
    "age_quartiles",
)

# Documented value domains, used by the data-quality profile.
AGE_RANGE = (18, 80)
GENDERS = ("M", "F", "Other")
AD_FORMATS = ("pre-roll", "mid-roll", "banner")
AD_DURATIONS = (15, 30, 60)
DEVICE_TYPES = ("mobile", "tablet", "smart_tv", "desktop")
CONVERSION_TYPES = ("subscription", "app_install", "content_view")
ATTRIBUTION_MODELS = ("last_touch", "first_touch", "linear", "time_decay")
VALUE_RANGE = (0.0, 100.0)
WEIGHT_RANGE = (0.0, 1.0)
