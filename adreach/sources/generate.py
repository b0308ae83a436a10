"""Generate a repeatable synthetic advertising dataset of any size.

Each table is a projection of ``spark.range(1, n + 1)`` with the hash draws
of :mod:`adreach.functions.draws`: no shuffle, no driver-side data, the same
rows for the same parameters on any cluster size. Foreign keys are drawn
from the dense parent key range, so every key resolves without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach import schemas
from adreach.functions import draws as d

WINDOW_START = "2024-01-01 00:00:00"
WINDOW_END = "2024-08-24 00:00:00"
ROWS_PER_PARTITION = 2_000_000

# Word lists for invented names: company names, city names and slogans.
COMPANY_NAMES = (
    "Alder", "Birch", "Cobalt", "Dune", "Ember", "Fable", "Granite", "Harbor", "Iris", "Juniper",
    "Kestrel", "Lumen", "Maple", "Nimbus", "Onyx", "Pebble", "Quarry", "Raven", "Sable", "Tidal",
    "Umber", "Vesper", "Willow", "Yarrow", "Zephyr", "Aster", "Brook", "Cedar", "Delta", "Falcon",
)
COMPANY_SUFFIXES = ("Media", "Labs", "Group", "Partners", "Studios", "Networks", "Holdings", "Works")
CITY_STEMS = (
    "Ash", "Bel", "Clear", "Dun", "Elm", "Fair", "Glen", "High", "Iron", "King",
    "Lin", "Mill", "Oak", "Pine", "Red", "Silver", "Stone", "Thorn", "West", "Wolf",
)
CITY_ENDINGS = ("ford", "field", "haven", "ton", "bridge", "wood", "port", "stead", "mere", "vale")
SLOGAN_OPENERS = (
    "Always", "Simply", "Truly", "Boldly", "Quietly", "Brightly", "Freshly", "Smartly",
)
SLOGAN_VERBS = ("streaming", "connecting", "building", "moving", "sharing", "shaping", "powering", "crafting")
SLOGAN_OBJECTS = (
    "your evenings", "better stories", "bigger screens", "every moment", "the weekend",
    "local heroes", "new ideas", "fresh mornings", "the whole family", "what matters",
)


def _ids(spark: SparkSession, n: int) -> DataFrame:
    parts = max(spark.sparkContext.defaultParallelism, -(-int(n) // ROWS_PER_PARTITION))
    return spark.range(1, int(n) + 1, 1, parts)


def _company(seed: int, tag: str) -> F.Column:
    return d.phrase(seed, tag, [COMPANY_NAMES, COMPANY_SUFFIXES])


def _city(seed: int, tag: str) -> F.Column:
    return d.phrase(seed, tag, [CITY_STEMS, CITY_ENDINGS], sep="")


def _slogan(seed: int, tag: str) -> F.Column:
    return d.phrase(seed, tag, [SLOGAN_OPENERS, SLOGAN_VERBS, SLOGAN_OBJECTS])


def campaigns(spark: SparkSession, n: int, seed: int = 42, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    return _ids(spark, n).select(
        d.key("CAMP", 3, F.col("id")).alias("campaign_id"),
        _company(seed, "campaigns.advertiser").alias("advertiser"),
        d.timestamp_between(seed, "campaigns.start_date", start, end).alias("start_date"),
        d.timestamp_between(seed, "campaigns.end_date", start, end).alias("end_date"),
        d.uniform_int(seed, "campaigns.budget", 10_000, 1_000_000).alias("budget"),
    )


def ads(spark: SparkSession, n: int, n_campaigns: int, seed: int = 42) -> DataFrame:
    return _ids(spark, n).select(
        d.key("AD", 4, F.col("id")).alias("ad_id"),
        d.foreign_key(seed, "ads.campaign_id", "CAMP", 3, n_campaigns).alias("campaign_id"),
        d.choice(seed, "ads.ad_format", schemas.AD_FORMATS).alias("ad_format"),
        d.choice(seed, "ads.ad_duration", schemas.AD_DURATIONS).cast("long").alias("ad_duration"),
    )


def viewers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    lo, hi = schemas.AGE_RANGE
    return _ids(spark, n).select(
        d.key("VIEW", 5, F.col("id")).alias("viewer_id"),
        d.uniform_int(seed, "viewers.age", lo, hi).alias("age"),
        d.choice(seed, "viewers.gender", schemas.GENDERS).alias("gender"),
        _city(seed, "viewers.location").alias("location"),
    )


def exposures(
    spark: SparkSession, n: int, n_ads: int, n_viewers: int, seed: int = 42, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    return _ids(spark, n).select(
        d.key("EXP", 6, F.col("id")).alias("exposure_id"),
        d.foreign_key(seed, "exposures.ad_id", "AD", 4, n_ads).alias("ad_id"),
        d.foreign_key(seed, "exposures.viewer_id", "VIEW", 5, n_viewers).alias("viewer_id"),
        d.timestamp_between(seed, "exposures.timestamp", start, end).alias("timestamp"),
        d.choice(seed, "exposures.device_type", schemas.DEVICE_TYPES).alias("device_type"),
        _slogan(seed, "exposures.content").alias("content"),
    )


def conversions(
    spark: SparkSession, n: int, n_viewers: int, seed: int = 42, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    return _ids(spark, n).select(
        d.key("CONV", 6, F.col("id")).alias("conversion_id"),
        d.foreign_key(seed, "conversions.viewer_id", "VIEW", 5, n_viewers).alias("viewer_id"),
        d.choice(seed, "conversions.conversion_type", schemas.CONVERSION_TYPES).alias("conversion_type"),
        d.timestamp_between(seed, "conversions.timestamp", start, end).alias("timestamp"),
        d.uniform_real(seed, "conversions.value", 0.0, 100.0).alias("value"),
    )


def attributions(spark: SparkSession, n_conversions: int, n_exposures: int, seed: int = 42) -> DataFrame:
    return _ids(spark, n_conversions).select(
        d.key("ATTR", 6, F.col("id")).alias("attribution_id"),
        d.key("CONV", 6, F.col("id")).alias("conversion_id"),
        d.foreign_key(seed, "attributions.exposure_id", "EXP", 6, n_exposures).alias("exposure_id"),
        d.choice(seed, "attributions.attribution_model", schemas.ATTRIBUTION_MODELS).alias("attribution_model"),
        d.uniform_real(seed, "attributions.attribution_weight", 0.0, 1.0).alias("attribution_weight"),
    )


def dataset(spark: SparkSession, counts: dict[str, int], seed: int = 42) -> dict[str, DataFrame]:
    """All six tables from row counts keyed by table name."""
    c = counts
    return {
        "campaigns": campaigns(spark, c["campaigns"], seed),
        "ads": ads(spark, c["ads"], c["campaigns"], seed),
        "viewers": viewers(spark, c["viewers"], seed),
        "exposures": exposures(spark, c["exposures"], c["ads"], c["viewers"], seed),
        "conversions": conversions(spark, c["conversions"], c["viewers"], seed),
        "attributions": attributions(spark, c["conversions"], c["exposures"], seed),
    }
