"""Campaign KPIs and audience breakdowns over campaign_raw.

All functions take rows shaped like campaign_raw (one row per distinct
matched exposure) and return small per-group results.

The common plan shape is *pre-aggregate, then aggregate*: rows are first
counted per (group, viewer) with map-side combining, so a viewer seen a
million times -- or a campaign holding a third of all rows -- is one row
per map task in the shuffle, and distinct reach becomes a plain count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.functions.quantiles import discrete_quantiles, quantile_column, with_running_counts
from adreach.session import checkpoint_root

MEDIAN = {"median_age": 0.5}
QUARTILES = {"age_q25": 0.25, "age_q75": 0.75}
PAIRS_PER_TASK = 1_000_000  # pairs of one viewer's advertisers that a task counts, about


def campaign_kpis(raw: DataFrame) -> DataFrame:
    """Per-campaign reach, impressions, budget, mean age and exact age quantiles.

    Plan: (campaign, viewer, age) counts -> (campaign, age) histogram ->
    one running-sum window per campaign over the histogram. Every measure
    comes out of that single pass; ages count once per impression.
    """
    per_viewer = raw.groupBy("campaign_id", "viewer_id", "age").agg(
        F.count("exposure_id").alias("n"), F.max("budget").alias("budget")
    )
    hist = per_viewer.groupBy("campaign_id", "age").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("n").alias("exposures"), F.max("budget").alias("budget")
    )
    ranked = with_running_counts(hist, ["campaign_id"], "age", "exposures")
    aged = F.when(F.col("age").isNotNull(), F.col("exposures"))
    out = ranked.groupBy("campaign_id").agg(
        F.sum("viewers").alias("total_viewers"),
        F.sum("exposures").alias("total_exposures"),
        F.max("budget").alias("total_budget"),
        (F.sum(F.col("age") * F.col("exposures")) / F.sum(aged)).cast("double").alias("avg_age"),
        quantile_column(0.5, "age").alias("median_age"),
        quantile_column(0.25, "age").alias("_q25"),
        quantile_column(0.75, "age").alias("_q75"),
    )
    return out.select(
        "campaign_id",
        "total_viewers",
        "total_exposures",
        "total_budget",
        "avg_age",
        "median_age",
        F.when(F.col("_q25").isNotNull(), F.array("_q25", "_q75")).alias("age_quartiles"),
    )


def campaign_reach(raw: DataFrame) -> DataFrame:
    return raw.groupBy("campaign_id").agg(F.countDistinct("viewer_id").alias("total_viewers"))


def campaign_impressions(raw: DataFrame) -> DataFrame:
    return raw.groupBy("campaign_id").agg(F.count("exposure_id").alias("total_exposures"))


def campaign_budget(raw: DataFrame) -> DataFrame:
    """The campaign's own budget (constant per campaign), never a sum over impressions."""
    return raw.groupBy("campaign_id").agg(F.max("budget").alias("total_budget"))


def campaign_avg_age(raw: DataFrame) -> DataFrame:
    return raw.groupBy("campaign_id").agg(F.avg("age").alias("avg_age"))


def campaign_median_age(raw: DataFrame) -> DataFrame:
    # The histogram keeps the null-age bucket, so every campaign with rows has a row.
    return discrete_quantiles(raw, ["campaign_id"], "age", MEDIAN)


def campaign_age_quartiles(raw: DataFrame) -> DataFrame:
    return discrete_quantiles(raw, ["campaign_id"], "age", QUARTILES)


def audience_profile(raw: DataFrame) -> DataFrame:
    """Impressions and reach per campaign, gender and ten-year age band, with impression share."""
    per_viewer = raw.groupBy("campaign_id", "viewer_id", "gender", "age").agg(F.count(F.lit(1)).alias("n"))
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    groups = per_viewer.groupBy("campaign_id", "gender", band.alias("age_band")).agg(
        F.sum("n").alias("impressions"), F.count(F.lit(1)).alias("viewers")
    )
    campaign_total = F.sum("impressions").over(Window.partitionBy("campaign_id"))
    return groups.withColumn("impression_share", F.col("impressions") / campaign_total).select(
        "campaign_id", "gender", "age_band", "impressions", "viewers", "impression_share"
    )


def kpi_rollup(raw: DataFrame) -> DataFrame:
    """Impressions and distinct reach at campaign, advertiser and overall level (one rollup).

    The rollup runs over (advertiser, campaign, viewer) counts, so its three
    grouping levels expand those triples, not every impression.
    """
    triples = raw.groupBy("advertiser", "campaign_id", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    rolled = triples.rollup("advertiser", "campaign_id").agg(
        F.sum("n").alias("impressions"),
        F.countDistinct("viewer_id").alias("viewers"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "campaign").when(F.col("_gid") == 1, "advertiser").otherwise("total")
    return rolled.select(level.alias("level"), "advertiser", "campaign_id", "impressions", "viewers")


def audience_overlap(raw: DataFrame) -> DataFrame:
    """Shared viewers and Jaccard index of every two campaigns of one advertiser.

    Each (advertiser, campaign, viewer) triple is kept once; the self-join on
    (advertiser, viewer) pairs a viewer's campaigns of that advertiser, so the
    work per viewer is bounded by the advertiser's campaign count, not by
    how often the viewer was seen.
    """
    seen = raw.where(F.col("advertiser").isNotNull()).select("advertiser", "campaign_id", "viewer_id").distinct()
    reach = seen.groupBy("advertiser", "campaign_id").agg(F.count(F.lit(1)).alias("viewers"))
    # Only viewers of two or more of an advertiser's campaigns can be shared; the rest never enter the join.
    several = seen.groupBy("advertiser", "viewer_id").agg(F.count(F.lit(1)).alias("k")).where("k >= 2")
    candidates = seen.join(several.select("advertiser", "viewer_id"), ["advertiser", "viewer_id"], "left_semi")
    a = candidates.alias("a")
    b = candidates.alias("b")
    pairs = a.join(
        b,
        (F.col("a.advertiser") == F.col("b.advertiser"))
        & (F.col("a.viewer_id") == F.col("b.viewer_id"))
        & (F.col("a.campaign_id") < F.col("b.campaign_id")),
    )
    shared = pairs.groupBy(
        F.col("a.advertiser").alias("advertiser"),
        F.col("a.campaign_id").alias("campaign_a"),
        F.col("b.campaign_id").alias("campaign_b"),
    ).agg(F.count(F.lit(1)).alias("shared_viewers"))
    ra = reach.select("advertiser", F.col("campaign_id").alias("campaign_a"), F.col("viewers").alias("viewers_a"))
    rb = reach.select("advertiser", F.col("campaign_id").alias("campaign_b"), F.col("viewers").alias("viewers_b"))
    out = shared.join(ra, ["advertiser", "campaign_a"]).join(rb, ["advertiser", "campaign_b"])
    jaccard = F.col("shared_viewers") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared_viewers"))
    return out.select(
        "advertiser", "campaign_a", "campaign_b", "shared_viewers", "viewers_a", "viewers_b", jaccard.alias("jaccard")
    )


def top_campaigns_by_reach(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k campaigns with the largest reach; ties by campaign_id. A distributed top-k."""
    per = raw.groupBy("campaign_id").agg(
        F.countDistinct("viewer_id").alias("total_viewers"), F.count(F.lit(1)).alias("total_exposures")
    )
    top = per.orderBy(F.col("total_viewers").desc(), F.col("campaign_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_viewers").desc(), F.col("campaign_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "campaign_id", "total_viewers", "total_exposures")


def location_reach(raw: DataFrame) -> DataFrame:
    """Per location: distinct viewers, impressions and distinct campaigns.

    Rows are first counted per (location, campaign, viewer) with map-side
    combining, so the two distinct counts work on those triples, not on
    every impression.
    """
    triples = raw.groupBy("location", "campaign_id", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    return triples.groupBy("location").agg(
        F.countDistinct("viewer_id").alias("viewers"),
        F.sum("n").alias("impressions"),
        F.countDistinct("campaign_id").alias("campaigns"),
    )


def campaign_flight_compliance(raw: DataFrame) -> DataFrame:
    ts, start, end = F.col("exposure_timestamp"), F.col("campaign_start_date"), F.col("campaign_end_date")
    unknown = ts.isNull() | start.isNull() | end.isNull()
    inside = ~unknown & (start <= ts) & (ts <= end)
    return raw.groupBy("campaign_id").agg(
        F.count(F.when(inside, 1)).alias("in_flight"),
        F.count(F.when(~unknown & ~inside, 1)).alias("out_of_flight"),
        F.count(F.when(unknown, 1)).alias("unknown_flight"),
    )


def approx_campaign_reach(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ reach per campaign: one pass, fixed-size sketches merged across tasks."""
    return raw.groupBy("campaign_id").agg(
        F.approx_count_distinct("viewer_id", rsd).alias("approx_viewers"), F.count(F.lit(1)).alias("total_exposures")
    )


def approx_daily_reach(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    day = F.to_date("exposure_timestamp").alias("day")
    return (
        raw.where(F.col("exposure_timestamp").isNotNull())
        .groupBy(day)
        .agg(F.approx_count_distinct("viewer_id", rsd).alias("approx_viewers"), F.count(F.lit(1)).alias("impressions"))
    )


def advertiser_kpis(raw: DataFrame) -> DataFrame:
    """Per advertiser: campaigns, impressions, reach deduplicated across its campaigns, budget summed once per campaign.

    One aggregation groups the counted (campaign, viewer) pairs both by
    campaign and by viewer, and the second one adds up each kind.
    """
    pairs = raw.groupBy("advertiser", "campaign_id", "viewer_id").agg(F.count("*").alias("n"), F.max("budget").alias("budget"))
    both = pairs.groupingSets(
        [["advertiser", "campaign_id"], ["advertiser", "viewer_id"]], "advertiser", "campaign_id", "viewer_id"
    ).agg(F.sum("n").alias("n"), F.max("budget").alias("budget"), F.grouping("viewer_id").alias("by_campaign"))
    by_campaign = F.col("by_campaign") == 1
    return both.groupBy("advertiser").agg(
        F.count_if(by_campaign).alias("campaigns"),
        F.sum(F.when(by_campaign, F.col("n"))).alias("total_exposures"),
        F.count_if(~by_campaign).alias("total_viewers"),
        F.sum(F.when(by_campaign, F.col("budget"))).alias("total_budget"),
    )


def advertiser_audience_overlap(raw: DataFrame) -> DataFrame:
    """Shared viewers and Jaccard index of every two advertisers, over all their campaigns.

    A viewer counts once for an advertiser. Each viewer's advertisers are
    gathered and written once, then paired in as many tasks as the number of
    pairs asks for, so that the counts a task holds do not grow with the input.
    """
    checkpoint_root(raw.sparkSession)
    seen = raw.where("advertiser is not null").groupBy("viewer_id").agg(F.sort_array(F.collect_set("advertiser")).alias("all")).checkpoint()
    reach = seen.select(F.explode("all").alias("advertiser")).groupBy("advertiser").agg(F.count("*").alias("viewers"))
    several = seen.withColumn("k", F.size("all").cast("long")).where("k >= 2")
    pairs = several.agg(F.sum(F.expr("k * (k - 1) div 2"))).first()[0] or 0
    dealt = several.repartition(math.ceil(pairs / PAIRS_PER_TASK) or 1, "viewer_id")
    first = dealt.select("all", "k", F.posexplode("all").alias("place", "advertiser_a")).where("place < k - 1")
    later = F.slice("all", F.col("place") + 2, F.col("k").cast("int"))
    shared = first.select("advertiser_a", F.explode(later).alias("advertiser_b"))
    shared = shared.groupBy("advertiser_a", "advertiser_b").agg(F.count("*").alias("shared_viewers"))
    for side in "ab":
        shared = shared.join(reach.toDF(f"advertiser_{side}", f"viewers_{side}"), f"advertiser_{side}")
    either = F.col("viewers_a") + F.col("viewers_b") - F.col("shared_viewers")
    return shared.select(
        "advertiser_a", "advertiser_b", "shared_viewers", "viewers_a", "viewers_b", (F.col("shared_viewers") / either).alias("jaccard")
    )


def campaign_daily_kpis(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("exposure_timestamp").isNotNull())
        .groupBy("campaign_id", F.to_date("exposure_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("impressions"), F.countDistinct("viewer_id").alias("viewers"))
    )


def campaign_frequency(raw: DataFrame) -> DataFrame:
    """How many viewers saw each campaign exactly k times."""
    per_viewer = raw.groupBy("campaign_id", "viewer_id").agg(F.count(F.lit(1)).alias("frequency"))
    return per_viewer.groupBy("campaign_id", "frequency").agg(F.count(F.lit(1)).alias("viewers"))


def campaign_cumulative_reach(raw: DataFrame) -> DataFrame:
    """Viewers first reached per campaign and day, and the running distinct reach.

    Each viewer's days are kept once; the first of them is the day on which
    the viewer is new.
    """
    days = raw.where(F.col("exposure_timestamp").isNotNull()).select(
        "campaign_id", "viewer_id", F.to_date("exposure_timestamp").alias("day")
    ).distinct()
    first = F.min("day").over(Window.partitionBy("campaign_id", "viewer_id"))
    new = days.withColumn("is_new", F.col("day") == first).groupBy("campaign_id", "day").agg(
        F.count_if("is_new").alias("new_viewers")
    )
    running = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.withColumn("cumulative_reach", F.sum("new_viewers").over(running))


def kpis_by_device(raw: DataFrame) -> DataFrame:
    return raw.groupBy("campaign_id", "device_type").agg(
        F.count(F.lit(1)).alias("impressions"), F.countDistinct("viewer_id").alias("viewers")
    )


def kpis_by_format(raw: DataFrame) -> DataFrame:
    """Per ad format and duration: distinct campaigns, impressions and distinct viewers (over pre-counted triples)."""
    triples = raw.groupBy("ad_format", "ad_duration", "campaign_id", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    return triples.groupBy("ad_format", "ad_duration").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        F.sum("n").alias("impressions"),
        F.countDistinct("viewer_id").alias("viewers"),
    )


def frequency_cap_report(raw: DataFrame, cap: int = 3) -> DataFrame:
    """Per campaign and day: viewers over a frequency cap and the impressions beyond it.

    Counts are per (campaign, day, viewer) first, with map-side combining, so
    an automated client with millions of impressions is one row per task.
    """
    dated = raw.where(F.col("exposure_timestamp").isNotNull())
    per_viewer = dated.groupBy("campaign_id", F.to_date("exposure_timestamp").alias("day"), "viewer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_viewer.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum("n").alias("impressions"),
        F.count(F.when(F.col("n") > cap, 1)).alias("capped_viewers"),
        F.sum(F.greatest(F.col("n") - F.lit(cap), F.lit(0))).alias("excess_impressions"),
    )


def campaign_kpis_by_version(raw: DataFrame, version: F.Column, versions: int) -> DataFrame:
    """campaign_kpis of several cumulative versions in one pass over ``raw``.

    ``version`` gives, per row, the first version that contains it (rows of
    version v are in every later version too; null means in none). Versions
    are numbered from 1. Rows are counted per (campaign, viewer, age) first,
    with a column for each version, and become one row for each version only
    in the (campaign, age) histogram, which is small.
    """
    numbers, exposure = range(1, versions + 1), F.col("exposure_id")
    per_viewer = (
        raw.withColumn("_v", version)
        .where(F.col("_v") <= versions)
        .groupBy("campaign_id", "viewer_id", "age")
        .agg(F.min("_v").alias("_first"), F.max("budget").alias("budget"), *[F.count(F.when(F.col("_v") <= n, exposure)).alias(f"n{n}") for n in numbers])
    )

    def state(n: int) -> Column:
        known = F.col("_first") <= n
        budget = F.max(F.when(known, F.col("budget")))
        return F.struct(
            F.lit(n).alias("snapshot_version"), F.sum(f"n{n}").alias("exposures"), F.count_if(known).alias("viewers"), budget.alias("budget")
        )

    states = per_viewer.groupBy("campaign_id", "age").agg(F.array(*[state(n) for n in numbers]).alias("states"))
    hist = states.select("campaign_id", "age", F.inline("states")).where("viewers > 0")
    ranked = with_running_counts(hist, ["campaign_id", "snapshot_version"], "age", "exposures")
    aged = F.when(F.col("age").isNotNull(), F.col("exposures"))
    out = ranked.groupBy("campaign_id", "snapshot_version").agg(
        F.sum("viewers").alias("total_viewers"),
        F.sum("exposures").alias("total_exposures"),
        F.max("budget").alias("total_budget"),
        (F.sum(F.col("age") * F.col("exposures")) / F.sum(aged)).cast("double").alias("avg_age"),
        quantile_column(0.5, "age").alias("median_age"),
        quantile_column(0.25, "age").alias("_q25"),
        quantile_column(0.75, "age").alias("_q75"),
    )
    return out.select(
        F.col("snapshot_version").cast("int").alias("snapshot_version"),
        "campaign_id",
        "total_viewers",
        "total_exposures",
        "total_budget",
        "avg_age",
        "median_age",
        F.when(F.col("_q25").isNotNull(), F.array("_q25", "_q75")).alias("age_quartiles"),
    )
