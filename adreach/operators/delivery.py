"""What campaigns delivered against what was planned and paid, and which of it people saw."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.sources.files import stored_step


def valid_plans(media_plans: DataFrame) -> DataFrame:
    """Each campaign's plan in force, the one agreed last: (campaign_id, currency, impression_goal)."""
    newest = media_plans.groupBy("campaign_id").agg(F.max(F.struct("plan_id", "currency", "impression_goal")).alias("p"))
    return newest.select("campaign_id", "p.currency", "p.impression_goal")


def campaign_pacing(
    raw: DataFrame, campaigns: DataFrame, media_plans: DataFrame, last_day: dt.date | None, tolerance_percent: int = 10
) -> DataFrame:
    """Delivered impressions against an even spread of the goal, for every flight day up to ``last_day``.

    A day is on pace while the sum delivered so far is within the tolerance
    of the plan, bounds included. The comparison is in whole numbers, so a
    sum exactly on a bound is never misjudged by rounding. Impressions
    outside the flight do not count. Campaigns without a goal or flight have
    no rows.
    """
    start, end = F.to_date("start_date"), F.to_date("end_date")
    flights = (
        campaigns.where("start_date <= end_date")
        .join(valid_plans(media_plans), "campaign_id")
        .where("impression_goal is not null")
        .select("campaign_id", F.col("impression_goal").alias("goal"), start.alias("first_day"), end.alias("end_day"))
    )
    until = F.least("end_day", F.lit(last_day).cast("date"))
    shown = flights.where(F.lit(last_day).cast("date") >= F.col("first_day"))
    days = shown.withColumn("day", F.explode(F.sequence("first_day", until)))
    daily = raw.groupBy("campaign_id", F.to_date("exposure_timestamp").alias("day")).agg(F.count("*").alias("impressions"))
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    paced = days.join(daily, ["campaign_id", "day"], "left").fillna(0, ["impressions"])
    paced = paced.withColumn("delivered", F.sum("impressions").over(so_far))
    length = F.datediff("end_day", "first_day") + 1
    due = F.col("goal") * (F.datediff("day", "first_day") + 1)  # planned * length
    reached = F.col("delivered") * length * 100
    status = (
        F.when(reached < due * (100 - tolerance_percent), "under")
        .when(reached > due * (100 + tolerance_percent), "over")
        .otherwise("on_pace")
    )
    return paced.select("campaign_id", "day", "impressions", "delivered", (due / length).alias("planned"), status.alias("status"))


def campaign_cost_report(raw: DataFrame, campaigns: DataFrame, media_plans: DataFrame, credited: DataFrame) -> DataFrame:
    """Cost per thousand impressions, per reached viewer and per credited conversion of every campaign.

    ``credited`` holds one row for each conversion with the campaign that gets
    it. Campaigns without impressions are kept with counts of 0; a cost is null
    when its count is 0 or the budget is missing. Amounts stay in the
    currency of the campaign's plan.
    """
    per_viewer = raw.groupBy("campaign_id", "viewer_id").agg(F.count("*").alias("n"))
    shown = per_viewer.groupBy("campaign_id").agg(F.sum("n").alias("impressions"), F.count("*").alias("reach"))
    converted = credited.groupBy("campaign_id").agg(F.count("*").alias("conversions"))
    plans = valid_plans(media_plans).select("campaign_id", F.upper("currency").alias("currency"))
    joined = campaigns.select("campaign_id", "budget")
    for part in (plans, shown, converted):
        joined = joined.join(part, "campaign_id", "left")
    counts = ["impressions", "reach", "conversions"]
    joined = joined.fillna(0, counts)
    return joined.select(
        "campaign_id", "currency", "budget", *counts,
        F.try_divide(F.col("budget") * 1000.0, "impressions").alias("cost_per_mille"),
        F.try_divide(F.col("budget").cast("double"), "reach").alias("cost_per_viewer"),
        F.try_divide(F.col("budget").cast("double"), "conversions").alias("cost_per_conversion"),
    )


def mark_invalid_traffic(raw: DataFrame, daily_limit: int = 50) -> DataFrame:
    """Add ``is_invalid`` to the impressions of viewers who saw over ``daily_limit`` on one day, campaigns taken together.

    These viewers are stored first. They are few, and once that is known the
    impressions need no shuffle to be compared with them.
    """
    dated = raw.where("exposure_timestamp is not null")
    daily = dated.groupBy("viewer_id", F.to_date("exposure_timestamp").alias("day")).agg(F.count("*").alias("n"))
    invalid = daily.where(F.col("n") > daily_limit).select("viewer_id").distinct()
    invalid = stored_step(invalid, "invalid_viewers").withColumn("_found", F.lit(True))
    marked = raw.join(invalid, "viewer_id", "left")
    return marked.select(*raw.columns, F.col("_found").isNotNull().alias("is_invalid"))


def invalid_traffic_report(marked: DataFrame) -> DataFrame:
    """Impressions and reach of every campaign, with and without the invalid viewers."""
    per_viewer = marked.groupBy("campaign_id", "viewer_id", "is_invalid").agg(F.count("*").alias("n"))
    return per_viewer.groupBy("campaign_id").agg(
        F.sum("n").alias("impressions"),
        F.sum(F.when(F.col("is_invalid"), F.col("n")).otherwise(0)).alias("invalid_impressions"),
        F.count("*").alias("reach"),
        F.count_if(~F.col("is_invalid")).alias("valid_reach"),
    )
