"""Reach and conversion figures for any period, from one stored summary per campaign and day.

A summary holds exact counts and a sketch: a theta sketch of the viewers, which
can be united over days and intersected between campaigns, or KLL sketches of
conversion values and delays, which give quantiles and can be merged. Periods
are pairs of a first and a last day, both included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of a count is about 1 / sqrt(2^14), 0.8 %; smaller numbers of viewers are exact.
VIEWER_PRECISION = 14
# Normalised rank error below 0.3 % with 99 % confidence; fewer than 1000 values are exact.
QUANTILE_SIZE = 1000

Period = tuple[dt.date, dt.date]


def month_runs(first: dt.date, months: int) -> list[Period]:
    """Every run of whole calendar months among ``months`` of them, from the month that begins with ``first``."""
    starts = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months + 1)]
    return [(starts[i], starts[j] - dt.timedelta(days=1)) for i in range(months) for j in range(i + 1, months + 1)]


def _by_period(daily: DataFrame, periods: Iterable[Period], merged: dict[str, Column]) -> DataFrame:
    """Merge daily summaries to one row per campaign and period.

    The first and last days of all periods cut time into spans. Days are merged
    to spans first, so a day in many periods is read and merged once. Each
    campaign's days are brought together before that: half-merged sketches
    take many times the room of the stored ones, and none of them is shuffled.
    """
    periods, day = sorted(set(periods)), dt.timedelta(days=1)
    cuts = sorted({d for first, last in periods for d in (first, last + day)})
    spans = list(zip(cuts, cuts[1:]))
    spark = daily.sparkSession
    days = [(begin + day * i, n) for n, (begin, end) in enumerate(spans) for i in range((end - begin).days)]
    covers = [(n, *p) for n, (begin, _) in enumerate(spans) for p in periods if p[0] <= begin <= p[1]]
    calendar, periods_of = spark.createDataFrame(days, "day date, span int"), spark.createDataFrame(covers, "span int, first_day date, last_day date")
    known = daily.repartition("campaign_id").join(F.broadcast(calendar), "day")
    by_span = known.groupBy("campaign_id", "span").agg(*[c.alias(n) for n, c in merged.items()])
    whole = by_span.join(F.broadcast(periods_of), "span")
    return whole.groupBy("first_day", "last_day", "campaign_id").agg(*[c.alias(n) for n, c in merged.items()])


def daily_viewers(raw: DataFrame) -> DataFrame:
    """Impressions and viewers of each campaign and day: campaign_id, day, impressions, viewers (a theta sketch)."""
    dated = raw.where("exposure_timestamp is not null")
    return dated.groupBy("campaign_id", F.to_date("exposure_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("impressions"), F.theta_sketch_agg("viewer_id", VIEWER_PRECISION).alias("viewers")
    )


def period_reach(daily: DataFrame, periods: Iterable[Period], compared: str) -> DataFrame:
    """Impressions, estimated viewers, and estimated viewers shared with campaign ``compared`` in each period.

    ``daily`` is what :func:`daily_viewers` returned. Campaigns without an
    impression in a period have no row for it.
    """
    merged = {"impressions": F.sum("impressions"), "viewers": F.theta_union_agg("viewers", VIEWER_PRECISION)}
    found = _by_period(daily, periods, merged)
    other = _by_period(daily.where(F.col("campaign_id") == compared), periods, merged)
    # One row for each period.
    other = F.broadcast(other.select("first_day", "last_day", F.col("viewers").alias("other")))
    both = found.join(other, ["first_day", "last_day"], "left")
    viewers = F.theta_sketch_estimate("viewers")
    shared = F.when(F.col("campaign_id") == compared, viewers).when(F.col("other").isNull(), F.lit(0))
    return both.select(
        "first_day", "last_day", "campaign_id", "impressions", viewers.alias("approx_viewers"),
        shared.otherwise(F.theta_sketch_estimate(F.theta_intersection("viewers", "other"))).alias("approx_shared"),
    )


def daily_conversions(touched: DataFrame) -> DataFrame:
    """Conversions of each campaign and day, with KLL sketches of their ``value`` and ``hours``.

    ``touched`` has a row for each credited conversion: campaign_id,
    conversion_ts, value and hours.
    """
    sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), QUANTILE_SIZE).alias(c) for c in ("value", "hours")]
    by_day = touched.groupBy("campaign_id", F.to_date("conversion_ts").alias("day"))
    return by_day.agg(F.count(F.lit(1)).alias("conversions"), *sketches)


def conversion_quantiles(daily: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Conversions of each campaign and period, with median and 90 % quantile of value and delay.

    ``daily`` is what :func:`daily_conversions` returned. A quantile is one of
    the values, and null when there is none.
    """
    sketches = {c: F.kll_merge_agg_double(c, QUANTILE_SIZE) for c in ("value", "hours")}
    found = _by_period(daily, periods, {"conversions": F.sum("conversions"), **sketches})

    def quantile(column: str, share: float) -> Column:
        return F.when(F.kll_sketch_get_n_double(column) > 0, F.kll_sketch_get_quantile_double(column, F.lit(share)))

    return found.select(
        "first_day", "last_day", "campaign_id", "conversions",
        *[quantile(c, p).alias(f"{n}_{c}") for c in ("value", "hours") for n, p in (("median", 0.5), ("p90", 0.9))],
    )
