"""Order of campaigns by added viewers, and figures for any period, against plain computations."""

import bisect
import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adreach.operators import incremental_reach as coverage
from adreach.operators import periods
from adreach.operators import sql as statements
from adreach.plans import analytics
from adreach.plans import periods as plans

from helpers import data_dir, duck

ODD = data_dir("odd")
DAY = dt.timedelta(days=1)


def plain_order(pairs):
    """Greedy choice for each advertiser over sets of viewers."""
    seen = defaultdict(lambda: defaultdict(set))
    for advertiser, campaign, viewer in pairs:
        if advertiser is not None:
            seen[advertiser][campaign].add(viewer)
    rows = []
    for advertiser, campaigns in seen.items():
        reached, left = set(), dict(campaigns)
        for position in range(1, len(campaigns) + 1):
            best = min(left, key=lambda c: (-len(left[c] - reached), c))
            added = left.pop(best) - reached
            reached |= added
            rows.append((advertiser, position, best, len(campaigns[best]), len(added), len(reached)))
    return sorted(rows)


@pytest.mark.parametrize("together", [2, 3, 12])
def test_campaign_order_is_greedy(spark, together):
    draw = random.Random(8)
    pairs = [(draw.choice(["A", "B"]), f"C{draw.randint(1, 14):02}", draw.randint(0, 60)) for _ in range(260)]
    pairs += [("Alone", "C90", 1), ("Alone", "C91", 1), ("Alone", "C92", 1), (None, "C99", 1)] + pairs[:20]
    raw = spark.createDataFrame(pairs, "advertiser string, campaign_id string, viewer_id long")
    assert sorted(map(tuple, coverage.incremental_reach(raw, together).collect())) == plain_order(pairs)


def test_campaign_order_on_dirty_tables(spark):
    pairs = analytics.raw(spark, ODD, "advertiser", "viewer_id").select("advertiser", "campaign_id", "viewer_id").collect()
    assert sorted(map(tuple, analytics.incremental_reach(spark, ODD).collect())) == plain_order(pairs)
    empty = spark.createDataFrame([], "advertiser string, campaign_id string, viewer_id long")
    assert coverage.incremental_reach(empty).count() == 0


def test_month_runs():
    assert len(plans.MONTHS) == 105
    assert plans.MONTHS[0] == (dt.date(2023, 7, 1), dt.date(2023, 7, 31)) and (dt.date(2023, 7, 1), dt.date(2024, 8, 31)) in plans.MONTHS


CHOSEN = [(dt.date(2024, 1, 10), dt.date(2024, 1, 10)), (dt.date(2024, 1, 3), dt.date(2024, 5, 17)), (dt.date(2023, 7, 1), dt.date(2024, 8, 31))]


def test_large_audiences_stay_within_the_error(spark):
    days = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("campaign_id"),
        (F.col("id") % 90_001).alias("viewer_id"),
        F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, cast(id % 7 as int))").alias("exposure_timestamp"),
    )
    period = (dt.date(2024, 1, 2), dt.date(2024, 1, 5))
    rows = periods.period_reach(periods.daily_viewers(days), [period], "A").collect()
    inside = days.where("exposure_timestamp >= '2024-01-02' and exposure_timestamp < '2024-01-06'")
    per = {c: {r[0] for r in inside.where(F.col("campaign_id") == c).select("viewer_id").distinct().collect()} for c in "AB"}
    for row in rows:
        own = per[row.campaign_id]
        assert len(own) > 16384 and abs(row.approx_viewers - len(own)) <= 0.05 * len(own)
        assert abs(row.approx_shared - len(own & per["A"])) <= 0.05 * len(own | per["A"])


def test_summaries_answer_without_the_tables(spark, monkeypatch):
    plans.store_daily_viewers(spark, ODD)
    plans.store_daily_conversions(spark, ODD)
    for build in ("daily_viewers", "daily_conversions"):
        monkeypatch.delattr(periods, build)
    for df in (plans.period_reach(spark, ODD, CHOSEN[:1]), plans.conversion_quantiles(spark, ODD, CHOSEN[:1])):
        assert "daily_" in "".join(df.inputFiles()) and "exposures" not in "".join(df.inputFiles())


def within_rank(value, values, share):
    """Whether ``value`` is one of the values and its rank close enough to that of the exact quantile."""
    if not values:
        return value is None
    values.sort()
    low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
    wanted = math.ceil(round(share * len(values), 9))
    room = len(values) / 50 if len(values) >= 50 else 0
    return low <= high and low - room <= wanted <= high + room


def test_quantiles_of_any_period(spark):
    con = duck(ODD)
    text = statements.load("time_to_conversion").split("\nSELECT campaign_id, count(*) AS conversions")[0]
    text = text.replace("SELECT campaign_id, date_diff", "SELECT campaign_id, value, cts, date_diff")
    con.execute(f"CREATE TABLE credited AS {text} SELECT * FROM h")
    found = {(r.first_day, r.last_day, r.campaign_id): r for r in plans.conversion_quantiles(spark, ODD, CHOSEN).collect()}
    count = 0
    for first, last in CHOSEN:
        groups = defaultdict(list)
        for campaign, value, hours in con.execute(
            "SELECT campaign_id, value, hours FROM credited WHERE cts >= ? AND cts < ?", [first, last + DAY]
        ).fetchall():
            groups[campaign].append((value, hours))
        for campaign, rows in groups.items():
            row = found[first, last, campaign]
            assert row.conversions == len(rows)
            for at, name in enumerate(("value", "hours")):
                values = [r[at] for r in rows if r[at] is not None]
                assert within_rank(row[f"median_{name}"], list(values), 0.5) and within_rank(row[f"p90_{name}"], list(values), 0.9)
            count += 1
    assert count == len(found) > 50


def test_quantiles_of_many_values_and_of_none(spark):
    rows = spark.range(50_000).select(
        F.lit("A").alias("campaign_id"), F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, cast(id % 9 as int))").alias("conversion_ts"),
        (F.col("id") * 7919 % 50_000).cast("double").alias("value"), F.lit(None).cast("double").alias("hours"),
    )
    found = periods.conversion_quantiles(periods.daily_conversions(rows), [(dt.date(2024, 1, 1), dt.date(2024, 1, 31))]).first()
    assert within_rank(found.median_value, [float(i) for i in range(50_000)], 0.5)
    assert within_rank(found.p90_value, [float(i) for i in range(50_000)], 0.9)
    assert found.median_hours is None and found.p90_hours is None and found.conversions == 50_000
