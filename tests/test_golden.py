"""A hand-made micro dataset whose KPIs are worked out by hand.

It covers a repeat viewer, a campaign with two ads, the year boundary, a
viewer in two campaigns, a null age, an ad of a missing campaign, a null
viewer key and a campaign without impressions.
"""

import datetime as dt

import pytest

from adreach import schemas
from adreach.operators import enrich, kpis
from adreach.sources.files import from_local


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    campaigns = from_local(
        spark,
        [
            ("CAMP001", "Alder Media", ts("2024-01-01 00:00:00"), ts("2024-06-30 00:00:00"), 10000),
            ("CAMP032", "Birch Labs", ts("2024-01-01 00:00:00"), ts("2024-12-31 00:00:00"), 500000),
            ("CAMP099", "Cedar Group", None, None, 20000),
        ],
        "campaigns",
    )
    ads = from_local(
        spark,
        [
            ("AD0001", "CAMP001", "banner", 15),
            ("AD0002", "CAMP001", "pre-roll", 30),
            ("AD0003", "CAMP032", "mid-roll", 60),
            ("AD0004", "CAMP777", "banner", 15),
        ],
        "ads",
    )
    viewers = from_local(
        spark,
        [
            ("VIEW00001", 20, "M", "Ashford"),
            ("VIEW00002", 30, "F", "Belvale"),
            ("VIEW00003", 40, "Other", "Clearmere"),
            ("VIEW00004", 80, "F", None),
            ("VIEW00005", None, None, "Dunport"),
        ],
        "viewers",
    )
    rows = [
        ("EXP000001", "AD0001", "VIEW00001", "2024-01-01 00:00:00"),
        ("EXP000002", "AD0001", "VIEW00001", "2024-02-29 12:00:00"),
        ("EXP000003", "AD0002", "VIEW00002", "2024-03-01 00:00:00"),
        ("EXP000004", "AD0002", "VIEW00004", "2024-08-24 00:00:00"),
        ("EXP000005", "AD0003", "VIEW00003", "2023-12-31 23:59:59"),
        ("EXP000006", "AD0003", "VIEW00004", "2024-01-01 00:00:00"),
        ("EXP000007", "AD0003", "VIEW00005", "2024-06-01 00:00:00"),
        ("EXP000008", "AD0004", "VIEW00001", "2024-06-01 00:00:00"),
        ("EXP000009", "AD0001", None, "2024-06-01 00:00:00"),
        ("EXP000002", "AD0001", "VIEW00001", "2024-02-29 12:00:00"),  # re-delivered copy
    ]
    exposures = from_local(spark, [(e, a, v, ts(t), "mobile", "made-up slogan") for e, a, v, t in rows], "exposures")
    return exposures, viewers, ads, campaigns


def test_campaign_raw_rows(tables):
    raw = enrich.campaign_raw(*tables)
    got = sorted(r["exposure_id"] for r in raw.collect())
    assert got == [f"EXP00000{i}" for i in range(1, 8)]
    assert tuple(raw.columns) == schemas.CAMPAIGN_RAW_COLUMNS


def test_year_slice(tables):
    raw = enrich.with_exposure_year(enrich.campaign_raw(*tables))
    camp032 = raw.where("campaign_id = 'CAMP032'")
    assert camp032.count() == 3
    assert camp032.where("cast(exposure_year as string) like '2024'").count() == 2


def test_kpis(tables):
    got = {r["campaign_id"]: r.asDict() for r in kpis.campaign_kpis(enrich.campaign_raw(*tables)).collect()}
    assert set(got) == {"CAMP001", "CAMP032"}
    a, b = got["CAMP001"], got["CAMP032"]
    assert (a["total_viewers"], a["total_exposures"], a["total_budget"]) == (3, 4, 10000)
    assert a["avg_age"] == pytest.approx(37.5)
    assert (a["median_age"], a["age_quartiles"]) == (20, [20, 30])
    assert (b["total_viewers"], b["total_exposures"], b["total_budget"]) == (3, 3, 500000)
    assert b["avg_age"] == pytest.approx(60.0)
    assert (b["median_age"], b["age_quartiles"]) == (40, [40, 80])


def test_all_null_ages_give_null_quantiles(spark, tables):
    exposures, viewers, ads, campaigns = tables
    raw = enrich.campaign_raw(exposures.where("viewer_id = 'VIEW00005'"), viewers, ads, campaigns)
    row = kpis.campaign_kpis(raw).first()
    assert row["avg_age"] is None and row["median_age"] is None and row["age_quartiles"] is None
    assert row["total_exposures"] == 1


def test_quantiles_never_interpolate(spark):
    raw = spark.createDataFrame(
        [("C", f"V{i}", f"E{i}", age, 1) for i, age in enumerate([10, 20, 30, 40])],
        "campaign_id string, viewer_id string, exposure_id string, age bigint, budget bigint",
    )
    row = kpis.campaign_kpis(raw).first()
    assert row["median_age"] == 20 and row["age_quartiles"] == [10, 30]
