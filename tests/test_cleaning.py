"""Clean ad tables: spellings, domains, repeated rows and the report of corrections."""

from types import SimpleNamespace

from adreach.plans.cleaning import clean_ad_tables, store_clean_tables
from adreach.schemas import BASE_TABLES
from adreach.sources.files import from_local

from helpers import data_dir


def test_values_get_one_spelling_and_repeated_rows_go(spark):
    # All rows are made up for this test.
    rows = {
        "campaigns": [("C1", " Acme", None, None, 5), ("C2", "ACME", None, None, 5), ("C3", "Acme ", None, None, 5),
                      ("C4", "beta", None, None, 5), ("C5", "Beta", None, None, None), ("C6", None, None, None, 5)],
        "ads": [(" A1", "C1", "Banner ", 15), ("A2", "C1", "popup", 16)],
        "viewers": [("V1", 17, "m", " Rome "), ("V2", 18, "OTHER", "")],
        "exposures": [("E1", "A1", "V1", None, "Mobile", "x ")] * 3 + [("E2", "A1", "V1", None, None, None)],
        "conversions": [("X1", "V1", "subscription", None, float("nan"))] * 2,
        "attributions": [],
    }
    tables = SimpleNamespace(**{name: from_local(spark, data, name) for name, data in rows.items()})
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in store_clean_tables(spark, tables, "clean_small").collect()}

    def stored(name):
        return sorted((tuple(r) for r in spark.table(f"clean_small.{name}").collect()), key=str)

    assert [r[1] for r in stored("campaigns")] == ["Acme", "Acme", "Acme", "Beta", "Beta", None]
    assert stored("ads") == [(" A1", "C1", "banner", 15), ("A2", "C1", None, None)]
    assert stored("viewers") == [("V1", None, "M", "Rome"), ("V2", 18, "Other", "")]
    assert stored("exposures") == [("E1", "A1", "V1", None, "mobile", "x"), ("E2", "A1", "V1", None, None, None)]
    assert stored("conversions") == [("X1", "V1", "subscription", None, None)]
    assert report["campaigns", "advertiser"] == (6, 4, 0)
    assert report["ads", "ad_format"] == (2, 1, 1)
    assert report["ads", "ad_id"] == (2, 0, 0)
    assert report["viewers", "age"] == (2, 0, 1)
    assert report["exposures", "device_type"] == (2, 1, 0)
    assert report["conversions", "value"] == (1, 0, 1)
    assert report["attributions", "attribution_weight"] == (0, 0, 0)


def test_cleaning_again_changes_nothing(spark):
    first = clean_ad_tables(spark, data_dir("odd"), "clean_once")
    assert first.selectExpr("sum(changed + nulled)").first()[0] > 0
    once = SimpleNamespace(**{name: spark.table(f"clean_once.{name}") for name in BASE_TABLES})
    again = store_clean_tables(spark, once, "clean_twice")
    assert again.selectExpr("sum(changed + nulled)").first()[0] == 0
    for name in BASE_TABLES:
        twice = spark.table(f"clean_twice.{name}")
        assert twice.schema == getattr(once, name).schema
        assert twice.exceptAll(getattr(once, name)).isEmpty() and getattr(once, name).exceptAll(twice).isEmpty()
