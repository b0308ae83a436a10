"""Store clean copies of the six ad tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from adreach.operators import cleaning
from adreach.schemas import BASE_TABLES
from adreach.sources import catalog
from adreach.sources.files import ad_tables

#: Tables whose rows may be delivered more than once, with the key that copies share.
REDELIVERED = {"exposures": "exposure_id", "conversions": "conversion_id"}


def store_clean_tables(spark: SparkSession, tables, namespace: str) -> DataFrame:
    """Clean ``tables`` (a table for each attribute) into ``namespace`` and report the corrections per column.

    Each table is written once, with the names of the corrected columns in
    every row, to the namespace ``<namespace>_log``; the clean table is a view
    of it that has the columns of the raw one.
    """
    log, reports = f"{namespace}_log", []
    catalog.ensure_namespace(spark, namespace)
    for name in BASE_TABLES:
        raw = getattr(tables, name)
        if name in REDELIVERED:
            raw = raw.repartition(REDELIVERED[name]).distinct()
        clean = cleaning.cleaned_campaigns(raw) if name == "campaigns" else cleaning.cleaned(raw)
        stored = catalog.replace_table(clean, log, name)
        catalog.replace_view(spark, namespace, name, name, raw.columns, "TRUE", table_namespace=log)
        reports.append(cleaning.corrections(stored, name))
    return reduce(DataFrame.unionByName, reports)


def clean_ad_tables(spark: SparkSession, source_dir: str, namespace: str = "ad_clean") -> DataFrame:
    """Store the raw tables' clean versions as ``namespace``; the files stay as they are."""
    return store_clean_tables(spark, ad_tables(spark, source_dir), namespace)
