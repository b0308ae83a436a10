"""Synthetic dataset jobs: generate, store, and build KPIs over generated data.

Row counts default to the sizes of the tables in ``source_dir``. The values come
from the seed alone, and in the lifelike dataset also from the frequencies in
those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreach.operators import enrich, kpis
from adreach.plans.warehouse import row_counts
from adreach.schemas import BASE_TABLES
from adreach.sources import catalog, generate, lifelike
from adreach.sources.files import read_table

GENERATED_NAMESPACE = "ad_generated"
LIFELIKE_NAMESPACE = "ad_lifelike"
SIZED_TABLES = ("campaigns", "ads", "viewers", "exposures", "conversions")


def sizes_of(spark: SparkSession, source_dir: str) -> dict[str, int]:
    """Row counts of the given tables (Parquet footers; no values are read)."""
    return {t: read_table(spark, source_dir, t).count() for t in SIZED_TABLES}


def generate_ad_dataset(
    spark: SparkSession, counts: dict[str, int], seed: int = 42, namespace: str = GENERATED_NAMESPACE
) -> DataFrame:
    """Generate the six tables and store each in ``namespace``; returns (table_name, row_count)."""
    for name, df in generate.dataset(spark, counts, seed).items():
        catalog.replace_table(df, namespace, name)
    return row_counts(spark, namespace, BASE_TABLES)


def generate_lifelike_dataset(
    spark: SparkSession, given: dict[str, DataFrame], counts: dict[str, int], seed: int = 42, namespace: str = LIFELIKE_NAMESPACE
) -> DataFrame:
    """Generate and store the six tables with the frequencies of the given ones; returns both frequencies of each value."""
    tables, shares = lifelike.dataset(spark, given, counts, seed)
    stored = {name: catalog.replace_table(df, namespace, name) for name, df in tables.items()}
    return lifelike.compared(shares, stored)


def generated_kpis(spark: SparkSession, counts: dict[str, int], seed: int = 42, namespace: str = GENERATED_NAMESPACE) -> DataFrame:
    """Generate and store the dataset, then build and store campaign_raw and campaign_kpis over it."""
    generate_ad_dataset(spark, counts, seed, namespace)
    t = {name: catalog.read_stored(spark, namespace, name) for name in ("exposures", "viewers", "ads", "campaigns")}
    raw = catalog.replace_table(
        enrich.campaign_raw(t["exposures"], t["viewers"], t["ads"], t["campaigns"]), namespace, "campaign_raw"
    )
    return catalog.replace_table(kpis.campaign_kpis(raw), namespace, "campaign_kpis")


# Query entry points: (spark, source_dir) -> DataFrame.


def gen_campaigns(spark, source_dir, seed: int = 42):
    return generate.campaigns(spark, read_table(spark, source_dir, "campaigns").count(), seed)


def gen_ads(spark, source_dir, seed: int = 42):
    n = read_table(spark, source_dir, "ads").count()
    return generate.ads(spark, n, read_table(spark, source_dir, "campaigns").count(), seed)


def gen_viewers(spark, source_dir, seed: int = 42):
    return generate.viewers(spark, read_table(spark, source_dir, "viewers").count(), seed)


def gen_exposures(spark, source_dir, seed: int = 42):
    c = sizes_of(spark, source_dir)
    return generate.exposures(spark, c["exposures"], c["ads"], c["viewers"], seed)


def gen_conversions(spark, source_dir, seed: int = 42):
    c = sizes_of(spark, source_dir)
    return generate.conversions(spark, c["conversions"], c["viewers"], seed)


def gen_attributions(spark, source_dir, seed: int = 42):
    c = sizes_of(spark, source_dir)
    return generate.attributions(spark, c["conversions"], c["exposures"], seed)


def generate_ad_dataset_job(spark, source_dir, seed: int = 42):
    return generate_ad_dataset(spark, sizes_of(spark, source_dir), seed)


def generate_lifelike_dataset_job(spark, source_dir, seed: int = 42):
    given = {name: read_table(spark, source_dir, name) for name in SIZED_TABLES}
    return generate_lifelike_dataset(spark, given, sizes_of(spark, source_dir), seed)


def generated_kpis_job(spark, source_dir, seed: int = 42):
    return generated_kpis(spark, sizes_of(spark, source_dir), seed)
