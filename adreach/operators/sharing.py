"""Shares, datasets and recipients as DataFrames.

The publishing log (share_actions) and the grants (share_grants) are small
control tables; every operator here is a DataFrame transformation of them.
Only where a predicate over table data is built from entitlements are the
entitlement rows collected -- they are metadata bounded by grants times
share entries, and turning them into literal predicates lets Spark prune
partitions instead of joining every fact row against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adreach.schemas import BASE_TABLES, FILTER

# Tables of the published ad schema, in catalog order.
AD_SCHEMA_TABLES = BASE_TABLES + ("campaign_raw", "campaign_kpis")

ENTRY_COLUMNS = ["share", "dataset", "source", "is_schema", "with_history", "filters", "added_seq"]


def empty_filters():
    return F.array().cast(T.ArrayType(FILTER))


def share_end_state(actions: DataFrame) -> DataFrame:
    """Replay the log in seq order to the entries each share holds at the end.

    The last statement on a (share, case-folded name) decides: an add leaves
    that entry, a remove leaves none. That equals a sequential replay, where
    a later add replaces and a remove of an absent name does nothing.
    """
    name = F.when(F.col("action") == "add", F.coalesce("alias", "source")).otherwise(F.col("alias"))
    named = actions.withColumn("dataset", F.lower(name)).where(F.col("dataset").isNotNull())
    latest = Window.partitionBy("share", "dataset").orderBy(F.col("seq").desc())
    last = named.withColumn("_rank", F.row_number().over(latest)).where(
        (F.col("_rank") == 1) & (F.col("action") == "add")
    )
    return last.select(
        "share",
        "dataset",
        "source",
        F.coalesce("is_schema", F.lit(False)).alias("is_schema"),
        F.coalesce("with_history", F.lit(False)).alias("with_history"),
        F.coalesce("filters", empty_filters()).alias("filters"),
        F.col("seq").alias("added_seq"),
    )


def share_datasets(entries: DataFrame, schema_tables: dict[str, list[str]] | None = None) -> DataFrame:
    """Expand schema entries into one dataset per table; direct entries win on a name clash.

    ``schema_tables`` maps a schema name to its tables (read from the catalog
    at call time by the caller); unknown schemas expand to the ad schema.
    """
    direct = entries.where(~F.col("is_schema")).select(
        "share", "dataset", "source", "with_history", "filters", "added_seq"
    )
    tables = F.array(*[F.lit(t) for t in AD_SCHEMA_TABLES])
    for schema, names in (schema_tables or {}).items():
        tables = F.when(F.col("source") == schema, F.array(*[F.lit(t) for t in names])).otherwise(tables)
    expanded = entries.where(F.col("is_schema")).select(
        "share", F.explode(tables).alias("table"), "added_seq"
    ).select(
        "share",
        F.col("table").alias("dataset"),
        F.col("table").alias("source"),
        F.lit(False).alias("with_history"),
        empty_filters().alias("filters"),
        "added_seq",
    )
    from_schema = expanded.join(direct.select("share", "dataset"), ["share", "dataset"], "left_anti")
    return direct.unionByName(from_schema)


def _filter_value(column: str, op: str | None = None):
    def matches(f):
        cond = f["column"] == column
        return cond & (f["op"] == op) if op else cond

    return F.get(F.filter("filters", matches), 0)["value"]


def recipient_entitlements(grants: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per recipient, share and dataset, with the campaign_raw slice it admits."""
    g = grants.select("recipient", "share").distinct()
    joined = g.join(datasets, "share")
    return joined.select(
        "recipient",
        "share",
        "dataset",
        "source",
        _filter_value("campaign_id", "=").alias("campaign_id"),
        _filter_value("campaign_id", "like").alias("campaign_pattern"),
        _filter_value("exposure_year").alias("year_pattern"),
    )


def access_audit(fanout: DataFrame) -> DataFrame:
    """Per campaign: the recipients that can read any of its rows, and the visible (recipient, row) pairs."""
    per_recipient = fanout.groupBy("campaign_id", "recipient").agg(F.count(F.lit(1)).alias("rows"))
    return per_recipient.groupBy("campaign_id").agg(
        F.array_sort(F.collect_list("recipient")).alias("recipients"),
        F.count(F.lit(1)).alias("n_recipients"),
        F.sum("rows").alias("visible_rows"),
    )
