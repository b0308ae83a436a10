"""campaign_raw stored for readers of one campaign and for readers of one day alike."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.operators import layout
from adreach.plans import analytics
from adreach.schemas import CAMPAIGN_RAW_COLUMNS
from adreach.sources import catalog
from adreach.sources.files import stored_step

NAMESPACE = "ad_two_way"
STORED = "campaign_raw_along_curve"
DAY = "exposure_day"  # Parquet statistics of dates can be used to skip, those of timestamps without a zone cannot
MOST_ROWS = 1_000_000
LEAST_PIECES = 1024
PIECE_ROWS_PROPERTY = "adreach.piece_rows"


def store_two_way(raw: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Store campaign_raw along a curve over campaign and day, replacing the table.

    A piece is a row group of at most a million rows, and smaller in a small
    table, so that there are always pieces to skip. ``<namespace>.campaign_raw``
    has the columns of campaign_raw; :func:`read_slice` filters quickly.
    """
    dated = raw.select(*CAMPAIGN_RAW_COLUMNS).withColumn(DAY, F.to_date("exposure_timestamp"))
    size = max(1, min(MOST_ROWS, -(-raw.count() // LEAST_PIECES)))
    catalog.replace_table(
        layout.along_curve(dated, "campaign_id", DAY), namespace, STORED,
        properties={PIECE_ROWS_PROPERTY: str(size)}, options={"parquet.block.row.count.limit": str(size)},
    )
    catalog.replace_view(raw.sparkSession, namespace, "campaign_raw", STORED, list(CAMPAIGN_RAW_COLUMNS), "TRUE")
    return catalog.read_stored(raw.sparkSession, namespace, "campaign_raw")


def read_slice(spark: SparkSession, campaign_id: str | None = None, day: dt.date | None = None, namespace: str = NAMESPACE) -> DataFrame:
    """The rows of one campaign, of one day, or of both, reading only the pieces that may hold them."""
    rows = catalog.read_stored(spark, namespace, STORED)
    for column, value in (("campaign_id", campaign_id), (DAY, day)):
        if value is not None:
            rows = rows.where(F.col(column) == value)
    return rows.select(*CAMPAIGN_RAW_COLUMNS)


def two_way_report(spark: SparkSession, namespace: str = NAMESPACE) -> DataFrame:
    """For every campaign and day, its rows and the rows of all pieces that a reader filtering on it cannot skip."""
    size = int(catalog.table_property(spark, namespace, STORED, PIECE_ROWS_PROPERTY))
    files = spark.read.parquet(catalog.stored_location(spark, namespace, STORED))
    piece = [F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / size).alias("piece")]
    found = []
    for column, name in (("campaign_id", "campaign_id"), (DAY, "day")):
        rows = files.select(*piece, F.col(column).cast("string").alias("value"))
        pieces = rows.groupBy("file", "piece").agg(
            F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("rows")
        )
        values = rows.where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("matching_rows"))
        read = layout.rows_read(pieces, values)
        found.append(read.select(F.lit(name).alias("filter_column"), F.col("value").alias("filter_value"), "matching_rows", "rows_read"))
    return found[0].unionByName(found[1])


def campaign_raw_two_way_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = analytics.raw(spark, source_dir, *CAMPAIGN_RAW_COLUMNS).select(*CAMPAIGN_RAW_COLUMNS)
    # Counted, divided along both columns, sampled and sorted: five passes, which would each join the tables again.
    store_two_way(stored_step(raw, "campaign_raw_two_way"))
    return two_way_report(spark)
