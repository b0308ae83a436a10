"""Stored tables, partition layout, publishing and recipient isolation."""

import contextlib
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from adreach.sources import catalog
from adreach.sources.files import SchemaMismatch, read_table

from helpers import data_dir

SF = data_dir("sf0.01")


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_tiny_partitions_are_written_by_many_tasks(spark):
    rows = spark.range(60).select(F.concat(F.lit("it's 0"), "id").alias("name"), F.col("id").alias("n"))
    rows = rows.unionByName(spark.createDataFrame([(None, -1)], "name string, n long"))
    stored = catalog.replace_table(rows, "tiny", "names", partition_by=("name",), small_partitions=True)
    assert sorted(stored.collect(), key=lambda r: r["n"]) == sorted(rows.collect(), key=lambda r: r["n"])
    assert stored.where("name = \"it's 07\"").first()["n"] == 7
    files = [os.path.basename(f) for f in stored.inputFiles()]
    assert len(files) == 61
    assert len({f.split("-")[1] for f in files}) > 4  # the number of the task that wrote the file


def test_a_few_partitions_are_written_where_their_rows_are(spark):
    rows = spark.range(0, 100, 1, 3).select("id", (F.col("id") % 2 == 0).alias("even"))
    stored = catalog.replace_table(rows, "tiny", "numbers", partition_by=("even",), rebalance=False)
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert len({os.path.basename(f).split("-")[1] for f in stored.inputFiles()}) == 3


def test_load_rejects_a_drifted_file(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "drift")
    os.makedirs(bad, exist_ok=True)
    read_table(spark, SF, "ads").withColumn("ad_duration", F.col("ad_duration").cast("int")).write.mode(
        "overwrite"
    ).parquet(os.path.join(bad, "ads.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "ads", validate=True)
