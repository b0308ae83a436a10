"""Viewing sessions of each viewer, kept up to date as impressions stream in.

A session is a run of a viewer's impressions in which each follows the one
before within a gap. Every micro-batch does the following:

1. it reduces its impressions to pieces of sessions;
2. it merges them with the sessions still open, and with delivered ones that
   late impressions touch;
3. it delivers the sessions that have ended, once the latest impression seen is
   more than the gap after them, withdraws those that were replaced, and keeps
   the rest open.

What is kept between batches is therefore the open sessions only, besides the
ids of impressions already seen. Each batch writes to folders of its own and
becomes valid with an entry in a log. After a stop in the middle of a batch it
is done again from the state before it, and readers take one result of each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adreach.session import new_run_id
from adreach.sources.files import read_if_present
from adreach.streaming.jobs import matched_exposures, run_available

PIECE = "viewer_id string, session_start timestamp_ntz, session_end timestamp_ntz, impressions long, campaigns array<string>"
LOG = "epoch long, run string, clock timestamp_ntz"
BATCH = ["epoch", "run"]


def _schema(text: str) -> T.StructType:
    return T.StructType.fromDDL(text)


def _later(column: str, minutes: int) -> Column:
    return F.col(column) + F.make_dt_interval(mins=F.lit(minutes))


def pieces(rows: DataFrame, gap: int) -> DataFrame:
    """Reduce impressions (viewer_id, timestamp, campaign_id) to pieces of sessions.

    Impressions of one viewer in the same ``gap`` minutes of the clock always
    share a session, so even a viewer with a large part of all impressions
    leaves few pieces, and they are combined before the shuffle.
    """
    slot = F.floor(F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', timestamp)") / (gap * 60_000_000))
    return rows.groupBy("viewer_id", slot.alias("_slot")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("impressions"),
        F.collect_set("campaign_id").alias("campaigns"),
    ).drop("_slot")


def merged(parts: DataFrame, gap: int) -> DataFrame:
    """Join pieces and sessions of the same viewer that are at most ``gap`` minutes apart."""
    order = Window.partitionBy("viewer_id").orderBy("session_start", "session_end")
    before = F.max(_later("session_end", gap)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_new", F.coalesce(F.col("session_start") > before, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("viewer_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("impressions").alias("impressions"),
        F.array_distinct(F.flatten(F.collect_list("campaigns"))).alias("campaigns"),
    ).drop("_session")


def _report(sessions: DataFrame) -> DataFrame:
    return sessions.select("viewer_id", "session_start", "session_end", "impressions", F.size("campaigns").cast("long").alias("campaigns"))


def viewer_sessions(raw: DataFrame, gap: int = 30) -> DataFrame:
    """The sessions in rows of campaign_raw, computed at once."""
    rows = raw.where("exposure_timestamp is not null").withColumnRenamed("exposure_timestamp", "timestamp")
    return _report(merged(pieces(rows, gap), gap))


class SessionStore:
    """The state and the delivered sessions of one stream, in a folder."""

    def __init__(self, spark: SparkSession, folder: str, gap: int):
        self.spark, self.folder, self.gap = spark, folder, gap

    def _log(self, before: int | None = None) -> DataFrame:
        log = read_if_present(self.spark, _schema(LOG), os.path.join(self.folder, "log"))
        log = log if before is None else log.where(F.col("epoch") < before)
        return log.groupBy("epoch").agg(F.min("run").alias("run"), F.max("clock").alias("clock"))

    def _read(self, name: str, schema: str, valid: DataFrame) -> DataFrame:
        rows = read_if_present(self.spark, _schema(f"{schema}, epoch long, run string"), os.path.join(self.folder, name))
        return rows.join(F.broadcast(valid.select(*BATCH)), BATCH, "left_semi")  # one row for each batch

    def open_sessions(self, before: int | None = None) -> DataFrame:
        """Sessions that had not ended after the last batch (before batch ``before``)."""
        return self._read("open", PIECE, self._log(before).orderBy(F.desc("epoch")).limit(1)).drop(*BATCH)

    def delivered(self, before: int | None = None, ending_from: Column | None = None) -> DataFrame:
        """Delivered sessions that were not withdrawn later, or only those that end at a time or after it.

        A session only grows, so files of old sessions are skipped by their
        statistics.
        """
        rows = self._read("delivered", f"{PIECE}, withdrawn boolean", self._log(before))
        if ending_from is not None:
            rows = rows.where(F.col("session_end") >= ending_from)
        newest = Window.partitionBy("viewer_id", "session_start").orderBy(F.desc("epoch"), "withdrawn")
        return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1 and not withdrawn").drop("_r", "withdrawn", *BATCH)

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Take in the impressions of one micro-batch."""
        run, gap = new_run_id(), self.gap

        def path(name: str) -> str:
            return os.path.join(self.folder, name, f"epoch={epoch}", f"run={run}")

        pieces(batch, gap).write.parquet(path("pieces"))
        new = self.spark.read.schema(_schema(PIECE)).parquet(path("pieces"))
        first, last = new.agg(F.min("session_start"), F.max("session_end")).first()
        if first is None:
            return
        clock = max(t for t in (last, self._log(epoch).agg(F.max("clock")).first()[0]) if t is not None)

        old = self.delivered(epoch, F.lit(first) - F.make_dt_interval(mins=F.lit(gap)))
        near = new.select(F.col("viewer_id").alias("v"), F.col("session_start").alias("s"), F.col("session_end").alias("e"))
        touches = (F.col("viewer_id") == F.col("v")) & (F.col("session_start") <= _later("e", gap)) & (F.col("s") <= _later("session_end", gap))
        old.join(near, touches, "left_semi").write.parquet(path("touched"))
        touched = self.spark.read.schema(_schema(PIECE)).parquet(path("touched"))

        merged(new.unionByName(self.open_sessions(epoch)).unionByName(touched), gap).write.parquet(path("merged"))
        sessions = self.spark.read.schema(_schema(PIECE)).parquet(path("merged"))
        ended = _later("session_end", gap) < F.lit(clock)
        sessions.where(~ended).write.parquet(path("open"))
        done = sessions.where(ended).withColumn("withdrawn", F.lit(False))
        # A session with the same start replaces the old one by itself; the entry for it comes first.
        done.unionByName(touched.withColumn("withdrawn", F.lit(True))).write.parquet(path("delivered"))
        entry = self.spark.createDataFrame([(epoch, run, clock)], _schema(LOG))
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "log"))


def stream_viewer_sessions(
    spark: SparkSession, source_dir: str, dims_dir: str, work_dir: str, gap: int = 30, files_per_batch: int | None = None
) -> DataFrame:
    """Read new impressions from ``source_dir`` and return all sessions so far, open ones included.

    Impressions are matched to the viewers, ads and campaigns in ``dims_dir``,
    and each exposure_id counts once. ``gap`` is in minutes. Call again with
    the same ``work_dir`` to go on; delivered sessions alone are in
    ``SessionStore(...).delivered()``.
    """
    store = SessionStore(spark, os.path.join(work_dir, "sessions"), gap)
    rows = matched_exposures(spark, source_dir, dims_dir, files_per_batch).where("timestamp is not null")
    rows = rows.select("exposure_id", "viewer_id", "timestamp", "campaign_id").dropDuplicates(["exposure_id"])
    run_available(rows.writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")).foreachBatch(store.add))
    return _report(store.delivered().unionByName(store.open_sessions()))
