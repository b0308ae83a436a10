"""Session settings and shared working locations.

Jobs never invent machine-local folders: scratch output (stream checkpoints,
snapshot stores, exports) lives under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (a laptop
or a test) falls back to a folder inside its warehouse.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster session may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adreach", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, with its scheme, so that every machine resolves it alike."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, named by ``spark.checkpoint.dir``.

    A local session without the setting uses ``<warehouse>/_checkpoints``. On a
    cluster that fallback could be a folder of one machine, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(warehouse_dir(spark), "_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """A sortable id that is unique per call."""
    return f"{time.strftime('%Y%m%dT%H%M%S')}_{uuid.uuid4().hex[:10]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "adreach", job, new_run_id())
