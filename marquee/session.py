"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session zone so zone-less timestamps never
# shift, adaptive execution for runtime re-planning and skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember every request id; this store keeps them on disk instead of in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "marquee", **extra: str) -> SparkSession:
    """A session with the settings above; `master` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs write new table versions and cut long lineages there. When it is
    unset (a local run), a fresh folder is created and set as the checkpoint
    folder; on a cluster it must be configured.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that did not exist before, for one run of one job."""
    return os.path.join(shared_dir(spark), "marquee", f"{job}-{uuid.uuid4().hex[:12]}")
