"""Session helpers: a UTC session with adaptive execution, and a shared scratch area."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Client-side call-site capture only enriches error messages; off, plans build with fewer round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "aerisk", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session pinned to UTC with AQE on.

    Timestamps are instants; hour buckets, event dates, display times and
    provider wall-clock conversions do not depend on the session time zone.
    UTC is set so that printed timestamps (and zone-less event times) read as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a fresh private folder is created and
    registered, so later ``checkpoint()`` calls work too. On a cluster the
    setting is required: executors can't read each other's local files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="aerisk-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's working tables."""
    root = checkpoint_root(spark)
    path = f"{root}/aerisk-{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
