"""Defaults shared by the jobs, and session settings they rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Candle width, watermark delay and signal lookback used by the deployed jobs.
CANDLE_WIDTH = "10 seconds"
WATERMARK_DELAY = "1 second"
LOOKBACK = 10
SHORT_WINDOW = 3
VOLUME_SURGE_FACTOR = 1.2
CHECKPOINT_INTERVAL = "60 seconds"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Candle windows, zone-less ISO text on the wire and the watermark all read
    times as UTC wall clock, so every job runs with a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder)
    when the cluster names one.  Only when neither is set and Spark runs in
    local mode, as in tests, a fresh folder under the system temporary
    directory is created and registered; on a cluster a missing setting is
    an error, because executors cannot share a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    local = tempfile.mkdtemp(prefix="candlewick-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors of a session, for clusters that have no installed copy.

    Operators that run in Python workers import it there.  The session keeps the
    archive, so once per session is enough.
    """
    import shutil
    import tempfile

    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="candlewick-package-"), "candlewick")
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be listed with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
