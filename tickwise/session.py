"""Session helpers: a local session for tests and benchmarks, and the shared
folder that jobs write their tables and checkpoints to.

On a cluster the shared folder is whatever ``spark.checkpoint.dir`` names (or
``spark.tickwise.lake`` when set); it must be visible to every executor. Only a
local-mode session that has neither setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.tickwise.lake"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect to run."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tickwise")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``. A local
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs: ``spark.tickwise.lake``, or
    ``tickwise-lake`` beside the session's own checkpoint folder, where later
    sessions find it too."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/tickwise-lake"


def run_dir(spark: SparkSession, job: str, lake: str | None = None) -> str:
    """The job's output folder: the same on every call within a given ``lake``,
    otherwise a fresh one for this run. Never removed."""
    if lake:
        return f"{lake.rstrip('/')}/{job}"
    return f"{lake_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
