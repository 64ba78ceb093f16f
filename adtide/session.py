"""Session construction and the shared work folder.

Jobs that stage a table, cut lineage or keep a streaming checkpoint need a
folder every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
a local session without the setting gets a fresh private folder, which is what
tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "adtide", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles the hot accounts of the delivery data.
    Timestamps are zone-free (``timestamp_ntz``), so the session zone is pinned
    to UTC only to keep date arithmetic reproducible.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Landed Ads rows have over a hundred nested leaves; without a higher
        # limit whole-stage code generation is switched off for their plans.
        "spark.sql.codegen.maxFields": "1000",
        "spark.sql.parquet.enableNestedColumnVectorizedReader": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for staged tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local session
    without the setting gets a new private folder, registered as the session's
    checkpoint folder so later calls agree.  A non-local session without the
    setting is an error: a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="adtide-")
    sc.setCheckpointDir(folder)
    # setCheckpointDir creates a random sub-folder; use what Spark reports.
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the work folder for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
