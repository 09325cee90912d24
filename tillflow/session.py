"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillflow") -> SparkSession:
    """A session configured for the pipeline.

    AQE stays on so shuffle widths coalesce and skewed joins split at run time; the
    session time zone is irrelevant because every timestamp is TIMESTAMP_NTZ, but it is
    pinned so that ``current_timestamp`` renders consistently.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "Europe/Moscow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder of its own, which is then also registered as
    the checkpoint folder; a cluster session without the setting is an error, because a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tillflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
