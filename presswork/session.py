"""Spark session settings for running the jobs.

Adaptive execution is on so Spark re-plans joins at runtime: it broadcasts a
side whose measured size is under the threshold, coalesces small shuffle
partitions and splits skewed ones (a hot customer or order). The session time
zone is UTC so that timestamps without zone never shift.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for a cluster over the full data. Shuffles start with many partitions
# and adaptive execution coalesces them to about 128 MB each, so a partition
# fits an executor's memory however large the tables grow; scans split files
# into 128 MB tasks; a partition several times the median (the walk-in
# customer's orders, the automation loop's status history) is split across
# tasks. Broadcasts stay under Spark's measured-size threshold.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4096",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def build_session(master: str | None = None, app: str = "presswork", **extra: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Without ``master`` (a cluster submission) the cluster sizing applies too;
    ``extra`` settings win over both.
    """
    b = SparkSession.builder.appName(app)
    settings = dict(SETTINGS)
    if master:
        b = b.master(master)
    else:
        settings.update(CLUSTER_SETTINGS)
    for k, v in {**settings, **extra}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables: the session's
    checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set to a folder every executor reaches. Only on a
    local master, where every task runs on this machine, an unset folder is
    replaced by a new folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")
