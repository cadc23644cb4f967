"""Load each newly landed snapshot folder exactly once.

A file stream over the landing area's run table reports each new snapshot as
it lands (the stream's checkpoint remembers which files were processed, so a
restart loads nothing twice). Each micro-batch loads the landed snapshots
with the nightly job, which records every run as running, then success or
failed, and publishes only checked snapshots.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.plans.job import migrate_snapshot_job

# Marker file a snapshot folder carries once it has fully landed.
LANDED_MARKER = "_LANDED"

MARKER_SCHEMA = "snapshot string"


def landed_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Stream of landed snapshot folders: one JSON marker file per snapshot."""
    return spark.readStream.schema(MARKER_SCHEMA).json(f"{landing}/markers")


def loaded_snapshots(spark: SparkSession, target: str) -> set[str]:
    """Names of the snapshots with a successful run in the target's run table.

    Run ids start with the snapshot name; the run table has one small row per
    load attempt.
    """
    try:
        runs = spark.read.parquet(f"{target}/_runs").where(F.col("status") == "success")
    except AnalysisException:
        return set()
    return {r.snapshot for r in runs.select(F.regexp_extract("id", r"^(.*)-e[0-9]+-[0-9a-f]+$", 1).alias("snapshot")).distinct().collect()}


def refresh_on_arrival(spark: SparkSession, landing: str, target: str, checkpoint: str, once: bool = True):
    """Start the stream; with ``once`` it processes what has landed and stops.

    Each micro-batch holds the markers of newly landed snapshots (a handful of
    names, each of which starts one distributed load). A snapshot that already
    has a successful run is skipped, so a batch replayed after a failure loads
    nothing twice; a failed attempt leaves only unpublished folders behind.
    """

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        names = sorted({r.snapshot for r in batch.select("snapshot").distinct().collect()})
        done = loaded_snapshots(spark, target)
        for name in names:
            if name in done:
                continue
            run_id = f"{name}-e{epoch_id}-{uuid.uuid4().hex[:8]}"
            migrate_snapshot_job(spark, f"{landing}/{name}", target, run_id=run_id)

    w = landed_snapshots(spark, landing).writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start() if once else w.start()
    if once:
        q.awaitTermination()
    return q


def mark_landed(spark: SparkSession, landing: str, name: str) -> None:
    """Record that the snapshot folder ``<landing>/<name>`` has fully landed."""
    spark.createDataFrame([(name,)], MARKER_SCHEMA).coalesce(1).write.mode("append").json(f"{landing}/markers")
