"""Writing loaded tables: appends, idempotent upserts, staged full refreshes
and the error log.

Nothing is overwritten in place. A refresh writes each table to a new
snapshot folder, checks it there, and only then records it as published;
readers take the newest published snapshot, so a failed run leaves the
previous one visible.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LINEAGE_PREFIX = "__"


def append_load(df: DataFrame, path: str) -> None:
    """Append rows, leaving out ``__``-prefixed lineage columns."""
    keep = [c for c in df.columns if not c.startswith(LINEAGE_PREFIX)]
    df.select(*keep).write.mode("append").parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new folder and return its number of rows, counted while they are written."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return written.get["rows"]


def write_tables(tables: dict[str, DataFrame], at_once: int = 4) -> dict[str, int]:
    """Write independent tables, keyed by their new folder, a few at a time; returns their row counts.

    The small tables then fill the executors that the last tasks of a large one
    leave idle. If a table fails, the others still end before the error is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(tables, pool.map(write_counted, tables.values(), tables), strict=True))


def upsert(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Merge by key: keys present in ``incoming`` take its row whole, others keep ``current``.

    A presence flag (not a NULL test) picks the side, so an incoming NULL wins.
    Applying the same incoming rows again gives the same table.
    """
    cols = current.columns
    cur = current.select(*[F.col(c).alias("c_" + c) for c in cols])
    inc = incoming.select(*[F.col(c).alias("i_" + c) for c in cols], F.lit(True).alias("_incoming"))
    cond = [F.col("c_" + k).eqNullSafe(F.col("i_" + k)) for k in keys]
    j = cur.join(inc, cond, "full_outer")
    take = F.coalesce(F.col("_incoming"), F.lit(False))
    return j.select(*[F.when(take, F.col("i_" + c)).otherwise(F.col("c_" + c)).alias(c) for c in cols])


def upsert_table(spark: SparkSession, table_root: str, incoming: DataFrame, keys: list[str]) -> str:
    """Upsert into the newest version of a table folder, writing a new version.

    Versions are folders ``v=<n>`` listed in the small ``<table_root>/_versions``
    table; version n+1 is written next to version n, never over it, and is
    listed only after it is complete. Returns the new version's path.
    """
    versions = table_versions(spark, table_root)
    if versions:
        current = spark.read.parquet(f"{table_root}/v={versions[-1]}")
        merged = upsert(current, incoming.select(*current.columns), keys)
    else:
        merged = incoming
    new = (versions[-1] + 1) if versions else 1
    path = f"{table_root}/v={new}"
    merged.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(new, path)], "version int, path string").write.mode("append").parquet(f"{table_root}/_versions")
    return path


def table_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Listed versions of a versioned table folder, oldest first."""
    try:
        rows = spark.read.parquet(f"{table_root}/_versions").select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r.version for r in rows)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def full_refresh(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target_root: str,
    only: list[str] | None = None,
    protected: tuple[str, ...] = (),
    dry_run: bool = False,
    confirm: bool = False,
    min_rows: int = 1,
    run_id: str | None = None,
) -> DataFrame:
    """Replace all (or the listed) tables with a new snapshot, never the protected ones.

    Each table is written to ``<target>/<table>/snapshot=<run>``; after every
    table passes its row-count check, one row per table is appended to
    ``<target>/_published``. A dry run writes nothing; without ``confirm``
    nothing is written either. Returns the plan: (table_name, action, rows, path).
    """
    run = run_id or new_run_id()
    names = list(tables) if only is None else [t for t in only if t in tables]
    unknown = [] if only is None else [t for t in only if t not in tables]
    if unknown:
        raise ValueError(f"unknown tables: {unknown}")
    chosen = [t for t in names if t not in protected]
    plan = [(t, "skip_protected" if t in protected else ("plan" if dry_run or not confirm else "replace")) for t in names]
    rows: dict[str, int] = {}
    if not dry_run and confirm:
        written = write_tables({f"{target_root}/{t}/snapshot={run}": tables[t] for t in chosen})
        rows = dict(zip(chosen, written.values(), strict=True))
        failed = [t for t in chosen if rows[t] < min_rows]
        if failed:
            plan = [(t, "failed_check" if t in failed else a) for t, a in plan]
        else:
            published = spark.createDataFrame(
                [(run, t, f"{target_root}/{t}/snapshot={run}", rows[t]) for t in chosen],
                "run_id string, table_name string, path string, rows bigint",
            ).withColumn("published_at", F.current_timestamp())
            published.write.mode("append").parquet(f"{target_root}/_published")
            plan = [(t, "published" if a == "replace" else a) for t, a in plan]
    return spark.createDataFrame(
        [(t, a, rows.get(t), f"{target_root}/{t}/snapshot={run}" if t in chosen else None) for t, a in plan],
        "table_name string, action string, rows bigint, path string",
    )


def published_path(spark: SparkSession, target_root: str, table: str) -> str | None:
    """The newest published snapshot path of ``table`` (one small lookup)."""
    pub = spark.read.parquet(f"{target_root}/_published").where(F.col("table_name") == table)
    row = pub.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("path").first()
    return None if row is None else row.path


def error_events(rejects: DataFrame, run_id: str, table: str, stage: str = "insert") -> DataFrame:
    """One event per rejected row plus one summary event, with JSON details; no cap."""
    ev = rejects.select(
        F.lit(run_id).alias("run_id"), F.lit("row_rejected").alias("event_type"), F.lit(table).alias("table_name"),
        F.col("legacy_id").cast("string").alias("legacy_id"),
        F.array_join(F.col("reasons"), ", ").alias("message"),
        F.to_json(F.struct(F.col("legacy_id").cast("string").alias("legacy_id"), F.col("reasons").alias("reasons"), F.lit(stage).alias("stage"))).alias("details"),
    )
    n = rejects.agg(F.count(F.lit(1)).alias("n"))
    summary = n.select(
        F.lit(run_id).alias("run_id"), F.lit("summary").alias("event_type"), F.lit(table).alias("table_name"),
        F.lit(None).cast("string").alias("legacy_id"), F.concat(F.col("n").cast("string"), F.lit(" rows rejected")).alias("message"),
        F.to_json(F.struct(F.col("n").alias("rejected"))).alias("details"),
    )
    return ev.unionByName(summary)


def error_log_sink(events: DataFrame, path: str) -> None:
    """Append error events to the error-log table."""
    events.write.mode("append").parquet(path)


def append_error_events(spark: SparkSession, events: DataFrame, log_root: str) -> DataFrame:
    """Append events to the error-log table at ``log_root`` as one new batch
    folder, and return the batch as written (the events of this call only)."""
    batch = f"{log_root.rstrip('/')}/batch={new_run_id()}"
    events.write.mode("errorifexists").parquet(batch)
    return spark.read.parquet(batch)


def snapshot_tag(root: str) -> str:
    """A folder name for the loads of one snapshot: its base name and a short hash of its path."""
    clean = root.rstrip("/")
    return f"{os.path.basename(clean)}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


class RunFolder:
    """The output folder of one load run of one snapshot.

    Every table is written to ``<base>/<table>/run=<run>``, a folder that did
    not exist before, and read back from there: readers of the run get the
    written table (with no lineage back to the raw inputs) and nothing that
    another run wrote is ever replaced. ``base`` lies under the session's
    shared work folder (``spark.checkpoint.dir``).
    """

    def __init__(self, spark: SparkSession, base: str, run_id: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.run = run_id or new_run_id()

    def path(self, table: str) -> str:
        return f"{self.base}/{table}/run={self.run}"

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as this run's ``table`` and return it read back."""
        path = self.path(table)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return self.spark.read.parquet(path)

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table that several outputs of the run derive from."""
        return self.write(f"_staging/{table}", df)

    def quarantine(self, table: str, rejects: DataFrame) -> DataFrame:
        """Write the rejected rows of ``table`` with their reasons."""
        return self.write(f"_quarantine/{table}", rejects)

    def counts(self, table: str, one_row: DataFrame) -> DataFrame:
        """Write the load counts of ``table`` (a one-row frame of named counts)."""
        return self.write(f"_counts/{table}", one_row.select(F.lit(table).alias("table_name"), "*"))
