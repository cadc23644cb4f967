"""The nightly job: precheck, migrate, enforce, load and verify one snapshot.

Every target table is written to a new snapshot folder of the output root,
with its rejected rows in the quarantine table and one error-log event per
rejected row. The run is recorded in the run table as running, then success
or failed; it fails when a precheck fails or any row was rejected, and only a
successful run is published.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.plans.finance import precheck_ledger
from presswork.plans.migrate import Migration
from presswork.plans.quality import precheck_customers
from presswork.session import work_dir
from presswork.sources.sinks import RunFolder, error_events, error_log_sink, new_run_id, write_tables

RUN_SCHEMA = "id string, started_at timestamp, finished_at timestamp, status string, row_counts map<string,bigint>"


def target_tables(m: Migration) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Target tables in foreign-key order, each with its quarantine rows (if any)."""
    return {
        "dimensions": (m.dimensions, m.dimension_rejects),
        "customers": (m.customers, m.customer_rejects),
        "customer_subtypes": (m.subtypes, None),
        "product_categories": (m.categories.drop("_pai"), None),
        "addresses": (m.addresses, m.address_rejects),
        "coupons": (m.coupons.drop("_raw_id", "produtos"), m.coupon_rejects),
        "coupon_products": (m.coupon_products, None),
        "orders": (m.orders, m.order_rejects),
        "ledger": (m.ledger, m.ledger_rejects),
        "order_lines": (m.lines, m.line_rejects),
        "payments": (m.payments, m.payment_rejects),
        "shipments": (m.shipments, m.shipment_rejects),
        "status_history": (m.history.drop("_raw_id"), m.history_rejects),
    }


# Frames that several target tables derive from, staged once per run; those of
# the second group derive from the first.
SHARED_FRAMES = (
    ("orders_staged", "lines_staged", "payments_staged", "ledger_staged", "customers_staged", "shipments_marked", "dimensions_staged"),
    ("customers_full",),
)

REPORT_SCHEMA = "run_id string, table_name string, accepted bigint, rejected bigint, path string, run_status string"


def stage_shared_frames(m: Migration, folder: RunFolder) -> None:
    """Write the shared intermediate frames once; every table then reads them."""
    for frames in SHARED_FRAMES:
        m.materialize_together(frames, folder.write)


def record_run(spark: SparkSession, runs_path: str, run_id: str, started: dt.datetime, status: str,
               counts: dict[str, int] | None = None) -> None:
    finished = None if status == "running" else dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(run_id, started, finished, status, counts)], RUN_SCHEMA).write.mode("append").parquet(runs_path)


def migrate_snapshot_job(spark: SparkSession, raw_root: str, out_root: str, run_id: str | None = None,
                         only: list[str] | None = None, stop_early: bool = True) -> DataFrame:
    """Run the whole load of ``raw_root`` into ``out_root``; returns one row per table.

    ``rejected`` counts every raw row that was not loaded. When a precheck
    fails nothing is loaded and the report is empty, unless ``stop_early`` is
    off: then the tables are still written, for inspection, and never published.
    """
    run = run_id or new_run_id()
    started = dt.datetime.now(dt.timezone.utc)
    runs_path = f"{out_root}/_runs"
    record_run(spark, runs_path, run, started, "running")
    try:
        return _load_snapshot(spark, raw_root, out_root, run, started, runs_path, only, stop_early)
    except Exception:
        record_run(spark, runs_path, run, started, "failed")
        raise


def _load_snapshot(spark: SparkSession, raw_root: str, out_root: str, run: str, started: dt.datetime,
                   runs_path: str, only: list[str] | None, stop_early: bool) -> DataFrame:
    m = Migration.of(spark, raw_root)
    checks = all(check(spark, raw_root).first().passed for check in (precheck_customers, precheck_ledger))
    if stop_early and not checks:
        record_run(spark, runs_path, run, started, "failed")
        return spark.createDataFrame([], REPORT_SCHEMA)
    stage_shared_frames(m, RunFolder(spark, f"{out_root}/_staging", run))
    targets = {name: pair for name, pair in target_tables(m).items() if only is None or name in only}
    loaded = {name: f"{out_root}/{name}/snapshot={run}" for name in targets}
    refused = {name: f"{out_root}/_quarantine/snapshot={run}/{name}" for name, (_, rej) in targets.items() if rej is not None}
    rows = write_tables({loaded[t]: targets[t][0] for t in targets} | {refused[t]: targets[t][1] for t in refused})
    events = [error_events(spark.read.parquet(path), run, name) for name, path in refused.items()]
    if events:
        error_log_sink(reduce(DataFrame.unionByName, events), f"{out_root}/_error_log")
    rejected_total = sum(rows[path] for path in refused.values())
    rejected = {name: rows[refused[name]] if name in refused else 0 for name in targets}
    if "status_history" in targets:  # re-delivered copies are left out too, but are no errors
        rejected["status_history"] = m.snap.order_history.count() - rows[loaded["status_history"]]
    report = [(name, rows[path], rejected[name], path) for name, path in loaded.items()]
    status = "success" if checks and rejected_total == 0 else "failed"
    record_run(spark, runs_path, run, started, status, {t: a for t, a, _, _ in report})
    if status == "success":
        spark.createDataFrame([(run, t, p, a) for t, a, _, p in report], "run_id string, table_name string, path string, rows bigint") \
            .withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{out_root}/_published")
    return spark.createDataFrame(
        [(run, t, a, r, p, status) for t, a, r, p in report], REPORT_SCHEMA)


def migrate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The nightly job over the snapshot folder ``root``, written under the session's
    shared work folder; every table is loaded, also after a failed precheck."""
    return migrate_snapshot_job(spark, root, f"{work_dir(spark)}/loads", stop_early=False)


def full_refresh_orders(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Replace the order and order-line target tables with a new, checked snapshot."""
    from presswork.sources.sinks import full_refresh

    m = Migration.of(spark, root)
    tables = {"orders": m.orders, "order_lines": m.lines, "customers": m.customers}
    return full_refresh(spark, tables, f"{work_dir(spark)}/refresh", only=["orders", "order_lines", "customers"],
                        protected=("customers",), dry_run=dry_run, confirm=True)
