"""Loading steps: written tables, quarantine, counts and appended tables."""

import glob
import os

from pyspark.sql import functions as F

from presswork.plans import finance, quality, tables
from presswork.plans.migrate import Migration
from presswork.session import work_dir
from presswork.sources.sinks import snapshot_tag
from presswork.sources.tables import Snapshot, read_table


def run_folder(spark, root, table):
    """The newest run folder of ``table`` among the snapshot's loads."""
    local = work_dir(spark).removeprefix("file:")
    found = sorted(glob.glob(f"{local}/loads/{snapshot_tag(root)}/{table}/run=*"), key=os.path.getmtime)
    assert found, table
    return found[-1]


def test_customer_load_writes_every_table(spark, small):
    customers = tables.migrate_customers(spark, small)
    n_raw = read_table(spark, small, "shop_customers").count()
    quarantined = spark.read.parquet(run_folder(spark, small, "_quarantine/customers"))
    assert customers.count() + quarantined.count() == n_raw
    assert set(quarantined.columns) == {"table_name", "legacy_id", "reasons"}
    persons = spark.read.parquet(run_folder(spark, small, "customer_persons"))
    companies = spark.read.parquet(run_folder(spark, small, "customer_companies"))
    m = Migration.of(spark, small)
    assert persons.count() + companies.count() == m.subtypes.count()
    assert persons.where(F.col("kind") != "person").count() == 0
    principal = spark.read.parquet(run_folder(spark, small, "customer_principal_addresses"))
    assert principal.count() == m.addresses.where(F.col("principal")).count()


def test_payment_load_counts_links(spark, small):
    payments = tables.migrate_payments(spark, small)
    counts = spark.read.parquet(run_folder(spark, small, "_counts/payments")).first()
    accepted = Migration.of(spark, small).payments_split.accepted
    refs = accepted.where(F.col("original").isNotNull() & (F.col("original") != 0)).count()
    assert counts.applied == payments.where(F.col("original_id").isNotNull()).count()
    assert counts.applied + counts.skipped == refs


def test_enforce_constraints_writes_both_sides(spark, small):
    e = quality.enforce_constraints(spark, small)
    raw = Snapshot(spark, small).order_payments.count()
    acc = spark.read.parquet(run_folder(spark, small, "payments_accepted"))
    rej = spark.read.parquet(run_folder(spark, small, "_quarantine/payments"))
    assert e.count() == raw == acc.count() + rej.count()
    assert rej.where(F.size("reasons") == 0).count() == 0


def test_error_log_appends_one_batch_per_call(spark, small):
    first = quality.load_error_log(spark, small, run_id="run-a")
    second = quality.load_error_log(spark, small, run_id="run-b")
    log = spark.read.parquet(f"{work_dir(spark)}/error_log")
    assert log.where(F.col("run_id").isin("run-a", "run-b")).count() == first.count() + second.count()
    summary = first.where(F.col("event_type") == "summary").first()
    assert summary.message == f"{first.count() - 1} rows rejected"


def test_category_merge_is_idempotent(spark, small):
    once = finance.consolidated_categories(spark, small).collect()
    entries = finance.consolidate_ledger_categories(spark, small)
    twice = finance.consolidated_categories(spark, small).collect()
    assert sorted(once) == sorted(twice)
    old = Snapshot(spark, small).lookup("categoria_financeira").count()
    assert sum(not r.created for r in twice) == old
    assert entries.count() == Snapshot(spark, small).ledger_entries.count()
    titles = {r.titulo for r in twice}
    assert {"INSUMOS", "MANUTENÇÃO"} <= titles


def test_load_summary_adds_up(spark, small):
    rows = quality.load_summary(spark, small).collect()
    per_table = [r for r in rows if r.table_name is not None]
    overall = [r for r in rows if r.level is None and r.table_name is None]
    assert len(overall) == 1
    assert overall[0].accepted == sum(r.accepted for r in per_table)
    assert overall[0].rejected == sum(r.rejected for r in per_table)
    for level in {r.level for r in per_table}:
        sub = [r for r in rows if r.level == level and r.table_name is None][0]
        assert sub.accepted == sum(r.accepted for r in per_table if r.level == level)
    for r in per_table:
        assert r.rejected >= 0 and r.accepted + r.rejected == read_table(spark, small, r.table_name).count()
