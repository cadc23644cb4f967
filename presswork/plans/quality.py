"""Load quality: prechecks on raw tables, constraint enforcement, audits,
reconciliation and post-load verification.

Every check returns rows, never raises inside a task; a job decides what a
failed check means. Each per-table measure is one aggregate, and measures of
several tables are stacked with ``unionByName``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.functions.convert import first_digit_run, strip_ws, to_money, to_timestamp_strict
from presswork.operators.checks import count_changed, freshness_check, row_count_check, rows_after_check
from presswork.operators.constraints import Rule, enforce, quarantine, split
from presswork.operators.periods import moment
from presswork.operators.ranking import page
from presswork.operators.relations import mark_existing
from presswork.operators.totals import side_by_side
from presswork.plans.migrate import Migration
from presswork.plans.tables import load_folder
from presswork.session import work_dir
from presswork.sources.sinks import append_error_events
from presswork.sources.tables import RAW_TABLES, Snapshot

MONEY = "decimal(38,2)"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------ prechecks
def precheck_customers(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Dry-run counts on raw customers; fails on any unclassified row or too few rows."""
    raw = Snapshot(spark, root).shop_customers
    kept = F.col("id").isNotNull() & (F.col("id") != 0)
    tipo = F.lower(strip_ws("tipo"))
    person = tipo.isin("fisica", "pf")
    company = tipo.isin("juridica", "pj")
    classified = F.coalesce(person | company, F.lit(False))
    email = F.lower(strip_ws("email"))
    has_email = kept & F.coalesce(email != "", F.lit(False))
    has_addr = F.coalesce((strip_ws("cep") != ""), F.lit(False)) | F.coalesce((strip_ws("logradouro") != ""), F.lit(False))
    k = raw.agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & F.coalesce(person, F.lit(False))).alias("persons"),
        F.count_if(kept & F.coalesce(company, F.lit(False))).alias("companies"),
        F.count_if(kept & ~classified).alias("unclassified"),
        (F.count_if(has_email) - F.count_distinct(F.when(has_email, email))).alias("duplicate_emails"),
        F.count_if(kept & classified & has_addr).alias("addresses"),
    )
    return k.withColumn("passed", (F.col("unclassified") == 0) & (F.col("kept") >= min_rows))


def precheck_references(spark: SparkSession, root: str) -> DataFrame:
    """Warning counts on raw coupon types and links, category parents and instalments."""
    snap = Snapshot(spark, root)
    coupons = snap.coupon_codes
    bad_types = coupons.agg(
        F.count_if(~F.coalesce(F.lower(strip_ws("tipo")).isin("%", "percent", "amount", "valor"), F.lit(False))).alias("bad_coupon_types")
    )
    elems = coupons.select(F.explode(F.split(F.col("produtos"), ",")).alias("e")).select(F.trim("e").alias("e")).where(
        (F.col("e") != "") & (F.col("e") != "0")
    )
    products = snap.lookup("produto").select(F.col("id").cast("string").alias("e")).distinct()
    bad_links = elems.join(products, "e", "left_anti").agg(F.count(F.lit(1)).alias("bad_coupon_links"))
    cats = snap.product_categories
    keys = cats.select(strip_ws("chave").alias("k")).distinct()
    pai = cats.select(strip_ws("pai").alias("k")).where(F.col("k").isNotNull() & ~F.col("k").isin("", "0"))
    unresolved = pai.join(keys, "k", "left_anti").agg(F.count(F.lit(1)).alias("unresolved_parents"))
    low = snap.order_payments.agg(F.count_if(first_digit_run("parcelas") < 1).alias("low_instalments"))
    return side_by_side(bad_types, bad_links, unresolved, low)


# ------------------------------------------------------------------ constraints
def payment_rules(snap: Snapshot) -> tuple[DataFrame, list[Rule]]:
    """Raw payments with the flags their rules need, and the rules."""
    raw = snap.order_payments
    raw = mark_existing(raw, "cliente", snap.customer_ids, "_has_customer")
    raw = mark_existing(raw, "pedido", snap.order_ids, "_has_order")
    status = strip_ws("status")
    rules = [
        Rule("not_null_cliente", F.col("cliente").isNull() | (F.col("cliente") == 0)),
        Rule("fk_cliente", F.col("cliente").isNotNull() & (F.col("cliente") != 0) & ~F.col("_has_customer")),
        Rule("fk_pedido", F.col("pedido").isNotNull() & (F.col("pedido") != 0) & ~F.col("_has_order")),
        Rule("check_status", status.isNotNull() & ~status.isin("0", "1", "2")),
    ]
    return raw, rules


def enforced_payments(snap: Snapshot) -> DataFrame:
    raw, rules = payment_rules(snap)
    return enforce(raw, rules)


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every raw payment with the rules it breaks and whether it is accepted.

    The checked rows are written once; the accepted rows are then written as
    the payment table and the rejected rows, with their violations, to the
    quarantine, both from that written copy.
    """
    out = load_folder(spark, root)
    e = out.stage("payments_enforced", enforced_payments(Snapshot(spark, root)))
    out.write("payments_accepted", split(e).accepted)
    out.quarantine("payments", quarantine(split(e).rejected, "order_payments"))
    return e.select(F.col("id").cast("bigint"), "accepted", "violations")


def rejected_payments_page(spark: SparkSession, root: str, page_no: int = 2, size: int = 500) -> DataFrame:
    """One page of the latest rejected payments (highest id first)."""
    e = enforced_payments(Snapshot(spark, root)).where(~F.col("accepted"))
    e = e.select(F.col("id").cast("bigint"), "violations")
    p = page(e, [F.col("id").desc()], page_no, size)
    return p.select(F.col("position").cast("bigint"), "id", "violations")


def classify_errors(errors: DataFrame, max_len: int = 320) -> DataFrame:
    """Constraint name and a flattened, cut message for each load error.

    ``errors`` has columns table_name, legacy_id and message.
    """
    name = F.regexp_extract(F.col("message"), r'constraint "([^"]*)"', 1)
    has = F.col("message").rlike(r'constraint "[^"]*"')
    flat = F.trim(F.regexp_replace(F.col("message"), r"\s+", " "))
    return errors.select(
        "table_name", "legacy_id", F.when(has, name).alias("probable_constraint"), F.substring(flat, 1, max_len).alias("message")
    )


def error_messages(violations: DataFrame, table: str) -> DataFrame:
    """Database-style error messages for each (id, violation) of a table."""
    ex = violations.select("id", F.explode("violations").alias("v"))
    msg = F.concat(
        F.lit(f'ERROR:  insert or update on table "{table}" violates constraint "'), F.col("v"), F.lit('"\nDETAIL:  Key (id)=('),
        F.col("id").cast("string"), F.lit(") is not valid."),
    )
    return ex.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("legacy_id"), msg.alias("message"))


# ------------------------------------------------------------------ audits
# Declared relationships: (child table, column, parent table).
RELATIONSHIPS = (
    ("shop_orders", "cliente", "shop_customers"),
    ("customer_addresses", "cliente", "shop_customers"),
    ("order_lines", "pedido", "shop_orders"),
    ("order_payments", "pedido", "shop_orders"),
    ("order_payments", "cliente", "shop_customers"),
    ("order_payments", "original", "order_payments"),
    ("order_history", "pedido", "shop_orders"),
    ("shipment_events", "pedido", "shop_orders"),
)


def audit_orphans(spark: SparkSession, root: str, relationships=RELATIONSHIPS) -> DataFrame:
    """Per relationship: checked references and orphans (no parent row)."""
    snap = Snapshot(spark, root)
    parts = []
    for child, fk, parent in relationships:
        c = snap.table(child).select("id", fk)  # the id scatters rows without a reference
        marked = mark_existing(c, fk, snap.table(parent).select("id"), "_hit")
        valid = F.col(fk).isNotNull() & (F.col(fk) != 0)
        parts.append(marked.agg(
            F.lit(child).alias("child"), F.lit(fk).alias("fk"), F.lit(parent).alias("parent"),
            F.count_if(valid).alias("checked"), F.count_if(valid & ~F.col("_hit")).alias("orphans"),
        ))
    return union_all(parts)


def audit_keys(spark: SparkSession, root: str, tables=RAW_TABLES, key: str = "id") -> DataFrame:
    """Per table: rows, NULL keys, duplicate keys and keys that repeat."""
    snap = Snapshot(spark, root)
    parts = []
    for t in tables:
        per = snap.table(t).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        nn = F.col(key).isNotNull()
        parts.append(per.agg(
            F.lit(t).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~nn, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.sum(F.when(nn, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
            F.count_if(nn & (F.col("n") > 1)).alias("repeated_keys"),
        ))
    return union_all(parts).withColumn("passed", (F.col("nulls") == 0) & (F.col("duplicates") == 0))


def reconcile_orders(spark: SparkSession, root: str, measures=("total", "frete_valor", "desconto")) -> DataFrame:
    """Row counts and money control totals, raw orders against migrated orders."""
    m = Migration.of(spark, root)
    src = m.snap.shop_orders.agg(
        F.count(F.lit(1)).cast(MONEY).alias("rows"), *[F.sum(to_money(c)).cast(MONEY).alias(c) for c in measures]
    )
    tgt = m.orders.agg(F.count(F.lit(1)).cast(MONEY).alias("rows"), *[F.sum(c).cast(MONEY).alias(c) for c in measures])
    names = ["rows", *measures]
    s = src.select(F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("source")) for n in names])).alias("r")).select("r.*")
    t = tgt.select(F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("target")) for n in names])).alias("r")).select("r.*")
    j = s.join(t, "measure", "full_outer")
    return j.select(
        "measure", F.coalesce("source", F.lit(0).cast(MONEY)).alias("source"), F.coalesce("target", F.lit(0).cast(MONEY)).alias("target"),
        (F.coalesce("source", F.lit(0)) - F.coalesce("target", F.lit(0))).cast(MONEY).alias("difference"),
    )


# ------------------------------------------------------------------ load summary
# Foreign-key level of each loaded table.
LOAD_LEVELS = {
    "shop_customers": 0, "product_categories": 0, "customer_addresses": 1, "coupon_codes": 1,
    "shop_orders": 2, "ledger_entries": 2, "order_lines": 3, "order_payments": 3, "shipment_events": 3,
    "order_history": 4,
}


def accepted_frames(m: Migration) -> dict[str, DataFrame]:
    """The migrated rows of each loaded table (addresses: stored rows only)."""
    return {
        "shop_customers": m.customers,
        "product_categories": m.categories,
        "customer_addresses": m.addresses.where(~F.col("principal")),
        "coupon_codes": m.coupons,
        "shop_orders": m.orders,
        "ledger_entries": m.ledger,
        "order_lines": m.lines,
        "order_payments": m.payments,
        "shipment_events": m.shipments,
        "order_history": m.history,
    }


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected rows per table, per foreign-key level and overall."""
    m = Migration.of(spark, root)
    parts = []
    for t, acc in accepted_frames(m).items():
        a = acc.agg(F.count(F.lit(1)).alias("accepted"))
        r = m.snap.table(t).agg(F.count(F.lit(1)).alias("raw"))
        parts.append(side_by_side(a, r).select(F.lit(LOAD_LEVELS[t]).alias("level"), F.lit(t).alias("table_name"), "accepted", "raw"))
    per = union_all(parts)
    g = per.rollup("level", "table_name").agg(F.sum("accepted").alias("accepted"), F.sum("raw").alias("raw"))
    return g.select(
        F.col("level").cast("int"), "table_name", F.col("accepted").cast("bigint"),
        (F.col("raw") - F.col("accepted")).cast("bigint").alias("rejected"),
    )


# ------------------------------------------------------------------ verification
VERIFY_AS_OF = dt.datetime(2026, 4, 6, 0, 0, 0)
VERIFY_CUTOFF = dt.datetime(2026, 1, 25, 0, 0, 0)
TIMED_TABLES = ("shop_orders", "order_history", "ledger_entries")


def verify_load(
    spark: SparkSession, root: str, tables=RAW_TABLES, timed=TIMED_TABLES, as_of: dt.datetime = VERIFY_AS_OF,
    max_hours: float = 72, cutoff: dt.datetime = VERIFY_CUTOFF, min_rows: int = 1, time_col: str = "data",
) -> DataFrame:
    """Row-count, freshness and recent-row checks; every check is reported.

    Each table is aggregated once; tables with a time column also get the
    freshness check and the count of rows after the cutoff.
    """
    snap = Snapshot(spark, root)
    parts = []
    for t in tables:
        df = snap.table(t)
        if t in timed:
            ts = to_timestamp_strict(F.col(time_col)) if dict(df.dtypes)[time_col] == "string" else F.col(time_col).cast("timestamp_ntz")
            k = df.agg(
                F.count(F.lit(1)).alias("n"), F.max(ts).alias("newest"),
                F.count_if(ts > moment(cutoff)).alias("after"),
            )
            checks = [
                row_count_check(F.col("n"), min_rows),
                freshness_check(F.col("newest"), as_of, max_hours),
                rows_after_check(F.col("after"), min_rows),
            ]
        else:
            k = df.agg(F.count(F.lit(1)).alias("n"))
            checks = [row_count_check(F.col("n"), min_rows)]
        parts.append(k.select(F.explode(F.array(*checks)).alias("c")).select(
            "c.check", F.lit(t).alias("subject"), "c.observed", "c.threshold", "c.passed"))
    return union_all(parts)


def snapshot_status(spark: SparkSession, root: str) -> DataFrame:
    """Last successful run, last run of any status and whether a load is running.

    One global aggregate: exactly one row, also for an empty run table.
    """
    runs = Snapshot(spark, root).load_runs
    ok = F.col("status") == "success"
    succ_order = F.when(ok, F.struct(F.col("finished_at").isNotNull(), F.col("finished_at"), F.col("id")))
    any_order = F.struct(F.col("started_at"), F.col("id"))
    k = runs.agg(
        F.max_by(F.col("id"), succ_order).alias("snapshot_id"),
        F.max_by(F.col("finished_at"), succ_order).alias("snapshot_finished_at"),
        F.max_by(F.col("row_counts"), succ_order).alias("snapshot_row_counts"),
        F.max_by(F.col("id"), any_order).alias("last_run_id"),
        F.max_by(F.col("status"), any_order).alias("last_run_status"),
        F.max_by(F.col("started_at"), any_order).alias("last_run_started_at"),
        F.max_by(F.col("finished_at"), any_order).alias("last_run_finished_at"),
    )
    return k.withColumn("is_running", F.coalesce(F.col("last_run_status") == "running", F.lit(False)))


def load_error_log(spark: SparkSession, root: str, run_id: str = "run-1") -> DataFrame:
    """Error-log events for one run: one per rejected order line plus a summary."""
    snap = Snapshot(spark, root)
    lines = mark_existing(snap.order_lines.select("id", "pedido"), "pedido", snap.order_ids, "_has_order")
    rej = lines.where(~F.col("_has_order"))
    events = rej.select(
        F.lit(run_id).alias("run_id"), F.lit("row_rejected").alias("event_type"), F.lit("order_lines").alias("table_name"),
        F.col("id").cast("string").alias("legacy_id"), F.lit("missing order").alias("message"),
        F.to_json(F.struct(F.col("id").cast("string").alias("legacy_id"), F.lit("missing order").alias("reason"),
                           F.col("pedido").alias("pedido"))).alias("details"),
    )
    n = rej.agg(F.count(F.lit(1)).alias("n"))
    summary = n.select(
        F.lit(run_id).alias("run_id"), F.lit("summary").alias("event_type"), F.lit("order_lines").alias("table_name"),
        F.lit(None).cast("string").alias("legacy_id"), F.concat(F.col("n").cast("string"), F.lit(" rows rejected")).alias("message"),
        F.to_json(F.struct(F.col("n").alias("rejected"))).alias("details"),
    )
    return append_error_events(spark, events.unionByName(summary), f"{work_dir(spark)}/error_log")


def load_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """For every successful load run and loaded table, the count check against
    the previous successful run's count of that table.

    The run table holds one small row per nightly run; its count map is
    exploded to (run, table, rows) and each table's runs are compared in
    order of finish time, then run id.
    """
    runs = Snapshot(spark, root).load_runs.where((F.col("status") == "success") & F.col("row_counts").isNotNull())
    per = runs.select("id", "finished_at", F.explode("row_counts").alias("table_name", "rows"))
    w = Window.partitionBy("table_name").orderBy(F.col("finished_at").asc_nulls_last(), F.col("id"))
    per = per.withColumn("previous_rows", F.lag("rows").over(w))
    return per.select(
        F.col("id").alias("run_id"), "finished_at", "table_name", "rows", "previous_rows",
        count_changed(F.col("rows"), F.col("previous_rows")).alias("passed"),
    )
