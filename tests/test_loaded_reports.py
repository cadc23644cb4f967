"""Key rules, stays, receipts, e-mail lookup, the category table and whole load runs."""

import datetime as dt
from statistics import median

import pytest
from pyspark.sql import functions as F

from presswork.functions.formatting import brl, count_text, pct_text
from presswork.plans import finance
from presswork.plans.contacts import plain_email
from presswork.plans.finance import effective_payments_of
from presswork.plans.job import migrate_snapshot_job
from presswork.plans.migrate import Migration
from presswork.plans.stays import finished_stays, status_changes
from presswork.plans.unique_keys import UniqueRule, accepted_rows, key_violations
from presswork.sources.sinks import published_path
from presswork.sources.tables import RAW_TABLES, read_table


def test_finished_stays_equal_a_plain_walk_through_each_timeline(spark, small):
    history = Migration.of(spark, small).history
    got = {}
    for r in finished_stays(status_changes(history)).collect():
        got.setdefault(r.status_id, []).append(r.hours)
    lines = {}
    for r in history.collect():
        if r.pedido_id is not None and r.status_id is not None:
            lines.setdefault((r.pedido_id, r.item_id), []).append((r.created_at, r._raw_id, r.status_id))
    want = {}
    for rows in lines.values():
        starts = []
        for at, _, status in sorted(rows):
            if not starts or starts[-1][1] != status:
                starts.append((at, status))
        for (at, status), (end, _) in zip(starts, starts[1:]):
            want.setdefault(status, []).append((end - at).total_seconds() / 3600)
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in want.items()}
    for status, hours in want.items():
        assert sum(got[status]) == pytest.approx(sum(hours)) and median(got[status]) == pytest.approx(median(hours))


def test_a_stay_goes_on_over_days_and_ends_at_the_next_status(spark):
    day = dt.datetime(2025, 3, 1, 12)
    # made-up history: status 1 on three days, 2 on the third and fourth, then 1 again
    rows = [(1, day, 1), (2, day + dt.timedelta(days=1), 1), (3, day + dt.timedelta(days=2), 1), (4, day + dt.timedelta(days=2, hours=1), 2),
            (5, day + dt.timedelta(days=3), 2), (6, day + dt.timedelta(days=4), 1)]
    df = spark.createDataFrame([("o", None, s, at, i) for i, at, s in rows],
                               "pedido_id string, item_id string, status_id int, created_at timestamp_ntz, _raw_id bigint")
    assert sorted((r.status_id, r.hours) for r in finished_stays(status_changes(df)).collect()) == [(1, 49.0), (2, 47.0)]


def test_timelines_can_be_told_apart_by_legacy_ids(spark):
    day = dt.datetime(2025, 3, 1, 12)
    # made-up history of order 7: its own rows and those of line 8, which stays in status 1 until the third day
    rows = [(1, None, 0, 1), (2, None, 5, 2), (3, 8, 0, 1), (4, 8, 24, 1), (5, 8, 48, 3), (6, 8, 50, 1), (7, 8, 51, 2)]
    df = spark.createDataFrame([(7, item, s, day + dt.timedelta(hours=h), i) for i, item, h, s in rows],
                               "pedido_id bigint, item_id bigint, status_id int, created_at timestamp_ntz, _raw_id bigint")
    assert sorted((r.status_id, r.hours) for r in finished_stays(status_changes(df)).collect()) == [(1, 1.0), (1, 5.0), (1, 48.0), (3, 2.0)]


def test_key_rules_keep_one_copy_and_the_lowest_id(spark):
    # made-up rows: a repeated id, a shared value, blanks, and a row without id
    rows = [(1, " A "), (2, "a"), (2, "a"), (3, "b"), (4, " "), (5, None), (6, ""), (None, "b")]
    df = spark.createDataFrame(rows, "id bigint, email string")
    broken = key_violations(df, (UniqueRule("unique_email", "email", ignore_case=True),))
    assert sorted(tuple(r) for r in broken.collect()) == [("pk", 2, 2, 1), ("unique_email", 2, 1, 1)]
    assert sorted((r.id or 0) for r in accepted_rows(df, broken).collect()) == [0, 1, 3, 4, 5, 6]


def test_receipts_add_up(spark, small):
    rows = finance.order_receipts(spark, small).collect()
    m = Migration.of(spark, small)
    assert sum(r.recebido for r in rows) == effective_payments_of(m).agg(F.sum("valor")).first()[0]
    assert sum(r.total for r in rows if r.pedido_id) == m.sales.agg(F.sum("total")).first()[0]
    assert len([r for r in rows if r.pedido_id is None]) <= 1


def test_emails_compare_without_space_and_case(spark):
    df = spark.createDataFrame([(" Ana@Loja.test\n",), (" ",), (None,)], "e string")
    assert [r[0] for r in df.select(plain_email(F.col("e"))).collect()] == ["ana@loja.test", None, None]


def test_display_texts_round_once_and_sign_the_rounded_value(spark):
    row = spark.range(1).select(
        brl(F.lit(-1234.565)), brl(F.lit(-0.001), plus=True), pct_text(F.lit(-0.04)), pct_text(F.lit(12.25), plus=True),
        count_text(F.lit(1234567)), brl(F.lit(None).cast("double")),
    ).first()
    assert list(row) == ["-R$ 1.234,57", "+R$ 0,00", "0,0%", "+12,3%", "1.234.567", "N/D"]


def test_a_category_added_between_two_runs_shows_its_title(spark, scratch):
    lookup = "id bigint, kind string, titulo string"
    spark.createDataFrame([(7, "categoria_financeira", "Papel")], lookup).write.parquet(f"{scratch}/lookups.parquet")
    spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id bigint, categoria bigint").write.parquet(f"{scratch}/ledger_entries.parquet")
    titles = lambda: {r.id: r.categoria_titulo for r in finance.consolidate_ledger_categories(spark, scratch).collect()}
    assert titles() == {1: "INSUMOS", 2: None, 3: None}
    spark.createDataFrame([(8, "categoria_financeira", "Frete")], lookup).write.mode("append").parquet(f"{scratch}/lookups.parquet")
    assert titles() == {1: "INSUMOS", 2: "Frete", 3: None}


def test_only_a_load_without_rejected_rows_is_published(spark, small, scratch):
    accepted = Migration.of(spark, small).customers.select(F.col("erp_id").alias("id"))
    rows = {
        "shop_customers": read_table(spark, small, "shop_customers").join(accepted, "id", "left_semi"),
        "ledger_entries": read_table(spark, small, "ledger_entries").where("tipo in (0, 1, 2)"),
        "lookups": read_table(spark, small, "lookups"),
    }
    for table in RAW_TABLES:
        rows.get(table, read_table(spark, small, table).limit(0)).write.parquet(f"{scratch}/clean/{table}.parquet")
    report = {r.table_name: r for r in migrate_snapshot_job(spark, f"{scratch}/clean", f"{scratch}/out").collect()}
    assert {r.run_status for r in report.values()} == {"success"}
    assert report["customers"].accepted == accepted.count() and report["dimensions"].accepted > 0
    published = published_path(spark, f"{scratch}/out", "customers")
    assert spark.read.parquet(published).count() == accepted.count()

    # one made-up customer of an unknown type fails the precheck, so nothing is loaded
    bad = rows["shop_customers"].limit(1).withColumn("id", F.lit(999999).cast("bigint")).withColumn("tipo", F.lit("?"))
    bad.write.mode("append").parquet(f"{scratch}/clean/shop_customers.parquet")
    assert migrate_snapshot_job(spark, f"{scratch}/clean", f"{scratch}/out").count() == 0
    assert published_path(spark, f"{scratch}/out", "customers") == published


def test_frames_materialized_together_are_read_from_their_copies(spark, small):
    m, written = Migration.of(spark, small), {}

    def write(name, df):
        written[name] = df.limit(1)
        return written[name]

    m.materialize_together(("coupons", "categories"), write)
    assert set(written) == {"coupons", "categories"} and m.coupons is written["coupons"] and m.categories is written["categories"]
