import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from presswork.functions.text import clean_text, repair_mojibake
from presswork.operators.constraints import Rule, enforce, split
from presswork.operators.dedupe import dedupe_by_nulling, dedupe_by_suffix
from presswork.operators.periods import named_period, year
from presswork.operators.ranking import page, top_k, with_position
from presswork.operators.relations import drop_orphans, mark_existing, orphans
from presswork.operators.reshape import TextRule, at_most_one, explode_id_list, first_matching_rule, repair_exclusive
from presswork.sources.sinks import upsert, upsert_table
from presswork.sources.snapshots import snapshot_scan


def test_enforce_splits_all_rows(spark):
    df = spark.createDataFrame([("a", "1", "ok"), ("b", "2", None), ("c", "3", "ok"), ("d", "4", "ok")], "id string, legacy string, payload string")
    checked = enforce(df, [Rule("not_null_payload", F.col("payload").isNull()), Rule("a_rule", F.col("id") == "x")])
    s = split(checked)
    assert s.accepted.count() == 3
    rej = s.rejected.collect()
    assert [(r.legacy, r.violations) for r in rej] == [("2", ["not_null_payload"])]


def test_violations_listed_alphabetically(spark):
    df = spark.createDataFrame([(1,)], "id int")
    out = enforce(df, [Rule("z", F.lit(True)), Rule("a", F.lit(True)), Rule("m", F.lit(False))]).first()
    assert out.violations == ["a", "z"] and out.accepted is False


def test_repair_keeps_first_of_group(spark):
    df = spark.createDataFrame([(1, 7, 9, None), (2, None, 5, None), (3, 1, None, 2)], "id int, funcionario int, carteira int, caixa int")
    groups = [["funcionario"], ["funcionario", "carteira"], ["funcionario", "carteira", "caixa"]]
    out = repair_exclusive(df, groups, at_most_one(["funcionario", "carteira", "caixa"])).orderBy("id").collect()
    assert [(r.funcionario, r.carteira, r.caixa, r.variant) for r in out] == [(7, None, None, 2), (None, 5, None, 0), (1, None, None, 3)]


def test_dedupe_lowest_id_wins_and_nulls_untouched(spark):
    df = spark.createDataFrame([(3, "a@x"), (1, "a@x"), (2, None), (5, "b@x"), (4, "a@x")], "erp_id int, email string")
    out = {r.erp_id: r.email for r in dedupe_by_suffix(df, "email", "erp_id").collect()}
    assert out == {1: "a@x", 3: "a@x__dup_3", 4: "a@x__dup_4", 2: None, 5: "b@x"}
    out2 = {r.erp_id: r.email for r in dedupe_by_nulling(df, "email", "erp_id").collect()}
    assert out2 == {1: "a@x", 3: None, 4: None, 2: None, 5: "b@x"}


def test_existence_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, 0), (3, None), (4, 99), (5, 10)], "id int, fk bigint")
    parent = spark.createDataFrame([(10,), (11,)], "id bigint")
    m = {r.id: r.hit for r in mark_existing(child, "fk", parent, "hit").collect()}
    assert m == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert sorted(r.id for r in drop_orphans(child, "fk", parent).collect()) == [1, 5]
    assert [r.id for r in orphans(child, "fk", parent).collect()] == [4]


def test_explode_id_list(spark):
    df = spark.createDataFrame([(1, ",0, ,5,5, 7"), (2, None), (3, "")], "id int, produtos string")
    out = sorted((r.id, r.element) for r in explode_id_list(df, ["id"], "produtos").collect())
    assert out == [(1, "5"), (1, "7")]


def test_first_matching_rule(spark):
    rules = [TextRule(1, 505, ("PAPEL%", "%COUCHÉ%")), TextRule(2, 508, ("%TINTA%",), ("%IMPRESSORA%",)), TextRule(4, 501, ("Aluguel",))]
    df = spark.createDataFrame([("papel a4",), ("tinta impressora",), ("Tinta preta",), ("aluguel",), ("aluguel loja",), ("papel couché",), (None,)], "d string")
    cat, num = first_matching_rule(F.col("d"), rules)
    out = [(r.c, r.n) for r in df.select(cat.alias("c"), num.alias("n")).collect()]
    assert out == [(505, 1), (None, None), (508, 2), (501, 4), (None, None), (505, 1), (None, None)]


def test_positions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1.0, 2.5, 2.5, 9.0, rnd.random()])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.position for r in with_position(df, order).collect()}
    want_order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want_order)}
    top = top_k(df, order, 5).orderBy("rank").collect()
    assert [r.id for r in top] == [r[0] for r in want_order[:5]]
    p = page(df, order, 2, 500).orderBy("position").collect()
    assert [r.position for r in p] == list(range(501, 1001))
    assert [r.id for r in p] == [r[0] for r in want_order[500:1000]]


def test_named_periods():
    as_of = dt.date(2026, 4, 5)
    exp = {
        "today": (dt.date(2026, 4, 5), dt.date(2026, 4, 6)), "yesterday": (dt.date(2026, 4, 4), dt.date(2026, 4, 5)),
        "this_week": (dt.date(2026, 3, 30), None), "last_week": (dt.date(2026, 3, 23), dt.date(2026, 3, 30)),
        "this_month": (dt.date(2026, 4, 1), dt.date(2026, 5, 1)), "last_month": (dt.date(2026, 3, 1), dt.date(2026, 4, 1)),
        "this_year": (dt.date(2026, 1, 1), None), "last_year": (dt.date(2025, 1, 1), dt.date(2026, 1, 1)),
        "last_30_days": (dt.date(2026, 3, 6), None), "last_3_months": (dt.date(2026, 1, 5), None),
        "month_2025_12": (dt.date(2025, 12, 1), dt.date(2026, 1, 1)),
    }
    for name, (s, e) in exp.items():
        p = named_period(name, as_of)
        assert (p.start, p.end) == (s, e), name
    with pytest.raises(ValueError):
        named_period("someday", as_of)


def test_upsert_incoming_null_wins_and_is_idempotent(spark, scratch):
    cur = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, n string, e string")
    inc = spark.createDataFrame([(2, "B", None), (3, "c", "z")], "id int, n string, e string")
    once = upsert(cur, inc, ["id"])
    assert sorted(once.collect()) == [(1, "a", "x"), (2, "B", None), (3, "c", "z")]
    assert sorted(upsert(once, inc, ["id"]).collect()) == sorted(once.collect())
    root = f"{scratch}/t"
    upsert_table(spark, root, cur, ["id"])
    p2 = upsert_table(spark, root, inc, ["id"])
    p3 = upsert_table(spark, root, inc, ["id"])
    assert sorted(spark.read.parquet(p2).collect()) == sorted(spark.read.parquet(p3).collect())


def test_snapshot_scan_choice(spark):
    ts = lambda d: dt.datetime(2026, 1, d, 10)
    df = spark.createDataFrame([(1, ts(13)), (2, ts(14)), (3, ts(15)), (4, ts(15))], "id int, data timestamp_ntz")
    assert sorted(r.id for r in snapshot_scan(df, "data", dt.date(2026, 1, 15)).collect()) == [3, 4]
    assert sorted(r.id for r in snapshot_scan(df.where("id < 3"), "data", dt.date(2026, 1, 15)).collect()) == [2]
    assert sorted(r.id for r in snapshot_scan(df, "data", dt.date(2026, 1, 1)).collect()) == [3, 4]
    with pytest.raises(Exception):
        snapshot_scan(df.where("id < 0"), "data", dt.date(2026, 1, 15)).collect()


def test_period_bounds_ignore_the_local_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        first = spark.sql("select timestamp_ntz'2025-01-01 01:00:00' as at").select(year(2025).contains(F.col("at")).alias("y")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert first.y


def test_text_rules_on_rare_characters(spark):
    values = [("a \\\\\"b\\\\\" c",), ("SÃ£o\u2028",)]
    df = spark.createDataFrame(values, "s string")
    cleaned, repaired = (r for r in df.select(clean_text("s").alias("c"), repair_mojibake(F.col("s")).alias("r")).collect())
    assert cleaned.c == 'a "b" c' and repaired.r == "SÃ£o\u2028"
