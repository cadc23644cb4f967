"""Generic mapping, defaults, domains, row rules and filters."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from presswork.operators.constraints import Rule
from presswork.operators.filters import count_by, filter_rows, labelled_counts
from presswork.operators.mapping import (
    TableSpec,
    apply_mapping,
    conversion_kind,
    fill_defaults,
    load_generic,
    null_out_of_domain,
    parse_json_columns,
)


def key(t, v):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{t}:{v}"))


def test_conversion_kind_precedence():
    spec = TableSpec("t", {}, foreign_keys={"cliente_id": "shop_customers"}, overrides={"valor": "money", "status": "string"})
    kinds = {c: conversion_kind(c, spec) for c in [
        "id", "cliente_id", "pagarme_id", "valor", "status", "visivel", "data", "total", "origem",
        "saldo_anterior", "detalhes_json", "nome", "descricao", "codigo"]}
    assert kinds == {
        "id": "key", "cliente_id": "fk", "pagarme_id": "string", "valor": "money", "status": "string",
        "visivel": "bool", "data": "timestamp", "total": "money", "origem": "int", "saldo_anterior": "decimal",
        "detalhes_json": "json_text", "nome": "name_text", "descricao": "text", "codigo": "string",
    }


def test_apply_mapping_converts_and_reports_every_missing_column(spark):
    # made-up raw rows for the test
    rows = [(7, "3", "R$ 12,50", " sim ", "2025-01-02T03:04:05Z", "  Ana  ", 5), (8, "0", "-3", "0", "0000-00-00 00:00:00", None, None)]
    df = spark.createDataFrame(rows, "id bigint, flag_num string, total string, pago string, data string, nome string, cli bigint")
    spec = TableSpec("t", {"id": "id", "total": "total", "pago": "pago", "data": "data", "nome": "nome", "cliente_id": "cli"},
                     foreign_keys={"cliente_id": "shop_customers"})
    out = {r.id: r for r in apply_mapping(df, spec).collect()}
    a, b = out[key("t", 7)], out[key("t", 8)]
    assert (str(a.total), a.pago, str(a.data), a.nome, a.cliente_id) == ("12.50", True, "2025-01-02 03:04:05", "Ana", key("shop_customers", 5))
    assert (str(b.total), b.pago, b.data, b.nome, b.cliente_id) == ("0.00", False, None, None, None)
    assert a["__legacy_id"] == "7"
    bad = TableSpec("t", {"id": "id", "x": "nope", "y": "gone"})
    with pytest.raises(ValueError, match="gone, nope"):
        apply_mapping(df, bad)


def test_numeric_flags_are_true_unless_zero(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, None)], "id bigint, visivel int")
    got = {r.id: r.visivel for r in apply_mapping(df, TableSpec("t", {"id": "id", "visivel": "visivel"})).collect()}
    assert got == {key("t", 1): True, key("t", 2): False, key("t", 3): None}


def test_generic_chain_checks_parents_requires_and_validates(spark):
    # made-up product rows for the test
    raw = spark.createDataFrame(
        [(1, "A", 10), (2, None, 11), (3, "C", 99), (0, "Z", 10), (4, "D", None)],
        "id bigint, titulo string, cat bigint")
    parents = spark.createDataFrame([(10,), (11,)], "id bigint")
    spec = TableSpec("p", {"id": "id", "titulo": "titulo", "categoria_id": "cat"},
                     foreign_keys={"categoria_id": "cats"}, required=("titulo",), defaults={"titulo": None})
    rule = Rule("no_category", F.col("categoria_id").isNull())
    out = {r["__legacy_id"]: r for r in load_generic(raw, spec, {"categoria_id": parents}, validators=[rule]).collect()}
    assert set(out) == {"1", "2", "3", "4"}
    assert out["1"].accepted and out["1"].categoria_id == key("cats", 10)
    assert out["2"].violations == ["not_null_titulo"]
    assert out["3"].categoria_id is None and out["3"].violations == ["pre-filter:no_category"]
    assert out["4"].violations == ["pre-filter:no_category"]


def test_defaults_domains_and_json(spark):
    df = spark.createDataFrame([(1, None, 40, '{"a": 1}'), (2, 5, 7, "{bad")], "id int, n int, status int, extra_json string")
    out = {r.id: r for r in parse_json_columns(null_out_of_domain(fill_defaults(df, {"n": 0}), "status", 1, 35), ["extra_json"]).collect()}
    assert (out[1].n, out[1].status, out[1].extra_json_invalid) == (0, None, False)
    assert (out[2].n, out[2].status, out[2].extra_json, out[2].extra_json_invalid) == (5, 7, None, True)


def test_filters_skip_none_and_use_half_open_ranges(spark):
    t = dt.datetime
    # made-up customers for the test
    df = spark.createDataFrame(
        [(1, "Ana Paula", 10, t(2025, 1, 1)), (2, "BRUNO", None, t(2025, 1, 31, 23, 59)), (3, "ana", 30, t(2025, 2, 1))],
        "id int, nome string, v int, d timestamp_ntz")
    ids = lambda f, **kw: sorted(r.id for r in filter_rows(df, f, **kw).collect())
    assert ids([("nome", "ilike", "AN"), ("v", "gt", None)]) == [1, 3]
    assert ids([("v", "is", None)]) == [2]
    assert ids([], date_col="d", start=dt.date(2025, 1, 1), end=dt.date(2025, 2, 1)) == [1, 2]
    assert ids([("v", "neq", 10)]) == [3]
    with pytest.raises(ValueError):
        filter_rows(df, [("v", "between", 1)])


def test_counts_keep_null_groups(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, v int")
    got = {r.k: (r["count"], r.total) for r in count_by(df, ["k"], {"total": F.sum("v")}).collect()}
    assert got == {"a": (1, 1), None: (2, 5)}
    one = labelled_counts(df, {"all": F.lit(True), "big": F.col("v") > 1, "nullk": F.col("k").isNull()}).first()
    assert (one["all"], one.big, one.nullk) == (3, 2, 2)


def test_scan_reads_only_mapped_columns_and_row_rules_divert(spark, scratch):
    from presswork.operators.mapping import apply_row_rules, mapped_scan, recode_enum

    # made-up raw rows for the test
    spark.createDataFrame([(1, " Fisica ", "x"), (2, "PJ", "y"), (3, "outro", "z")], "id bigint, tipo string, junk string") \
        .write.parquet(f"{scratch}/t.parquet")
    spec = TableSpec("t", {"id": "id", "tipo": "tipo"})
    raw = mapped_scan(spark, f"{scratch}/t.parquet", spec)
    assert raw.columns == ["id", "tipo"]
    with pytest.raises(ValueError, match="nope"):
        mapped_scan(spark, f"{scratch}/t.parquet", TableSpec("t", {"id": "id", "x": "nope"}))
    coded = raw.withColumn("tipo", recode_enum(F.col("tipo"), {"fisica": "PF", "pf": "PF", "juridica": "PJ", "pj": "PJ"}))
    checked = apply_row_rules(coded, [lambda d: d.withColumn("id", F.col("id") * 10)], [Rule("invalid_tipo", F.col("tipo").isNull())])
    got = {r.id: (r.tipo, r.accepted, r.violations) for r in checked.collect()}
    assert got == {10: ("PF", True, []), 20: ("PJ", True, []), 30: (None, False, ["pre-filter:invalid_tipo"])}
