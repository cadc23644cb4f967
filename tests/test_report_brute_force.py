"""Finance and sales reports without reference SQL, checked against plain
Python over the migrated rows."""

import collections
import datetime as dt
import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from presswork.functions.keys import legacy_key
from presswork.plans import finance, orders, sales
from presswork.plans.migrate import Migration

Y2025 = (dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))
Y2024 = (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))


def inside(ts, period):
    return ts is not None and period[0] <= ts < period[1]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    here = os.path.join(data_dir, request.param)
    return here if os.path.isdir(here) else os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)


def test_worklist_filters_and_positions(spark, root):
    d = orders.order_dashboard(spark, root).collect()
    keep = [r for r in d if r.status_pedido in ("Em Produção", "Enviado", "Em Análise")
            and r.cliente_nome is not None and re.search("an", r.cliente_nome, re.I)
            and r.valor_total is not None and 50 <= r.valor_total <= 2000 and not r.is_finalizado]
    keep.sort(key=lambda r: (-r.valor_total, r.pedido_id))
    got = orders.order_worklist(spark, root).orderBy("position").collect()
    assert [(r.position, r.pedido_id) for r in got] == [(i + 1, r.pedido_id) for i, r in enumerate(keep)]


def test_customer_order_lookup_lists_every_order_newest_first(spark, root):
    m = Migration.of(spark, root)
    cust = [c.id for c in m.customers.collect() if c.erp_id == 1]
    rows = [o for o in m.orders.collect() if o.cliente_id in cust]
    rows.sort(key=lambda o: (-o.created_at.timestamp(), o.id))
    got = orders.customer_order_lookup(spark, root).orderBy("position").collect()
    assert [r.id for r in got] == [o.id for o in rows]


def test_sales_by_seller(spark, root):
    m = Migration.of(spark, root)
    per = collections.defaultdict(lambda: [0, decimal.Decimal(0)])
    for o in m.sales.collect():
        if o.usuario_id is not None and inside(o.created_at, Y2025):
            per[o.usuario_id][0] += 1
            per[o.usuario_id][1] += o.total
    got = {r.usuario_id: [r.pedidos, r.faturamento] for r in sales.sales_by_seller(spark, root).collect()}
    assert got == dict(per)


def test_customer_comparison(spark, root):
    m = Migration.of(spark, root)
    a, b, nb = collections.defaultdict(decimal.Decimal), collections.defaultdict(decimal.Decimal), collections.Counter()
    for o in m.sales.collect():
        if inside(o.created_at, Y2024):
            a[o.cliente_id] += o.total
        if inside(o.created_at, Y2025):
            b[o.cliente_id] += o.total
            nb[o.cliente_id] += 1
    total_b = sum(b.values())
    top = sorted((c for c in b if b[c] > 0), key=lambda c: (-b[c], c))[:20]
    got = sales.customer_comparison(spark, root).orderBy("rank").collect()
    assert [r.cliente_id for r in got] == top
    for r in got:
        assert (r.rev_a, r.rev_b, r.delta) == (a[r.cliente_id], b[r.cliente_id], b[r.cliente_id] - a[r.cliente_id])
        assert r.ticket_b == pytest.approx(float(b[r.cliente_id]) / nb[r.cliente_id])
        assert r.share_b == pytest.approx(float(b[r.cliente_id]) / float(total_b) * 100)


def test_bought_x_not_y(spark, root):
    m = Migration.of(spark, root)
    keys = {r.k: r.t for r in m.snap.lookup("produto").select(legacy_key("lookups", F.col("id")).alias("k"), F.col("titulo").alias("t")).collect()}
    xs, ys = set(), set()
    for line in sales.product_sales(m, None).collect():
        t = keys.get(line.produto_id) or ""
        if "Cartão de Visita" in t:
            xs.add(line.cliente_id)
        if "Banner" in t:
            ys.add(line.cliente_id)
    got = {r.cliente_id for r in sales.bought_x_not_y(spark, root).collect()}
    assert got == xs - ys


def test_payroll_and_effective_payments(spark, root):
    m = Migration.of(spark, root)
    per = collections.defaultdict(lambda: [decimal.Decimal(0), 0])
    for e in m.ledger.collect():
        paid = e.data_pagto if e.data_pagto is not None else e.data
        if e.status == 1 and e.tipo == 2 and e.funcionario_id is not None and inside(paid, Y2025):
            per[e.funcionario_id][0] += e.valor
            per[e.funcionario_id][1] += 1
    got = {r.funcionario_id: [r.total, r.lancamentos] for r in finance.payroll_by_employee(spark, root).collect()}
    assert got == dict(per)
    skip = {"Estorno", "Desconto", "SaldoConta", "Retirada", "Distribuido"}
    want = {p.id for p in m.payments.collect() if p.status == 1 and p.forma not in skip and p.original_id is None}
    assert {r.id for r in finance.effective_payments(spark, root).collect()} == want


def test_expense_shares(spark, root):
    d = [r for r in finance.ledger_dashboard(spark, root).collect()
         if r.direcao == "Saída" and r.mes is not None and r.mes.year == 2025]
    per = collections.defaultdict(decimal.Decimal)
    for r in d:
        per[r.categoria_nome] += r.valor
    ranked = sorted(per, key=lambda c: (-per[c], c))
    total = sum(per.values())
    want = [(i + 1, c, per[c]) for i, c in enumerate(ranked[:5])]
    if len(ranked) > 5:
        want.append((6, "OUTROS", sum(per[c] for c in ranked[5:])))
    got = finance.expense_shares(spark, root).orderBy("rank").collect()
    assert [(r.rank, r.categoria_nome, r.total) for r in got] == want
    for r in got:
        assert r.pct == pytest.approx(float(r.total) / float(total) * 100)
