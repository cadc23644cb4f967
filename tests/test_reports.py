"""Report queries without reference SQL, checked against brute force over the
migrated rows."""

import collections
import decimal

from pyspark.sql import functions as F

from presswork.operators.periods import year
from presswork.plans import finance, sales
from presswork.plans.migrate import Migration


def test_product_comparison_matches_brute_force(spark, small):
    m = Migration.of(spark, small)
    lines = sales.product_sales(m, None).select("produto_id", "pedido_id", "valor", "qtde", "created_at").collect()
    rev = collections.defaultdict(lambda: [decimal.Decimal(0), decimal.Decimal(0), set()])
    for r in lines:
        if r.qtde is None:
            continue
        for i, y in ((0, 2024), (1, 2025)):
            if r.created_at.year == y:
                rev[r.produto_id][i] += r.valor * r.qtde
        if r.created_at.year == 2025:
            rev[r.produto_id][2].add(r.pedido_id)
    for r in lines:
        if r.created_at.year == 2025:
            rev[r.produto_id][2].add(r.pedido_id)
    ranked = sorted((p for p in rev if rev[p][1] > 0), key=lambda p: (-rev[p][1], p))[:15]
    total_b = sum(v[1] for v in rev.values())
    got = sales.product_comparison(spark, small).orderBy("rank").collect()
    assert [r.produto_id for r in got] == ranked
    for r in got:
        a, b, orders = rev[r.produto_id]
        assert (r.rev_a, r.rev_b, r.orders_b) == (a, b, len(orders))
        assert abs(r.share_b - float(b) / float(total_b) * 100) < 1e-9
        assert (r.delta_pct is None) == (a == 0)


def test_shipping_method_counts_match_brute_force(spark, small):
    s = Migration.of(spark, small).sales.where(year(2025).contains(F.col("created_at"))).collect()
    want = collections.Counter(r.frete_tipo for r in s)
    got = {r.frete_tipo: r.pedidos for r in sales.orders_by_shipping_method(spark, small).collect()}
    assert got == dict(want)


def test_ledger_counts_by_type_status_match_brute_force(spark, small):
    led = Migration.of(spark, small).ledger.collect()
    want = collections.defaultdict(lambda: [0, decimal.Decimal(0)])
    for r in led:
        want[(r.tipo, r.status)][0] += 1
        want[(r.tipo, r.status)][1] += r.valor
    got = {(r.tipo, r.status): [r.lancamentos, r.total] for r in finance.ledger_counts_by_type_status(spark, small).collect()}
    assert got == dict(want)


def test_consistency_gates(spark, small):
    from presswork.plans import consistency

    got = {r.gate: r for r in consistency.report_consistency(spark, small).collect()}
    assert set(got) == {"ticket_x_orders", "product_below_total", "top15_within", "shares_within",
                        "retention_adds", "decomposition_adds"}
    assert got["retention_adds"].observed == 0 and got["retention_adds"].passed
    assert got["decomposition_adds"].passed
    assert got["ticket_x_orders"].observed <= 2 and got["ticket_x_orders"].passed
    summary = sales.sales_summary(spark, small).first()
    best = sales.product_totals(Migration.of(spark, small), year(2025)).agg(F.max("faturamento")).first()[0]
    assert got["product_below_total"].observed == float(best) / float(summary.faturamento) * 100
    for r in got.values():
        assert r.passed == (r.observed is not None and r.observed <= {"retention_adds": 0, "shares_within": 100 + 1e-6,
                                                                        "ticket_x_orders": 2, "top15_within": 120,
                                                                        "product_below_total": 100,
                                                                        "decomposition_adds": 0.01}[r.gate])
