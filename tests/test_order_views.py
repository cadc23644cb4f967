"""Order views and rankings checked against plain-Python brute force over the
migrated rows, on the small snapshot and on the table copy with odd rows."""

import collections
import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from presswork.plans import finance, orders, sales
from presswork.plans.migrate import Migration

AS_OF = dt.datetime(2026, 4, 5, 12, 0, 0)
FLOOR = dt.datetime(2010, 1, 1)
STAGES = (
    ("Finalizado", ("entregue", "retirado", "finalizado", "concluído", "cancelado")),
    ("Enviado", ("enviado", "logística", "serviço de entrega")),
    ("Em Produção", ("produção", "impressão", "acabamento", "arquivo aprovado", "cartão em produção", "pró-solução")),
    ("Problema no Arquivo", ("reenviar", "fora do padrão", "pendencia", "erro")),
)
CLOSING = ("entregue", "retirado", "finalizado", "cancelado")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    here = os.path.join(data_dir, request.param)
    return here if os.path.isdir(here) else os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)


def view_names(m):
    names = {}
    for s in m.subtypes.collect():
        if s.kind == "person":
            full = " ".join(p for p in (s.name, s.sobrenome) if p is not None).strip()
            names[s.cliente_id] = full or None
        else:
            names[s.cliente_id] = s.name
    return names


def brute_dashboard(m):
    titles = {str(r.id): r.titulo for r in m.snap.lookup("status").collect()}
    by_order = collections.defaultdict(list)
    for line in m.lines.collect():
        by_order[line.pedido_id].append(line)
    names = view_names(m)
    out = {}
    for o in m.orders.collect():
        ls = by_order[o.id]
        labels = sorted({titles.get(x.status, x.status) for x in ls if x.status is not None})
        statuses = ", ".join(labels) if labels else None
        low = (statuses or "").lower()
        ent = [x.previsao_entrega for x in ls if x.previsao_entrega is not None and x.previsao_entrega >= FLOOR]
        prod = [x.previsao_producao for x in ls if x.previsao_producao is not None and x.previsao_producao >= FLOOR]
        due = max(ent) if ent else (min(prod) if prod else None)
        stage = next((name for name, words in STAGES if any(w in low for w in words)), "Em Análise")
        late = statuses is not None and due is not None and due < AS_OF and not any(w in low for w in CLOSING)
        value = sum((x.valor * (x.qtde if x.qtde is not None else 1) for x in ls), decimal.Decimal(0))
        name = names.get(o.cliente_id) or f"Cliente #{o.cliente_id[:8]}"
        out[o.id] = (o.cliente_id, name, o.created_at, due, stage, len(ls), value, o.frete_valor,
                     stage == "Finalizado", late, (AS_OF.date() - due.date()).days if late else 0)
    return out


@pytest.fixture(scope="module")
def dashboards(spark, root):
    m = Migration.of(spark, root)
    got = {r.pedido_id: r for r in orders.order_dashboard(spark, root).collect()}
    return m, got, brute_dashboard(m)


def test_dashboard_matches_brute_force(dashboards):
    _, got, want = dashboards
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.cliente_id, g.cliente_nome, g.data_criacao, g.data_prazo_validada, g.status_pedido, g.qtde_itens,
                g.valor_total, g.frete_valor, g.is_finalizado, g.is_atrasado, g.dias_em_atraso) == w, k


def test_overdue_and_counts_follow_the_dashboard(spark, root, dashboards):
    _, _, want = dashboards
    late = sorted((k for k, w in want.items() if w[9]), key=lambda k: (-want[k][10], k))[:50]
    got = orders.overdue_orders(spark, root).orderBy("rank").collect()
    assert [r.pedido_id for r in got] == late and [r.rank for r in got] == list(range(1, len(late) + 1))
    k = orders.order_kpi_counts(spark, root).first()
    total, finished = len(want), sum(w[8] for w in want.values())
    assert (k.total, k.late, k.finished, k.open) == (total, sum(w[9] for w in want.values()), finished, max(total - finished, 0))


def test_due_soon_buckets(spark, root, dashboards):
    _, _, want = dashboards
    expect = {}
    for k, w in want.items():
        if w[8] or w[3] is None:
            continue
        days = (w[3].date() - AS_OF.date()).days
        if days == 1:
            expect[k] = ("tomorrow", days)
        elif days == 0 or 2 <= days <= 7:
            expect[k] = ("week", days)
    got = {r.pedido_id: (r.bucket, r.days) for r in orders.orders_due_soon(spark, root).collect()}
    assert got == expect


def test_current_status_is_the_latest_history_row(spark, root):
    m = Migration.of(spark, root)
    best = {}
    for h in m.history.where(F.col("pedido_id").isNotNull()).collect():
        k = (h.created_at, h._raw_id)
        if h.pedido_id not in best or k > best[h.pedido_id][0]:
            best[h.pedido_id] = (k, h.status_id)
    got = {r.pedido_id: r for r in orders.current_order_status(spark, root).collect()}
    assert len(got) == m.orders.count()
    for pid, r in got.items():
        if pid in best:
            assert (r.changed_at, r.status_id) == (best[pid][0][0], best[pid][1])
        else:
            assert (r.changed_at, r.status_id, r.status_nome) == (None, None, None)


def test_rankings_match_brute_force(spark, root):
    m = Migration.of(spark, root)
    s = m.sales.collect()
    largest = sorted(s, key=lambda r: (-r.total, r.id))[:10]
    assert [r.id for r in sales.largest_orders(spark, root).orderBy("rank").collect()] == [r.id for r in largest]
    per = collections.defaultdict(lambda: [decimal.Decimal(0), 0])
    for r in s:
        per[r.cliente_id][0] += r.total
        per[r.cliente_id][1] += 1
    top = sorted(per, key=lambda c: (-per[c][0], c))[:10]
    got = sales.top_customers(spark, root).orderBy("rank").collect()
    assert [(r.cliente_id, r.faturamento, r.pedidos) for r in got] == [(c, per[c][0], per[c][1]) for c in top]
    active = [c for c in m.customers.collect() if c.status == 1]
    bal = sorted(active, key=lambda c: (-c.saldo, c.id))[:10]
    assert [r.id for r in sales.top_balances(spark, root).orderBy("rank").collect()] == [c.id for c in bal]


def test_ledger_dashboard_matches_brute_force(spark, root):
    m = Migration.of(spark, root)
    got = {r.id: r for r in finance.ledger_dashboard(spark, root).collect()}
    led = m.ledger.collect()
    assert set(got) == {r.id for r in led}
    for e in led:
        g = got[e.id]
        unpaid = e.data_pagto is None
        before = e.data is not None and e.data.date() < AS_OF.date()
        sit = "PAGO" if not unpaid else ("ATRASADO" if before else "ABERTO")
        late = None if unpaid and e.data is None else (unpaid and before)
        direction = {1: "Entrada", 2: "Saída"}.get(e.tipo, "Outro")
        month = e.data.date().replace(day=1) if e.data is not None else None
        assert (g.direcao, g.mes, g.valor, g.situacao, g.is_atrasado) == (direction, month, e.valor, sit, late)
        assert (g.categoria_nome == "Sem Categoria") == (e.categoria_id is None)


def test_earlier_dashboard_and_rollup(spark, root):
    m = Migration.of(spark, root)
    titles = {str(r.id): r.titulo for r in m.snap.lookup("status").collect()}
    by_order = collections.defaultdict(list)
    for line in m.lines.collect():
        by_order[line.pedido_id].append(line)
    old_floor = dt.datetime(1900, 1, 1)
    got = {r.pedido_id: r for r in orders.order_dashboard_v2(spark, root).collect()}
    roll = {r.pedido_id: r for r in orders.item_rollup(spark, root).collect()}
    assert set(roll) == {k for k in by_order if k in got}
    for o in m.orders.collect():
        ls = by_order[o.id]
        labels = sorted({titles.get(x.status, x.status) for x in ls if x.status is not None})
        statuses = ", ".join(labels) if labels else None
        ent = [x.previsao_entrega for x in ls if x.previsao_entrega is not None and x.previsao_entrega >= old_floor]
        prod = [x.previsao_producao for x in ls if x.previsao_producao is not None and x.previsao_producao >= old_floor]
        due = max(ent) if ent else (min(prod) if prod else None)
        closed = any(w in (statuses or "").lower() for w in ("entregue", "finalizado", "concluid", "cancelad"))
        late = due is not None and due < AS_OF and not closed
        g = got[o.id]
        assert (g.statuses, g.data_prazo, g.is_atrasado, g.dias_em_atraso) == (
            statuses, due, late, (AS_OF.date() - due.date()).days if late else 0)
        if ls:
            r = roll[o.id]
            e2 = [x.previsao_entrega for x in ls if x.previsao_entrega is not None and x.previsao_entrega >= FLOOR]
            p2 = [x.previsao_producao for x in ls if x.previsao_producao is not None and x.previsao_producao >= FLOOR]
            value = sum((x.valor * (x.qtde if x.qtde is not None else 1) for x in ls), decimal.Decimal(0))
            assert (r.qtde_itens, r.valor_total, r.statuses, r.ultima_entrega, r.primeira_producao) == (
                len(ls), value, statuses, max(e2) if e2 else None, min(p2) if p2 else None)


def test_deliveries_keep_orders_without_shipments(spark, root):
    m = Migration.of(spark, root)
    ships = collections.defaultdict(list)
    for s in m.shipments.collect():
        ships[s.pedido_id].append(s.id)
    want = collections.Counter()
    for o in m.orders.collect():
        for sid in ships.get(o.id) or [None]:
            want[(o.id, sid)] += 1
    got = collections.Counter((r.pedido_id, r.shipment_id) for r in orders.order_deliveries(spark, root).collect())
    assert got == want


def test_earlier_ledger_view(spark, root):
    m = Migration.of(spark, root)
    got = {r.id: r for r in finance.ledger_dashboard_v2(spark, root).collect()}
    for e in m.ledger.collect():
        first = next((d for d in (e.data, e.data_emissao, e.data_pagto) if d is not None), None)
        sit = {0: "CANCELADO", 1: "ABERTO", 2: "PAGO"}.get(e.status)
        late = e.status == 1 and e.data is not None and e.data.date() < AS_OF.date()
        g = got[e.id]
        assert (g.situacao, g.mes, g.is_atrasado, g.realizado) == (
            sit, first.date().replace(day=1) if first else None, late, e.status == 2 or e.data_pagto is not None)


def test_first_dashboard_version(spark, root):
    m = Migration.of(spark, root)
    by_order = collections.defaultdict(list)
    for line in m.lines.collect():
        by_order[line.pedido_id].append(line)
    got = {r.pedido_id: r for r in orders.order_dashboard_v2(spark, root, version=1).collect()}
    for o in m.orders.collect():
        ls = by_order[o.id]
        raw = sorted({x.status for x in ls if x.status is not None})
        statuses = ", ".join(raw) if raw else None
        prod = [x.previsao_producao for x in ls if x.previsao_producao is not None]
        due = min(prod) if prod else None
        past = due is not None and due < AS_OF
        late = past and not any(w in (statuses or "").lower() for w in ("entregue", "finalizado"))
        g = got[o.id]
        assert (g.statuses, g.data_prazo, g.is_atrasado, g.dias_em_atraso) == (
            statuses, due, late, max((AS_OF.date() - due.date()).days, 0) if past else 0)


def test_first_ledger_view_realises_paid_entries(spark, root):
    m = Migration.of(spark, root)
    got = {r.id: r.realizado for r in finance.ledger_dashboard_v2(spark, root, version=1).collect()}
    assert got == {e.id: e.data_pagto is not None for e in m.ledger.collect()}
