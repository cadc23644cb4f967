import uuid

from presswork.plans.migrate import Migration
from presswork.sources.tables import Snapshot
from tests.conftest import write_snapshot

CUST = ("id bigint, tipo string, nome string, sobrenome string, razao_social string, fantasia string, cpf string, cnpj string, "
        "ie string, nascimento string, sexo string, email string, saldo string, status string, cep string, logradouro string, "
        "numero string, bairro string, complemento string, cidade string, estado string, data string")
LOOKUPS = "id bigint, kind string, titulo string, sobrenome string, cargo string, preco string, categoria bigint"


def key(t, v):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{t}:{v}"))


def cust(i, tipo, nome=None, razao=None, email=None, data="2024-01-01 10:00:00", cep=None, fantasia=None, cnpj=None):
    return (i, tipo, nome, None, razao, fantasia, None, cnpj, None, None, None, email, "10,5", "1", cep, None, None, None, None, None, None, data)


def test_customers_rules_subtypes_and_addresses(spark, scratch):
    # made-up customers for the test
    rows = [
        cust(1, "fisica", nome="Ana", email="A@x.test ", cep="01000-000"),
        cust(2, "juridica", razao="Empresa Ltda", email="a@x.test"),
        cust(3, "outro", nome="Bia", email="b@x.test"),
        cust(0, "pf", nome="Zero", email="z@x.test"),
        cust(4, "PF", nome="********", email="c@x.test"),
        cust(5, "pj", email="d@x.test", fantasia="Loja", cnpj=" 12.345 "),
        cust(6, "pf", nome="Caio", email="", cep="x"),
        cust(7, "pf", nome="Dora", email="e@x.test", data="0000-00-00 00:00:00"),
    ]
    root = write_snapshot(spark, scratch, {"shop_customers": (rows, CUST)})
    m = Migration(Snapshot(spark, root))
    c = {r.erp_id: r for r in m.customers.collect()}
    assert sorted(c) == [1, 2, 4, 5]
    assert c[1].id == key("shop_customers", 1) and c[1].tipo == "PF" and c[1].email_log == "a@x.test"
    assert c[2].email_log == "a@x.test__dup_2" and c[2].tipo == "PJ"
    assert str(c[1].saldo) == "10.50" and c[1].status == 1
    sub = {r.cliente_id: r for r in m.subtypes.collect()}
    assert sub[key("shop_customers", 1)].kind == "person"
    assert sub[key("shop_customers", 2)].name == "Empresa Ltda"
    assert sub[key("shop_customers", 5)].name == "Loja" and sub[key("shop_customers", 5)].document == "12.345"
    assert key("shop_customers", 4) not in sub
    rej = {r.legacy_id: r.reasons for r in m.customer_rejects.collect()}
    assert rej == {"3": ["invalid_tipo"], "0": ["no_id"], "6": ["missing_email"], "7": ["invalid_created_at"]}


def test_payment_self_links_and_defaults(spark, scratch):
    pay = "id bigint, cliente bigint, pedido bigint, forma string, valor string, status string, original bigint, parcelas string, data string"
    rows = [(10, 100, None, None, None, None, None, "0", "2025-01-01"), (11, 100, None, " Pix ", "5", "1", 10, "3x", "2025-01-02"),
            (12, 100, None, "", "-5", "x", 99, "", "2025-01-03"), (13, 555, None, "Pix", "1", "1", None, None, "2025-01-01")]
    root = write_snapshot(spark, scratch, {
        "order_payments": (rows, pay),
        "shop_customers": ([cust(100, "pf", nome="A", email="a@x")], CUST),
        "shop_orders": ([(1, 100)], "id bigint, cliente bigint"),
    })
    p = {r.id: r for r in Migration(Snapshot(spark, root)).payments.collect()}
    assert set(p) == {key("order_payments", i) for i in (10, 11, 12)}
    a, b, c = (p[key("order_payments", i)] for i in (10, 11, 12))
    assert a.forma == "" and a.status == 0 and str(a.valor) == "0.00" and a.parcelas_qtd is None and a.parcelas_raw == "0"
    assert b.original_id == key("order_payments", 10) and b.forma == "Pix" and b.parcelas_qtd == 3
    assert c.original_id is None and c.parcelas_raw is None and str(c.valor) == "0.00"


def test_category_parents_and_slugs(spark, scratch):
    cat = "id bigint, chave string, pai string, titulo string, slug string, status string"
    rows = [(1, "root", "0", "Raiz", "raiz", None), (2, "kid", " root ", "Filho", "raiz", "2"), (3, "dup", "", "A", "a", "x"),
            (4, "dup", "nope", " ", None, "1"), (5, "self", "self", "S", "s", "1"), (6, "k2", "dup", "K", "k", "1")]
    root = write_snapshot(spark, scratch, {"product_categories": (rows, cat)})
    c = {r.id: r for r in Migration(Snapshot(spark, root)).categories.collect()}
    k = lambda i: key("product_categories", i)
    assert c[k(1)].parent_id is None and c[k(2)].parent_id == k(1)
    assert c[k(1)].slug == "raiz" and c[k(2)].slug is None
    assert c[k(4)].parent_id is None and c[k(4)].titulo is None
    assert c[k(5)].parent_id is None
    assert c[k(6)].parent_id == k(4)
    assert c[k(3)].status == 1 and c[k(2)].status == 2


def test_ledger_types_and_lookups(spark, scratch):
    led = ("id bigint, descricao string, valor string, tipo bigint, status string, data string, data_pagto string, data_emissao string, "
           "neutro string, categoria bigint, centro_custo bigint, fornecedor bigint, funcionario bigint, vendedor bigint, ponto_venda bigint, "
           "carteira bigint, caixa bigint")
    rows = [(1, "a", "1", 0, "1", None, None, None, None, 501, None, 301, 201, None, None, None, None),
            (2, "b", "1", 1, "1", None, None, None, None, None, None, None, None, None, None, None, None),
            (3, "c", "1", 7, "1", None, None, None, None, None, None, None, None, None, None, None, None),
            (4, "d", "1", None, "1", None, None, None, None, None, None, None, None, None, None, None, None)]
    lk = [(501, "categoria_financeira", "Papel", None, None, None, None), (301, "fornecedor", "F", None, None, None, None),
          (201, "vendedor", "V", None, None, None, None)]
    root = write_snapshot(spark, scratch, {"ledger_entries": (rows, led), "lookups": (lk, LOOKUPS)})
    m = Migration(Snapshot(spark, root))
    out = {r.id: r for r in m.ledger.collect()}
    assert {r.tipo for r in out.values()} == {1, 2}
    e1 = out[key("ledger_entries", 1)]
    assert e1.tipo == 2 and e1.categoria_id == key("lookups", 501) and e1.fornecedor_id == key("lookups", 301)
    assert e1.funcionario_id is None and e1.counterparties == 1
    assert sorted(r.legacy_id for r in m.ledger_rejects.collect()) == ["3", "4"]


def test_order_lines_need_existing_order(spark, scratch):
    lines = ("id bigint, pedido bigint, produto bigint, status string, qtde string, valor string, previsao_producao string, "
             "previsao_entrega string, arquivado string")
    rows = [(1, 1, 1001, " 15 ", "1,5", "10", "2025-01-01 00:00:00", None, "sim"), (2, 99, None, None, None, None, None, None, None),
            (3, None, None, None, None, None, None, None, None), (4, 0, None, None, None, None, None, None, None)]
    root = write_snapshot(spark, scratch, {
        "order_lines": (rows, lines), "shop_orders": ([(1,)], "id bigint"),
        "lookups": ([(1001, "produto", "Cartão", None, None, None, None)], LOOKUPS),
    })
    m = Migration(Snapshot(spark, root))
    out = m.lines.collect()
    assert len(out) == 1 and out[0].status == "15" and str(out[0].qtde) == "1.5000" and out[0].arquivado is True
    assert out[0].produto_id == key("lookups", 1001)
    assert sorted(r.legacy_id for r in m.line_rejects.collect()) == ["2", "3", "4"]


def test_shipment_json_dialects(spark, scratch):
    ship = "id bigint, pedido bigint, tipo string, detalhes string"
    rows = [
        (1, 1, "PAC", '{"titulo": "", "prazo_dias": "7", "valor": "27,88", "created_at": "2023-09-15 20:16:25", "status": "1"}'),
        (2, 1, "SEDEX", '{"titulo": "T", "prazo": 0, "prazo_dias": 4, "custo": 0, "valor": 3.5, "sucesso": null, "data": ""}'),
        (3, 1, "X", '{"titulo": "Retirada", "prazo": 3, "prazo": 5}'),
        (4, 1, "Y", "[1]"),
        (5, 2, "Z", "{}"),
        (6, 1, "W", '{"prazo": -3, "custo": "-1", "sucesso": true, "hash": "h", "modulo": "m"}'),
    ]
    root = write_snapshot(spark, scratch, {"shipment_events": (rows, ship), "shop_orders": ([(1,)], "id bigint")})
    m = Migration(Snapshot(spark, root))
    s = {r.id: r for r in m.shipments.collect()}
    assert len(s) == 5
    a, b, c, d, w = (s[key("shipment_events", i)] for i in (1, 2, 3, 4, 6))
    assert (a.metodo_titulo, a.prazo_dias, str(a.valor), a.sucesso, a.created_at.isoformat()) == ("PAC", 7, "27.88", True, "2023-09-15T20:16:25")
    assert (b.metodo_titulo, b.prazo_dias, str(b.valor), b.sucesso, b.created_at) == ("T", 4, "3.50", None, None)
    assert c.metodo_titulo is None and c.prazo_dias is None
    assert d.metodo_titulo is None and d.descricao is None
    assert (w.prazo_dias, w.valor, w.sucesso, w.hash, w.modulo) == (None, None, True, "h", "m")
    counts = m.shipment_counts().first()
    assert (counts.orphans, counts.bad_json) == (1, 2)


def test_shipment_zero_values_fall_through(spark, scratch):
    import json

    # made-up delivery records for the test
    events = [
        (1, 5, "PAC", json.dumps({"titulo": 0, "data": "0", "created_at": "2025-01-02 03:04:05", "custo": 0,
                                  "valor": "12,5", "prazo": "0", "prazo_dias": 3})),
        (2, 5, "Sedex", json.dumps({"titulo": "Sedex 10", "data": "2025-02-03 00:00:00", "sucesso": "sim"})),
        (3, 5, "X", '{"a": 1, "a": 2}'),
        (4, 6, "Y", "{}"),
    ]
    root = write_snapshot(spark, scratch, {
        "shipment_events": (events, "id bigint, pedido bigint, tipo string, detalhes string"),
        "shop_orders": ([(5,)], "id bigint"),
    })
    got = {r.id: r for r in Migration(Snapshot(spark, root)).shipments.collect()}
    assert set(got) == {key("shipment_events", i) for i in (1, 2, 3)}
    one = got[key("shipment_events", 1)]
    assert (one.metodo_titulo, one.prazo_dias, str(one.valor), str(one.created_at)) == ("PAC", 3, "12.50", "2025-01-02 03:04:05")
    two = got[key("shipment_events", 2)]
    assert two.metodo_titulo == "Sedex 10" and two.sucesso is True
    three = got[key("shipment_events", 3)]
    assert three.metodo_titulo is None and three.descricao is None
