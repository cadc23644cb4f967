"""Ledger views and finance reports over migrated ledger entries.

Dimension names come from the small, fixed ``lookups`` table, keyed the same
way the ledger's references are, so each name is one equi-join that Spark
broadcasts after measuring the dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.functions.convert import join_name
from presswork.functions.formatting import brl, month_text
from presswork.functions.keys import legacy_key
from presswork.operators.filters import count_by, filter_rows
from presswork.operators.periods import Period, year
from presswork.operators.reshape import TextRule, at_most_one, first_matching_rule, repair_exclusive
from presswork.operators.totals import with_totals
from presswork.plans.migrate import Migration
from presswork.session import work_dir
from presswork.sources.sinks import RunFolder, snapshot_tag
from presswork.sources.tables import Snapshot

AS_OF_DATE = dt.date(2026, 4, 5)
MONEY = "decimal(38,2)"

# Direction names by ledger type.
DIRECTIONS = {1: "Entrada", 2: "Saída"}
OTHER_DIRECTION = "Outro"
NO_CATEGORY = "Sem Categoria"

# Status names of the earlier ledger view, by stored status code.
OLD_STATUS_NAMES = {0: "CANCELADO", 1: "ABERTO", 2: "PAGO"}

# Expense categorisation rules, in order: (rule, category, patterns, exclusions).
EXPENSE_RULES = (
    TextRule(1, 505, ("PAPEL%", "%COUCHÉ%", "PAPÉIS%")),
    TextRule(2, 508, ("%TINTA%",), ("%IMPRESSORA%",)),
    TextRule(3, 502, ("ENERGIA%",)),
    TextRule(4, 501, ("Aluguel",)),
)

# Ledger category merges: target title -> old titles it absorbs.
CATEGORY_MERGES = {
    "INSUMOS": ("Papel", "PAPEL", "Papéis", "Tinta", "Tintas", "TINTAS E SOLVENTES", "Vinil", "Lona", "Chapas Offset"),
    "MANUTENÇÃO": ("Manutenção Impressora", "Manutencao"),
}

# Counterparty repair: the check's columns and the widening groups, in order.
REPAIR_CHECK_COLUMNS = ("funcionario", "vendedor", "fornecedor", "ponto_venda", "carteira", "caixa")
REPAIR_GROUPS = (
    ("funcionario", "vendedor", "fornecedor", "ponto_venda"),
    ("funcionario", "vendedor", "fornecedor", "ponto_venda", "carteira"),
    ("funcionario", "vendedor", "fornecedor", "ponto_venda", "carteira", "caixa"),
    ("funcionario", "vendedor", "fornecedor", "ponto_venda", "carteira", "caixa", "centro_custo"),
    ("funcionario", "vendedor", "categoria", "carteira", "fornecedor", "ponto_venda", "caixa", "centro_custo"),
)


def _names(snap: Snapshot, kind: str, out: str, key: str) -> DataFrame:
    return snap.lookup(kind).select(legacy_key("lookups", F.col("id")).alias(key), F.col("titulo").alias(out))


def direction(tipo: Column) -> Column:
    expr = F.lit(OTHER_DIRECTION)
    for code, name in reversed(list(DIRECTIONS.items())):
        expr = F.when(tipo == code, F.lit(name)).otherwise(expr)
    return expr


def ledger_dashboard_of(m: Migration, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    led = m.ledger
    led = led.join(_names(m.snap, "categoria_financeira", "_cat", "categoria_id"), "categoria_id", "left")
    led = led.join(_names(m.snap, "centro_custo", "centro_custo_nome", "centro_custo_id"), "centro_custo_id", "left")
    led = led.join(_names(m.snap, "fornecedor", "fornecedor_nome", "fornecedor_id"), "fornecedor_id", "left")
    day = F.to_date("data")
    before = day < F.lit(as_of)
    unpaid = F.col("data_pagto").isNull()
    situacao = F.when(~unpaid, "PAGO").when(F.coalesce(before, F.lit(False)), "ATRASADO").otherwise("ABERTO")
    late = F.when(unpaid & F.col("data").isNull(), F.lit(None).cast("boolean")).otherwise(unpaid & F.coalesce(before, F.lit(False)))
    return led.select(
        "id",
        direction(F.col("tipo")).alias("direcao"),
        F.trunc("data", "month").alias("mes"),
        "valor",
        F.coalesce(F.col("_cat"), F.lit(NO_CATEGORY)).alias("categoria_nome"),
        "centro_custo_nome",
        "fornecedor_nome",
        situacao.alias("situacao"),
        late.alias("is_atrasado"),
    )


def ledger_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per ledger entry: direction, due month, names, paid / late / open."""
    return ledger_dashboard_of(Migration.of(spark, root))


def ledger_dashboard_v2(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE, version: int = 2) -> DataFrame:
    """An earlier ledger view: status from the stored code, month from the first date present.

    An open entry (status 1) is late once its due date has passed. An entry
    counts as realised when it has a payment date; in version 2 also when its
    status is 2 (paid).
    """
    if version not in (1, 2):
        raise ValueError(f"unknown ledger view version {version}")
    led = Migration.of(spark, root).ledger
    sit = F.lit(None).cast("string")
    for code, name in reversed(list(OLD_STATUS_NAMES.items())):
        sit = F.when(F.col("status") == code, F.lit(name)).otherwise(sit)
    late = (F.col("status") == 1) & F.coalesce(F.to_date("data") < F.lit(as_of), F.lit(False))
    realised = F.col("data_pagto").isNotNull()
    if version == 2:
        realised = realised | (F.col("status") == 2)
    return led.select(
        "id",
        sit.alias("situacao"),
        F.trunc(F.coalesce("data", "data_emissao", "data_pagto"), "month").alias("mes"),
        "valor",
        late.alias("is_atrasado"),
        realised.alias("realizado"),
    )


def finance_kpis(
    spark: SparkSession, root: str, start: dt.date | None = dt.date(2025, 1, 15), end: dt.date | None = dt.date(2025, 12, 31)
) -> DataFrame:
    """Inflow, outflow, balance and count for accrual months in an inclusive range."""
    d = ledger_dashboard(spark, root)
    cond = F.col("mes").isNotNull()
    if start is not None:
        cond = cond & (F.col("mes") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("mes") <= F.lit(end))
    d = d.where(cond)
    k = d.agg(
        F.coalesce(F.sum(F.when(F.col("direcao") == "Entrada", F.col("valor"))), F.lit(0)).cast(MONEY).alias("entradas"),
        F.coalesce(F.sum(F.when(F.col("direcao") == "Saída", F.col("valor"))), F.lit(0)).cast(MONEY).alias("saidas"),
        F.count(F.lit(1)).alias("lancamentos"),
    )
    return k.select("entradas", "saidas", (F.col("entradas") - F.col("saidas")).cast(MONEY).alias("saldo"), "lancamentos")


def paid_entries(m: Migration, include_transfers: bool = True) -> DataFrame:
    """Paid ledger entries (status 1) with their paid date: payment date, else due date."""
    led = m.ledger.where(F.col("status") == 1)
    if not include_transfers:
        led = led.where(F.col("neutro") != 1)
    return led.withColumn("paid_at", F.coalesce("data_pagto", "data")).where(F.col("paid_at").isNotNull())


def monthly_pnl_of(m: Migration, include_transfers: bool = True) -> DataFrame:
    p = paid_entries(m, include_transfers).withColumn("mes", F.trunc("paid_at", "month"))
    g = p.groupBy("mes").agg(
        F.coalesce(F.sum(F.when(F.col("tipo") == 1, F.col("valor"))), F.lit(0)).cast(MONEY).alias("receita"),
        F.coalesce(F.sum(F.when(F.col("tipo") == 2, F.col("valor"))), F.lit(0)).cast(MONEY).alias("despesa"),
    )
    return g.select("mes", "receita", "despesa", (F.col("receita") - F.col("despesa")).cast(MONEY).alias("resultado"))


def monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Paid income, paid expense and result per month (transfers included)."""
    return monthly_pnl_of(Migration.of(spark, root))


def pnl_comparison(spark: SparkSession, root: str, a: Period = year(2024), b: Period = year(2025)) -> DataFrame:
    """Income, expense, result and margin in two periods, with deltas."""
    p = paid_entries(Migration.of(spark, root))
    aggs = []
    for tag, per in (("a", a), ("b", b)):
        inp = per.contains(F.col("paid_at"))
        aggs += [
            F.coalesce(F.sum(F.when(inp & (F.col("tipo") == 1), F.col("valor"))), F.lit(0)).cast("double").alias("receita_" + tag),
            F.coalesce(F.sum(F.when(inp & (F.col("tipo") == 2), F.col("valor"))), F.lit(0)).cast("double").alias("despesa_" + tag),
        ]
    k = p.agg(*aggs)
    for tag in ("a", "b"):
        k = k.withColumn("resultado_" + tag, F.col("receita_" + tag) - F.col("despesa_" + tag))
        k = k.withColumn(
            "margem_" + tag, F.when(F.col("receita_" + tag) != 0, F.col("resultado_" + tag) / F.col("receita_" + tag) * 100)
        )
    rows = []
    for metric in ("receita", "despesa", "resultado", "margem"):
        av, bv = F.col(metric + "_a"), F.col(metric + "_b")
        delta = bv - av
        rows.append(F.struct(
            F.lit(metric).alias("metric"), av.alias("a"), bv.alias("b"), delta.alias("delta"),
            F.when(av.isNotNull() & (av != 0), delta / F.abs(av) * 100).alias("delta_pct"),
        ))
    return k.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals, counts and mean per (due month, direction); NULL month is a group."""
    d = ledger_dashboard(spark, root)
    g = d.groupBy("mes", "direcao").agg(F.sum("valor").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("lancamentos"))
    return g.select("mes", "direcao", "total", "lancamentos", F.round(F.col("total") / F.col("lancamentos"), 2).cast(MONEY).alias("media"))


def expense_shares(spark: SparkSession, root: str, period: Period = year(2025), n: int = 5) -> DataFrame:
    """Expense total and share per category: the top n plus one 'OUTROS' row.

    Totals are grouped first; ranking then runs over one row per category,
    a set bounded by the category dimension.
    """
    return expense_shares_of(Migration.of(spark, root), period, n)


def expense_shares_of(m: Migration, period: Period = year(2025), n: int = 5) -> DataFrame:
    d = ledger_dashboard_of(m)
    inp = F.col("mes").isNotNull() & (F.col("mes") >= F.lit(period.start)) & (F.col("mes") < F.lit(period.end))
    per = d.where((F.col("direcao") == "Saída") & inp).groupBy("categoria_nome").agg(F.sum("valor").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col("categoria_nome").asc())
    ranked = per.withColumn("_r", F.row_number().over(w))
    ranked = ranked.withColumn("rank", F.when(F.col("_r") <= n, F.col("_r")).otherwise(n + 1).cast("int"))
    ranked = ranked.withColumn("categoria_nome", F.when(F.col("rank") <= n, F.col("categoria_nome")).otherwise("OUTROS"))
    g = ranked.groupBy("rank", "categoria_nome").agg(F.sum("total").cast(MONEY).alias("total"))
    g = with_totals(g, per.agg(F.sum("total").cast("double").alias("_all")))
    return g.select("rank", "categoria_nome", "total", (F.col("total").cast("double") / F.col("_all") * 100).alias("pct"))


def payroll_by_employee(spark: SparkSession, root: str, period: Period = year(2025)) -> DataFrame:
    """Paid expense total and count per employee and role in a period."""
    m = Migration.of(spark, root)
    p = paid_entries(m).where((F.col("tipo") == 2) & F.col("funcionario_id").isNotNull() & period.contains(F.col("paid_at")))
    g = p.groupBy("funcionario_id").agg(F.sum("valor").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("lancamentos"))
    emp = m.snap.lookup("funcionario").select(
        legacy_key("lookups", F.col("id")).alias("funcionario_id"), join_name("titulo", "sobrenome").alias("nome"), "cargo"
    )
    return g.join(emp, "funcionario_id", "left").select("funcionario_id", "nome", "cargo", "total", "lancamentos")


# Payment methods that are not money received.
REFUND_METHOD = "Estorno"
NON_CASH_METHODS = ("Desconto", "SaldoConta", "Retirada", "Distribuido")


def payments_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Count and total of confirmed, non-refund payments per method."""
    p = Migration.of(spark, root).payments.where((F.col("status") == 1) & (F.col("forma") != REFUND_METHOD))
    return p.groupBy("forma").agg(F.count(F.lit(1)).alias("pagamentos"), F.sum("valor").cast(MONEY).alias("total"))


def effective_payments(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed payments that are real receipts: no refunds, non-cash methods or child instalments."""
    return effective_payments_of(Migration.of(spark, root))


def effective_payments_of(m: Migration) -> DataFrame:
    p = m.payments
    keep = (F.col("status") == 1) & ~F.col("forma").isin(REFUND_METHOD, *NON_CASH_METHODS) & F.col("original_id").isNull()
    return p.where(keep).select("id", "cliente_id", "pedido_id", "forma", "valor", "created_at")


def order_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the money received for it and what is still owed.

    Receipts without an order, or for one that is no sale, are summed in one
    more row without order, so the receipts add up. They are grouped per order
    first, so the join sees one row per order on each side.
    """
    m = Migration.of(spark, root)
    out = RunFolder(spark, f"{work_dir(spark)}/reports/{snapshot_tag(root)}")
    sales = m.sales.select(F.col("id").alias("pedido_id"), "cliente_id", "total")
    received = out.stage("receipts_per_order", effective_payments_of(m).groupBy("pedido_id").agg(
        F.count(F.lit(1)).alias("recebimentos"), F.sum("valor").cast(MONEY).alias("recebido")
    ))
    paid = F.coalesce("recebido", F.lit(0)).cast(MONEY)
    per_sale = sales.join(received, "pedido_id", "left").select(
        "pedido_id", "cliente_id", "total", F.coalesce("recebimentos", F.lit(0)).cast("bigint").alias("recebimentos"),
        paid.alias("recebido"), (F.col("total") - paid).cast(MONEY).alias("saldo"),
    )
    rest = received.join(sales.select("pedido_id"), "pedido_id", "left_anti").agg(
        F.sum("recebimentos").alias("recebimentos"), F.sum("recebido").cast(MONEY).alias("recebido")
    ).where(F.col("recebimentos") > 0)
    return per_sale.unionByName(rest, allowMissingColumns=True)


# Uncategorised expenses of 2024 and 2025 that need a look: not late, mid-sized, without cost centre.
UNCATEGORISED_EXPENSES = (
    ("direcao", "eq", "Saída"), ("situacao", "neq", "ATRASADO"), ("valor", "gt", 100), ("valor", "lt", 5000),
    ("categoria_nome", "ilike", "sem cat"), ("centro_custo_nome", "is", None),
)


def ledger_search(
    spark: SparkSession, root: str, filters=UNCATEGORISED_EXPENSES,
    start: dt.date | None = dt.date(2024, 1, 1), end: dt.date | None = dt.date(2026, 1, 1),
) -> DataFrame:
    """All ledger view rows that meet every filter, with their due month in ``[start, end)``."""
    rows = filter_rows(ledger_dashboard(spark, root), list(filters), "mes", start, end)
    return rows.select("id", "direcao", "mes", "valor", "categoria_nome", "centro_custo_nome", "situacao")


def format_pnl_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly P&L with display text for the month and the amounts."""
    p = monthly_pnl(spark, root)
    return p.select(
        "mes", month_text(F.col("mes")).alias("mes_texto"),
        brl(F.col("receita")).alias("receita_texto"), brl(F.col("despesa")).alias("despesa_texto"),
        brl(F.col("resultado")).alias("resultado_texto"),
    )


def categorize_expenses(spark: SparkSession, root: str, rules: tuple[TextRule, ...] = EXPENSE_RULES) -> DataFrame:
    """Category for uncategorised expenses by the first matching description rule."""
    raw = Snapshot(spark, root).ledger_entries
    cat, num = first_matching_rule(F.col("descricao"), list(rules))
    expense = F.col("tipo").isin(0, 2)
    apply = F.col("categoria").isNull() & F.coalesce(expense, F.lit(False))
    return raw.select(
        "id",
        F.when(apply, cat).otherwise(F.col("categoria")).cast("bigint").alias("categoria"),
        F.when(apply, num).cast("int").alias("rule"),
    )


def _merge_map(merges: dict[str, tuple[str, ...]]) -> Column:
    pairs = [x for target, olds in merges.items() for old in olds for x in (F.lit(old), F.lit(target))]
    return F.create_map(*pairs)


def category_table(spark: SparkSession, root: str, merges=CATEGORY_MERGES) -> DataFrame:
    """The ledger category table after the merge step, written to a new load run.

    It holds every category of the snapshot as it is now, and each merge
    target title that no category has, created once under a key derived from
    its title: a rerun gives the same table.
    """
    current = Snapshot(spark, root).lookup("categoria_financeira").select(
        legacy_key("lookups", F.col("id")).alias("id"), F.col("id").alias("erp_id"), "titulo", F.lit(False).alias("created")
    )
    targets = spark.createDataFrame([(t,) for t in merges], "titulo string")
    missing = targets.join(current.select("titulo"), "titulo", "left_anti").select(
        legacy_key("lookups", F.concat(F.lit("categoria_financeira:"), F.col("titulo"))).alias("id"),
        F.lit(None).cast("bigint").alias("erp_id"), "titulo", F.lit(True).alias("created"),
    )
    folder = RunFolder(spark, f"{work_dir(spark)}/loads/{snapshot_tag(root)}")
    return folder.write("ledger_categories", current.unionByName(missing))


def consolidate_ledger_categories(spark: SparkSession, root: str, merges=CATEGORY_MERGES) -> DataFrame:
    """Each raw ledger entry's category title after merging old titles into targets.

    Missing targets are appended to the category table first; entries keep
    pointing at their old category, whose title maps to its target.
    """
    cats = category_table(spark, root, merges).where(F.col("erp_id").isNotNull())
    cats = cats.select(F.col("erp_id").alias("_cid"), F.col("titulo").alias("_t"))
    led = Snapshot(spark, root).ledger_entries.select("id", "categoria").join(cats, F.col("categoria") == F.col("_cid"), "left")
    title = F.coalesce(F.try_element_at(_merge_map(merges), F.col("_t")), F.col("_t"))
    return led.select("id", F.when(F.col("categoria").isNotNull(), title).alias("categoria_titulo"))


def consolidated_categories(spark: SparkSession, root: str, merges=CATEGORY_MERGES) -> DataFrame:
    """The ledger category table with missing merge targets appended once."""
    return category_table(spark, root, merges).select("id", "titulo", "created")


def repair_ledger_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with several counterparties repaired by widening column groups."""
    raw = Snapshot(spark, root).ledger_entries
    cols = ["funcionario", "vendedor", "fornecedor", "ponto_venda", "carteira", "caixa", "centro_custo", "categoria"]
    out = repair_exclusive(raw.select("id", *cols), [list(g) for g in REPAIR_GROUPS], at_most_one(list(REPAIR_CHECK_COLUMNS)))
    return out.select("id", *cols, F.col("variant").cast("int"))


def precheck_ledger(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Dry-run counts on raw ledger entries; fails on invalid types or low volume."""
    raw = Snapshot(spark, root).ledger_entries
    n_cp = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in ("funcionario", "vendedor", "fornecedor", "ponto_venda")), F.lit(0))
    k = raw.agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if(~F.coalesce(F.col("tipo").isin(0, 1, 2), F.lit(False))).alias("invalid_types"),
        F.count_if(n_cp == 0).alias("no_counterparty"),
        F.count_if(n_cp >= 2).alias("several_counterparties"),
    )
    return k.withColumn("passed", (F.col("invalid_types") == 0) & (F.col("source") >= min_rows))


def ledger_counts_by_type_status(spark: SparkSession, root: str) -> DataFrame:
    """Entry count, total and mean value per direction and stored status code."""
    led = Migration.of(spark, root).ledger
    g = count_by(led, ["tipo", "status"], {"total": F.sum("valor").cast(MONEY)})
    return g.select(
        "tipo", direction(F.col("tipo")).alias("direcao"), "status", F.col("count").alias("lancamentos"), "total",
        F.round(F.col("total") / F.col("count"), 2).cast(MONEY).alias("media"),
    )


def ledger_dashboard_v1(spark: SparkSession, root: str) -> DataFrame:
    """The first ledger view: an entry is realised once it has a payment date."""
    return ledger_dashboard_v2(spark, root, version=1)
