"""Order views: the per-order dashboard and the lists and counts built on it.

The dashboard is a grouped roll-up of order lines joined to orders, the
grouped form of a correlated per-order subquery: lines are aggregated per
order first (partially, before the shuffle), so the join sees one row per
order on each side.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.convert import join_name
from presswork.functions.keys import legacy_key, usable_id
from presswork.operators.filters import labelled_counts, lookup_rows
from presswork.operators.ranking import top_k, with_position
from presswork.operators.relations import mark_existing
from presswork.plans.migrate import Migration

from presswork.operators.periods import moment
AS_OF = dt.datetime(2026, 4, 5, 12, 0, 0)
DATE_FLOOR = dt.datetime(2010, 1, 1)
OLD_DATE_FLOOR = dt.datetime(1900, 1, 1)

# Workflow stages and the keywords that select them, checked in this order;
# an order whose statuses match none is 'Em Análise'.
STAGE_KEYWORDS = (
    ("Finalizado", ("Entregue", "Retirado", "Finalizado", "Concluído", "Cancelado")),
    ("Enviado", ("Enviado", "Logística", "Serviço de Entrega")),
    ("Em Produção", ("Produção", "Impressão", "Acabamento", "Arquivo aprovado", "Cartão em Produção", "Pró-Solução")),
    ("Problema no Arquivo", ("Reenviar", "fora do Padrão", "Pendencia", "Erro")),
)
DEFAULT_STAGE = "Em Análise"

# Keywords that close an order for lateness in the current dashboard.
CLOSING_KEYWORDS = ("entregue", "retirado", "finalizado", "cancelado")

# Keywords that close an order for lateness in the earlier dashboard.
OLD_CLOSING_KEYWORDS = ("entregue", "finalizado", "concluid", "cancelad")

# Workflow order of the stages for the funnel; unknown stages sort last (99).
STAGE_ORDER = {"Problema no Arquivo": 1, "Em Análise": 2, "Em Produção": 3, "Enviado": 4, "Finalizado": 5}


def contains_any(text: Column, keywords) -> Column:
    """Case-insensitive, accent-sensitive substring match of any keyword."""
    low = F.lower(text)
    out = F.lit(False)
    for k in keywords:
        out = out | low.contains(k.lower())
    return F.coalesce(out, F.lit(False))


def stage_of(statuses: Column, stages=STAGE_KEYWORDS, default: str = DEFAULT_STAGE) -> Column:
    expr = F.lit(default)
    for name, words in reversed(stages):
        expr = F.when(contains_any(statuses, words), F.lit(name)).otherwise(expr)
    return expr


def labelled_lines(m: Migration) -> DataFrame:
    """Migrated lines with their status label: the lookup name when the status
    text is a status id, else the text itself."""
    st = m.snap.lookup("status").select(F.col("id").cast("string").alias("_sid"), F.col("titulo").alias("_label"))
    lines = m.lines.join(st, F.col("status") == F.col("_sid"), "left")
    return lines.withColumn("label", F.coalesce(F.col("_label"), F.col("status"))).drop("_sid", "_label")


def item_rollup_of(m: Migration, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    """Per order with lines: count, value, first production, last delivery, statuses."""
    lines = labelled_lines(m)
    fl = moment(floor)
    value = F.col("valor") * F.coalesce(F.col("qtde"), F.lit(1).cast("decimal(18,4)"))
    labels = F.array_sort(F.collect_set("label"))
    return lines.groupBy("pedido_id").agg(
        F.count(F.lit(1)).alias("qtde_itens"),
        F.sum(value).cast("decimal(38,6)").alias("valor_total"),
        F.min(F.when(F.col("previsao_producao") >= fl, F.col("previsao_producao"))).alias("primeira_producao"),
        F.max(F.when(F.col("previsao_entrega") >= fl, F.col("previsao_entrega"))).alias("ultima_entrega"),
        F.nullif(F.array_join(labels, ", "), F.lit("")).alias("statuses"),
    )


def item_rollup(spark: SparkSession, root: str, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    """Line roll-up per loaded order that has lines (lines of rejected orders are left out)."""
    m = Migration.of(spark, root)
    loaded = m.orders.select(F.col("id").alias("pedido_id"))
    return item_rollup_of(m, floor).join(loaded, "pedido_id", "left_semi")


def person_company_names(m: Migration) -> DataFrame:
    """Per customer key: the person's full name and the company name, if any."""
    s = m.subtypes_full
    return s.select(
        "cliente_id",
        F.when(s.kind == "person", join_name("name", "sobrenome")).alias("_person"),
        F.when(s.kind == "company", F.col("name")).alias("_company"),
        F.when(s.kind == "company", F.col("fantasia")).alias("_fantasia"),
    )


def fallback_name(key: Column) -> Column:
    return F.concat(F.lit("Cliente #"), F.substring(key, 1, 8))


def customer_names_of(m: Migration, wanted: DataFrame | None = None) -> DataFrame:
    """Names of all loaded customers, or only of those in ``wanted`` (column
    ``cliente_id``), whose names alone are then cleaned."""
    if wanted is not None:
        keys = wanted.select(F.col("cliente_id").alias("_key"))
        few = m.customers_split.accepted.withColumnRenamed("id", "_raw_id").join(keys, "_key", "left_semi")
        m = Migration(m.snap)
        m.materialize("customers_full", lambda name, df: few)
    c = m.customers.select(F.col("id").alias("cliente_id"), "tipo")
    j = c.join(person_company_names(m), "cliente_id", "left")
    view = F.coalesce(F.col("_person"), F.col("_company"), fallback_name(F.col("cliente_id")))
    report = F.when(F.col("tipo") == "PF", F.col("_person")).when(
        F.col("tipo") == "PJ", F.coalesce(F.col("_fantasia"), F.col("_company"))
    )
    return j.select("cliente_id", "tipo", view.alias("view_name"), F.coalesce(report, view).alias("report_name"))


def customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name per loaded customer, in dashboard style and report style."""
    return customer_names_of(Migration.of(spark, root))


def order_dashboard_of(m: Migration, as_of: dt.datetime = AS_OF, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    orders = m.orders.select(
        F.col("id").alias("pedido_id"), "cliente_id", F.col("created_at").alias("data_criacao"), "frete_valor"
    )
    roll = item_rollup_of(m, floor)
    names = person_company_names(m).select("cliente_id", "_person", "_company")
    j = orders.join(roll, "pedido_id", "left").join(names, "cliente_id", "left")
    due = F.coalesce(F.col("ultima_entrega"), F.col("primeira_producao"))
    ts = moment(as_of)
    late = (
        F.col("statuses").isNotNull()
        & due.isNotNull()
        & (due < ts)
        & ~contains_any(F.col("statuses"), CLOSING_KEYWORDS)
    )
    late = F.coalesce(late, F.lit(False))
    stage = stage_of(F.col("statuses"))
    return j.select(
        "pedido_id",
        "cliente_id",
        F.coalesce(F.col("_person"), F.col("_company"), fallback_name(F.col("cliente_id"))).alias("cliente_nome"),
        "data_criacao",
        due.alias("data_prazo_validada"),
        stage.alias("status_pedido"),
        F.coalesce(F.col("qtde_itens"), F.lit(0)).cast("bigint").alias("qtde_itens"),
        F.coalesce(F.col("valor_total"), F.lit(0).cast("decimal(38,6)")).alias("valor_total"),
        "frete_valor",
        (stage == "Finalizado").alias("is_finalizado"),
        late.alias("is_atrasado"),
        F.when(late, F.datediff(F.to_date(ts), F.to_date(due))).otherwise(0).cast("int").alias("dias_em_atraso"),
    )


def order_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: customer, due date, stage, finished and late flags, days late."""
    return order_dashboard_of(Migration.of(spark, root))


# Keywords that close an order for lateness in the first dashboard.
FIRST_CLOSING_KEYWORDS = ("entregue", "finalizado")


def order_dashboard_v2(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, version: int = 2) -> DataFrame:
    """An earlier order view with the concatenated statuses exposed.

    Version 2: statuses are line labels, the due date is the latest delivery
    date, else the earliest production date (dates before 1900 ignored);
    'entregue', 'finalizado', 'concluid' or 'cancelad' close an order; a
    closed order has 0 days late. Version 1: statuses are the raw line status
    texts, the due date is the earliest production date, only 'entregue' and
    'finalizado' close an order, and days late are counted for every order
    past its due date, closed or not. In both, NULL statuses can be late.
    """
    if version not in (1, 2):
        raise ValueError(f"unknown dashboard version {version}")
    m = Migration.of(spark, root)
    orders = m.orders.select(F.col("id").alias("pedido_id"))
    ts = moment(as_of)
    if version == 2:
        roll = item_rollup_of(m, OLD_DATE_FLOOR)
        due = F.coalesce(F.col("ultima_entrega"), F.col("primeira_producao"))
        closing = OLD_CLOSING_KEYWORDS
    else:
        roll = m.lines.groupBy("pedido_id").agg(
            F.min("previsao_producao").alias("_due"),
            F.nullif(F.array_join(F.array_sort(F.collect_set("status")), ", "), F.lit("")).alias("statuses"),
        )
        due = F.col("_due")
        closing = FIRST_CLOSING_KEYWORDS
    j = orders.join(roll, "pedido_id", "left")
    past = F.coalesce(due.isNotNull() & (due < ts), F.lit(False))
    late = past & ~contains_any(F.col("statuses"), closing)
    counted = late if version == 2 else past
    days = F.when(counted, F.greatest(F.datediff(F.to_date(ts), F.to_date(due)), F.lit(0))).otherwise(0)
    return j.select("pedido_id", "statuses", due.alias("data_prazo"), late.alias("is_atrasado"), days.cast("int").alias("dias_em_atraso"))


def latest_status(history: DataFrame, order: str) -> DataFrame:
    """Status and time of the latest row (greatest time, then greatest raw id) per value of ``order``.

    Time and id are one number, so Spark keeps the latest row of each order in
    a hash table before the shuffle and never sorts the history: an order with
    millions of rows costs one small row per task.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("created_at"))
    place = micros.cast("decimal(19,0)") * F.lit(Decimal(10) ** 19) + F.col("_raw_id").cast("decimal(19,0)")
    return history.where(F.col(order).isNotNull()).groupBy(order).agg(
        F.max_by("status_id", place).alias("status_id"), F.max("created_at").alias("changed_at")
    )


def _labelled_status(m: Migration, status: DataFrame) -> DataFrame:
    st = m.snap.lookup("status").select(F.col("id").cast("int").alias("_sid"), F.col("titulo").alias("status_nome"))
    j = status.join(st, F.col("status_id") == F.col("_sid"), "left")
    return j.select("pedido_id", "status_id", "status_nome", "changed_at")


def current_status_of(m: Migration) -> DataFrame:
    """Latest status per order, from the loaded history."""
    orders = m.orders.select(F.col("id").alias("pedido_id"))
    return _labelled_status(m, orders.join(latest_status(m.history, "pedido_id"), "pedido_id", "left"))


def current_status_of_raw(m: Migration) -> DataFrame:
    """The rows of :func:`current_status_of`, without loading the history first.

    Copies of a history row do not change which row is the latest, so they need
    no removal, which would hold every history id in memory. References are
    checked on the one row that is left of each order.
    """
    history = m.snap.order_history.where(usable_id(F.col("id"))).select(
        F.col("pedido").alias("erp_id"), F.col("status").alias("status_id"),
        F.col("data").cast("timestamp_ntz").alias("created_at"), F.col("id").alias("_raw_id"),
    )
    found = m.orders.select("erp_id").join(latest_status(history, "erp_id"), "erp_id", "left")
    found = mark_existing(found, "status_id", m.known_statuses, "_known_status")
    return _labelled_status(m, found.select(
        legacy_key("shop_orders", F.col("erp_id")).alias("pedido_id"),
        F.when(F.col("_known_status"), F.col("status_id")).cast("int").alias("status_id"), "changed_at",
    ))


def current_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest status of every order with its label; orders without history keep NULLs."""
    return current_status_of_raw(Migration.of(spark, root))


def orders_by_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Order counts by current status label (NULL is its own group)."""
    cur = current_status_of_raw(Migration.of(spark, root))
    return cur.groupBy("status_nome").agg(F.count(F.lit(1)).alias("pedidos"))


def overdue_orders(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The n late orders with the most days late."""
    d = order_dashboard(spark, root).where(F.col("is_atrasado"))
    top = top_k(d, [F.col("dias_em_atraso").desc(), F.col("pedido_id").asc()], n)
    return top.select(
        F.col("rank").cast("int"), "pedido_id", "cliente_nome", "data_prazo_validada", "status_pedido", "dias_em_atraso"
    )


def order_stage_funnel(spark: SparkSession, root: str, stage_order: dict[str, int] = STAGE_ORDER) -> DataFrame:
    """Order counts per workflow stage present, in workflow order."""
    d = order_dashboard(spark, root)
    counts = d.groupBy("status_pedido").agg(F.count(F.lit(1)).alias("orders"))
    rank_map = F.create_map(*[x for k, v in stage_order.items() for x in (F.lit(k), F.lit(v))])
    pos = F.coalesce(F.try_element_at(rank_map, F.col("status_pedido")), F.lit(99)).cast("int")
    return counts.select(pos.alias("position"), "status_pedido", "orders").orderBy("position", "status_pedido")


@dataclass(frozen=True)
class WorklistFilter:
    """Worklist parameters: stages, a name regex, a value range and a situation."""

    stages: tuple[str, ...] = ("Em Produção", "Enviado", "Em Análise")
    search: str | None = "an"
    min_value: float | None = 50
    max_value: float | None = 2000
    situation: str | None = "open"


def situation_filter(situation: str | None) -> Column:
    if situation is None:
        return F.lit(True)
    if situation == "open":
        return ~F.col("is_finalizado")
    if situation == "finished":
        return F.col("is_finalizado")
    if situation == "late":
        return F.col("is_atrasado")
    if situation == "on_time":
        return ~F.col("is_atrasado")
    raise ValueError(f"unknown situation {situation!r}")


def order_worklist(spark: SparkSession, root: str, flt: WorklistFilter = WorklistFilter()) -> DataFrame:
    """Filtered worklist sorted by value (NULLs last), with each row's position."""
    d = order_dashboard(spark, root)
    cond = F.lit(True)
    if flt.stages:
        cond = cond & F.col("status_pedido").isin(*flt.stages)
    if flt.search:
        cond = cond & F.coalesce(F.col("cliente_nome").rlike("(?iu)" + flt.search), F.lit(False))
    if flt.min_value is not None:
        cond = cond & F.coalesce(F.col("valor_total") >= F.lit(flt.min_value), F.lit(False))
    if flt.max_value is not None:
        cond = cond & F.coalesce(F.col("valor_total") <= F.lit(flt.max_value), F.lit(False))
    cond = cond & situation_filter(flt.situation)
    rows = d.where(cond).select("pedido_id", "cliente_nome", "status_pedido", "valor_total", "is_atrasado")
    out = with_position(rows, [F.col("valor_total").desc_nulls_last(), F.col("pedido_id").asc()])
    return out.select("position", "pedido_id", "cliente_nome", "status_pedido", "valor_total", "is_atrasado")


def orders_due_soon(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unfinished orders due tomorrow ('tomorrow') or within seven days ('week')."""
    d = order_dashboard(spark, root).where(~F.col("is_finalizado") & F.col("data_prazo_validada").isNotNull())
    days = F.datediff(F.to_date("data_prazo_validada"), F.lit(as_of.date()))
    d = d.withColumn("days", days.cast("int"))
    bucket = F.when(F.col("days") == 1, "tomorrow").when((F.col("days") == 0) | F.col("days").between(2, 7), "week")
    return d.select("pedido_id", bucket.alias("bucket"), "days", "data_prazo_validada").where(
        F.col("bucket").isNotNull()
    )


def order_kpi_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: total, late, finished and open orders."""
    d = order_dashboard(spark, root)
    k = labelled_counts(d, {"total": F.lit(True), "late": F.col("is_atrasado"), "finished": F.col("is_finalizado")})
    return k.select("total", "late", "finished", F.greatest(F.col("total") - F.col("finished"), F.lit(0)).alias("open"))


def order_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their shipping details; orders without shipments keep NULLs."""
    m = Migration.of(spark, root)
    o = m.orders.select(F.col("id").alias("pedido_id"), "created_at")
    s = m.shipments.select(
        "pedido_id", F.col("id").alias("shipment_id"), "metodo_titulo", "prazo_dias", "valor", "sucesso"
    )
    return o.join(s, "pedido_id", "left")


def customer_order_lookup(spark: SparkSession, root: str, erp_id: int = 1) -> DataFrame:
    """One customer's orders, newest first, found by the customer's legacy id."""
    m = Migration.of(spark, root)
    key = lookup_rows(m.customers, "erp_id", erp_id).select(F.col("id").alias("_cid"))
    o = m.orders.join(key, F.col("cliente_id") == F.col("_cid"), "left_semi")
    o = o.select("id", "total", "created_at", "devolucao_completa")
    out = with_position(o, [F.col("created_at").desc_nulls_last(), F.col("id").asc()])
    return out.select("position", "id", "total", "created_at", "devolucao_completa")


def order_dashboard_v1(spark: SparkSession, root: str) -> DataFrame:
    """The first order view: raw line statuses, earliest production date as the
    due date, only delivered or finished orders closed, days late counted for
    every order past its due date."""
    return order_dashboard_v2(spark, root, version=1)


__all__ = [
    "item_rollup", "order_dashboard", "order_dashboard_v1", "order_dashboard_v2", "customer_names", "current_order_status",
    "orders_by_current_status", "overdue_orders", "order_stage_funnel", "order_worklist", "orders_due_soon",
    "order_kpi_counts", "order_deliveries", "customer_order_lookup",
]
