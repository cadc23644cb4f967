"""Sales reports over migrated orders.

Sales are orders that were not fully returned; revenue is the sum of order
totals. Every report is a grouped aggregate (partial aggregation before the
shuffle); rankings use top-k, never a global sort of all rows, and a total
that a share divides by is a one-row aggregate joined to the grouped rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.convert import join_name
from presswork.functions.keys import legacy_key
from presswork.operators.filters import count_by
from presswork.operators.periods import Period, named_period, year
from presswork.operators.ranking import top_k
from presswork.operators.totals import side_by_side, with_totals
from presswork.plans.migrate import Migration
from presswork.plans.orders import customer_names_of
from presswork.session import work_dir
from presswork.sources.sinks import RunFolder, snapshot_tag

PERIOD_2025 = year(2025)
AS_OF_DATE = dt.date(2026, 4, 5)

# Channel names by order origin code.
CHANNELS = {0: "balcao", 1: "site"}

# Relative periods reported by orders_by_named_period, in order.
NAMED_PERIODS = (
    "today", "yesterday", "this_week", "last_week", "this_month", "last_month", "this_year", "last_year",
    "last_30_days", "last_3_months", "month_2025_12",
)

MONEY = "decimal(38,2)"


def revenue(c: str = "total") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def ticket(rev: Column, n: Column) -> Column:
    """Average ticket rounded half up to 2 places; NULL with no orders."""
    return F.when(n > 0, F.round(rev / n, 2)).cast(MONEY)


def channel(c: Column) -> Column:
    expr = F.lit(None).cast("string")
    for code, name in reversed(list(CHANNELS.items())):
        expr = F.when(c == code, F.lit(name)).otherwise(expr)
    return expr


def sales_in(m: Migration, period: Period | None) -> DataFrame:
    s = m.sales
    return s if period is None else s.where(period.contains(F.col("created_at")))


def sales_summary(spark: SparkSession, root: str, period: Period = PERIOD_2025) -> DataFrame:
    """Revenue, orders, average ticket and distinct customers of a period's sales."""
    return sales_summary_of(Migration.of(spark, root), period)


def sales_summary_of(m: Migration, period: Period = PERIOD_2025) -> DataFrame:
    s = sales_in(m, period)
    k = s.agg(revenue().alias("faturamento"), F.count(F.lit(1)).alias("pedidos"), F.count_distinct("cliente_id").alias("clientes"))
    return k.select("faturamento", "pedidos", ticket(F.col("faturamento"), F.col("pedidos")).alias("ticket_medio"), "clientes")


def sales_by_channel(spark: SparkSession, root: str, period: Period = PERIOD_2025) -> DataFrame:
    """Orders, revenue and ticket for the counter and web channels."""
    s = sales_in(Migration.of(spark, root), period).withColumn("canal", channel(F.col("origem")))
    g = s.where(F.col("canal").isNotNull()).groupBy("canal").agg(
        F.count(F.lit(1)).alias("pedidos"), revenue().alias("faturamento")
    )
    return g.select("canal", "pedidos", "faturamento", ticket(F.col("faturamento"), F.col("pedidos")).alias("ticket_medio"))


def sales_by_seller(spark: SparkSession, root: str, period: Period = PERIOD_2025) -> DataFrame:
    """Orders, revenue and ticket per seller; orders without a seller drop out."""
    m = Migration.of(spark, root)
    s = sales_in(m, period).where(F.col("usuario_id").isNotNull())
    g = s.groupBy("usuario_id").agg(F.count(F.lit(1)).alias("pedidos"), revenue().alias("faturamento"))
    sellers = m.snap.lookup("vendedor").select(
        legacy_key("lookups", F.col("id")).alias("usuario_id"), join_name("titulo", "sobrenome").alias("nome")
    )
    j = g.join(sellers, "usuario_id", "left")
    return j.select("usuario_id", "nome", "pedidos", "faturamento", ticket(F.col("faturamento"), F.col("pedidos")).alias("ticket_medio"))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue of every day with orders, returned orders included."""
    days = Migration.of(spark, root).orders.groupBy(F.to_date("created_at").alias("dia"))
    return days.agg(F.count(F.lit(1)).alias("pedidos"), revenue().alias("faturamento"))


def sales_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, revenue and ticket for every month with sales."""
    return sales_series_of(Migration.of(spark, root))


def sales_series_of(m: Migration) -> DataFrame:
    s = m.sales.withColumn("mes", F.trunc(F.col("created_at"), "month"))
    g = s.groupBy("mes").agg(F.count(F.lit(1)).alias("pedidos"), revenue().alias("faturamento"))
    return g.select("mes", "pedidos", "faturamento", ticket(F.col("faturamento"), F.col("pedidos")).alias("ticket_medio"))


def channel_ticket_series(spark: SparkSession, root: str, months: int = 12, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Average ticket per channel per month over the last ``months`` months."""
    from presswork.operators.periods import add_months

    start = add_months(as_of.replace(day=1), -months)
    s = sales_in(Migration.of(spark, root), Period("window", start, None))
    s = s.withColumn("mes", F.trunc(F.col("created_at"), "month")).withColumn("canal", channel(F.col("origem")))
    g = s.where(F.col("canal").isNotNull()).groupBy("mes", "canal").agg(
        F.count(F.lit(1)).alias("pedidos"), F.avg("total").alias("_avg")
    )
    return g.select("mes", "canal", "pedidos", F.round(F.col("_avg"), 2).cast(MONEY).alias("ticket_medio"))


def _two_period_totals(m: Migration, a: Period, b: Period) -> DataFrame:
    s = m.sales
    in_a, in_b = a.contains(F.col("created_at")), b.contains(F.col("created_at"))
    return s.agg(
        F.coalesce(F.sum(F.when(in_a, F.col("total"))), F.lit(0)).cast("double").alias("receita_a"),
        F.coalesce(F.sum(F.when(in_b, F.col("total"))), F.lit(0)).cast("double").alias("receita_b"),
        F.count_if(in_a).alias("pedidos_a"),
        F.count_if(in_b).alias("pedidos_b"),
    )


def revenue_decomposition(spark: SparkSession, root: str, a: Period = year(2024), b: Period = year(2025)) -> DataFrame:
    """Revenue change from A to B split into a volume and a ticket effect."""
    return revenue_decomposition_of(Migration.of(spark, root), a, b)


def revenue_decomposition_of(m: Migration, a: Period = year(2024), b: Period = year(2025)) -> DataFrame:
    t = _two_period_totals(m, a, b)
    ta = F.when(F.col("pedidos_a") > 0, F.col("receita_a") / F.col("pedidos_a"))
    tb = F.when(F.col("pedidos_b") > 0, F.col("receita_b") / F.col("pedidos_b"))
    t = t.withColumn("ticket_a", ta).withColumn("ticket_b", tb)
    return t.select(
        "receita_a", "receita_b", "pedidos_a", "pedidos_b", "ticket_a", "ticket_b",
        ((F.col("pedidos_b") - F.col("pedidos_a")) * F.col("ticket_a")).alias("efeito_volume"),
        (F.col("pedidos_b") * (F.col("ticket_b") - F.col("ticket_a"))).alias("efeito_ticket"),
        (F.col("receita_b") - F.col("receita_a")).alias("delta"),
    )


def period_totals(sales: DataFrame, periods: tuple[Period, ...]) -> DataFrame:
    """One row with revenue ``f<i>``, orders ``n<i>`` and distinct customers ``c<i>`` of each period.

    Each sale is labelled with the periods it falls in (usually one) and
    grouped by them, so distinct customers cost no copy per period.
    """
    hits = F.array_compact(F.array(*[F.when(p.contains(F.col("created_at")), F.lit(i)) for i, p in enumerate(periods)]))
    per = sales.select("total", "cliente_id", F.explode(hits).alias("i")).groupBy("i").agg(
        revenue().alias("f"), F.count(F.lit(1)).alias("n"), F.count_distinct("cliente_id").alias("c")
    )
    return per.agg(*[
        F.coalesce(F.max(F.when(F.col("i") == i, F.col(k))), F.lit(0)).cast(dtype).alias(f"{k}{i}")
        for i in range(len(periods)) for k, dtype in (("f", MONEY), ("n", "bigint"), ("c", "bigint"))
    ])


def compare_periods(spark: SparkSession, root: str, periods: tuple[Period, ...] = tuple(year(y) for y in (2022, 2023, 2024, 2025))) -> DataFrame:
    """One KPI row per period; the second of each pair carries the change."""
    k = period_totals(Migration.of(spark, root).sales, periods)
    rows = []
    for i, p in enumerate(periods):
        fi, ni = F.col(f"f{i}"), F.col(f"n{i}")
        if i % 2 == 1:
            prev = F.col(f"f{i - 1}")
            delta = (fi - prev).cast(MONEY)
            pct = F.when(prev != 0, (fi - prev).cast("double") / prev.cast("double") * 100)
        else:
            delta = F.lit(None).cast(MONEY)
            pct = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(p.name).alias("periodo"), fi.alias("faturamento"), ni.alias("pedidos"),
            ticket(fi, ni).alias("ticket_medio"), F.col(f"c{i}").alias("clientes"),
            delta.alias("delta"), pct.alias("delta_pct"),
        ))
    return k.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def customer_flags(m: Migration, a: Period, b: Period) -> DataFrame:
    """Per customer: active in A, active in B, and revenue in each."""
    s = m.sales.where(F.col("cliente_id").isNotNull())
    in_a, in_b = a.contains(F.col("created_at")), b.contains(F.col("created_at"))
    return s.where(in_a | in_b).groupBy("cliente_id").agg(
        F.bool_or(in_a).alias("in_a"),
        F.bool_or(in_b).alias("in_b"),
        F.coalesce(F.sum(F.when(in_a, F.col("total"))), F.lit(0)).cast(MONEY).alias("rev_a"),
        F.coalesce(F.sum(F.when(in_b, F.col("total"))), F.lit(0)).cast(MONEY).alias("rev_b"),
        F.count_if(in_b).alias("orders_b"),
    )


def customer_retention(spark: SparkSession, root: str, a: Period = year(2024), b: Period = year(2025), n: int = 20) -> DataFrame:
    """Returning, new and lost customers between A and B, with both rates.

    The per-customer flags are written once to the snapshot's report folder;
    the counts and the list of the ``n`` returning customers with the highest
    B revenue (written beside them) both read that table.
    """
    m = Migration.of(spark, root)
    out = RunFolder(spark, f"{work_dir(spark)}/reports/{snapshot_tag(root)}")
    f = out.stage("customer_flags", customer_flags(m, a, b))
    out.write("returning_customers", _returning(m, f, n))
    return retention_counts(f)


def retention_counts(flags: DataFrame) -> DataFrame:
    """One row of retention counts and rates from per-customer activity flags."""
    k = flags.agg(
        F.count_if(F.col("in_a")).alias("ativos_a"),
        F.count_if(F.col("in_b")).alias("ativos_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("retornantes"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias("novos"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("perdidos"),
    )
    return k.select(
        "ativos_a", "ativos_b", "retornantes", "novos", "perdidos",
        F.when(F.col("ativos_a") > 0, F.col("retornantes") / F.col("ativos_a") * 100).alias("taxa_retencao"),
        F.when(F.col("ativos_b") > 0, F.col("retornantes") / F.col("ativos_b") * 100).alias("taxa_retorno"),
    )


def _returning(m: Migration, flags: DataFrame, n: int) -> DataFrame:
    top = top_k(flags.where(F.col("in_a") & F.col("in_b")), [F.col("rev_b").desc(), F.col("cliente_id").asc()], n)
    names = customer_names_of(m, top).select("cliente_id", F.col("report_name").alias("nome"))
    return top.join(names, "cliente_id", "left").select(
        F.col("rank").cast("int"), "cliente_id", "nome", "rev_a", "rev_b"
    )


def returning_customers(spark: SparkSession, root: str, a: Period = year(2024), b: Period = year(2025), n: int = 20) -> DataFrame:
    """The n returning customers (active in A and B) with the highest B revenue."""
    m = Migration.of(spark, root)
    return _returning(m, customer_flags(m, a, b), n)


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n customers with the highest sales revenue, all time."""
    m = Migration.of(spark, root)
    g = m.sales.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        revenue().alias("faturamento"), F.count(F.lit(1)).alias("pedidos")
    )
    top = top_k(g, [F.col("faturamento").desc(), F.col("cliente_id").asc()], n)
    names = customer_names_of(m, top).select("cliente_id", F.col("report_name").alias("nome"))
    return top.join(names, "cliente_id", "left").select(
        F.col("rank").cast("int"), "cliente_id", "nome", "faturamento", "pedidos"
    )


def product_sales(m: Migration, period: Period | None) -> DataFrame:
    """Priced product lines of sales: not archived, with a resolved product."""
    orders = sales_in(m, period).select(F.col("id").alias("pedido_id"), "cliente_id", "created_at")
    lines = m.lines.where(~F.col("arquivado") & F.col("produto_id").isNotNull())
    return lines.join(orders, "pedido_id")


def product_totals(m: Migration, period: Period | None) -> DataFrame:
    ls = product_sales(m, period)
    return ls.groupBy("produto_id").agg(
        F.sum("qtde").cast("decimal(38,4)").alias("quantidade"),
        F.sum(F.col("valor") * F.col("qtde")).cast("decimal(38,6)").alias("faturamento"),
        F.count_distinct("pedido_id").alias("pedidos"),
    )


def top_products(spark: SparkSession, root: str, period: Period = PERIOD_2025, n: int = 15) -> DataFrame:
    """The n products with the highest revenue in a period."""
    return top_products_of(Migration.of(spark, root), period, n)


def top_products_of(m: Migration, period: Period = PERIOD_2025, n: int = 15) -> DataFrame:
    g = product_totals(m, period)
    top = top_k(g, [F.col("faturamento").desc_nulls_last(), F.col("produto_id").asc()], n)
    titles = m.snap.lookup("produto").select(legacy_key("lookups", F.col("id")).alias("produto_id"), "titulo")
    return top.join(titles, "produto_id", "left").select(
        F.col("rank").cast("int"), "produto_id", "titulo", "quantidade", "faturamento", "pedidos"
    )


def customer_comparison(spark: SparkSession, root: str, a: Period = year(2024), b: Period = year(2025), n: int = 20) -> DataFrame:
    """Top n customers of period B with their A values, change, ticket and share."""
    m = Migration.of(spark, root)
    f = customer_flags(m, a, b)
    total_b = f.agg(F.sum("rev_b").cast("double").alias("_total_b"))
    top = top_k(f.where(F.col("rev_b") > 0), [F.col("rev_b").desc(), F.col("cliente_id").asc()], n)
    names = customer_names_of(m, top).select("cliente_id", F.col("report_name").alias("nome"))
    j = with_totals(top.join(names, "cliente_id", "left"), total_b)
    delta = (F.col("rev_b") - F.col("rev_a")).cast(MONEY)
    return j.select(
        F.col("rank").cast("int"), "cliente_id", "nome", "rev_a", "rev_b", delta.alias("delta"),
        F.when(F.col("rev_a") != 0, delta.cast("double") / F.col("rev_a").cast("double") * 100).alias("delta_pct"),
        (F.col("rev_b").cast("double") / F.col("orders_b")).alias("ticket_b"),
        (F.col("rev_b").cast("double") / F.col("_total_b") * 100).alias("share_b"),
    )


def revenue_concentration(spark: SparkSession, root: str, period: Period = PERIOD_2025, n: int = 10) -> DataFrame:
    """Share of the period's sales revenue held by the n largest customers (by id)."""
    s = sales_in(Migration.of(spark, root), period)
    per = s.groupBy("cliente_id").agg(F.sum("total").alias("rev"))
    top = top_k(per, [F.col("rev").desc(), F.col("cliente_id").asc_nulls_last()], n).agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY).alias("top10")
    )
    total = s.agg(revenue().alias("total"))
    j = side_by_side(top, total)
    return j.select(
        "top10", "total",
        F.when(F.col("total") != 0, F.col("top10").cast("double") / F.col("total").cast("double") * 100).alias("share"),
    )


def bought_x_not_y(spark: SparkSession, root: str, x: str = "Cartão de Visita", y: str = "Banner") -> DataFrame:
    """Customers who bought a product whose title contains ``x`` and never one containing ``y``."""
    m = Migration.of(spark, root)
    ls = product_sales(m, None).where(F.col("cliente_id").isNotNull())
    prods = m.snap.lookup("produto").select(
        legacy_key("lookups", F.col("id")).alias("produto_id"),
        F.coalesce(F.col("titulo").contains(x), F.lit(False)).alias("_is_x"),
        F.coalesce(F.col("titulo").contains(y), F.lit(False)).alias("_is_y"),
    )
    f = ls.join(prods, "produto_id").groupBy("cliente_id").agg(
        F.bool_or("_is_x").alias("x"), F.bool_or("_is_y").alias("y")
    )
    return f.where(F.col("x") & ~F.col("y")).select("cliente_id")


def largest_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n largest sales by total, all time."""
    s = Migration.of(spark, root).sales
    top = top_k(s, [F.col("total").desc(), F.col("id").asc()], n)
    return top.select(F.col("rank").cast("int"), "id", "cliente_id", "total", "created_at")


def top_balances(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Active customers with the largest account balance."""
    c = Migration.of(spark, root).customers.where(F.col("status") == 1)
    top = top_k(c, [F.col("saldo").desc(), F.col("id").asc()], n)
    return top.select(F.col("rank").cast("int"), "id", "email_log", "saldo")


def customers_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per type."""
    c = Migration.of(spark, root).customers.where(F.col("status") == 1)
    return c.groupBy("tipo").agg(F.count(F.lit(1)).alias("clientes"))


def orders_by_named_period(spark: SparkSession, root: str, names=NAMED_PERIODS, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Sales counts and revenue for named relative periods, in one pass."""
    periods = [named_period(n, as_of) for n in names]
    s = Migration.of(spark, root).sales
    aggs = []
    for i, p in enumerate(periods):
        inp = p.contains(F.col("created_at"))
        aggs += [F.count_if(inp).alias(f"n{i}"), F.coalesce(F.sum(F.when(inp, F.col("total"))), F.lit(0)).cast(MONEY).alias(f"f{i}")]
    k = s.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p.name).alias("periodo"),
            F.lit(p.start).cast("date").alias("start"),
            F.lit(p.end).cast("date").alias("end"),
            F.col(f"n{i}").alias("pedidos"),
            F.col(f"f{i}").alias("faturamento"),
        )
        for i, p in enumerate(periods)
    ]
    return k.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def orders_by_shipping_method(spark: SparkSession, root: str, period: Period = PERIOD_2025) -> DataFrame:
    """Sales per shipping method in a period: orders, revenue and average ticket;
    orders without a method form their own group."""
    s = sales_in(Migration.of(spark, root), period)
    g = count_by(s, ["frete_tipo"], {"faturamento": revenue(), "frete": F.coalesce(F.sum("frete_valor"), F.lit(0)).cast(MONEY)})
    return g.select(
        "frete_tipo", F.col("count").alias("pedidos"), "faturamento", "frete",
        ticket(F.col("faturamento"), F.col("count")).alias("ticket_medio"),
    )


def product_comparison(spark: SparkSession, root: str, a: Period = year(2024), b: Period = year(2025), n: int = 15) -> DataFrame:
    """Top n products of period B by revenue with their period A revenue, the
    change, the change in percent and their share of all B product revenue.

    Revenue counts priced lines of sales (as in top_products); a product
    absent in A has 0 there and a NULL change in percent.
    """
    m = Migration.of(spark, root)
    ls = product_sales(m, None)
    in_a, in_b = a.contains(F.col("created_at")), b.contains(F.col("created_at"))
    value = F.col("valor") * F.col("qtde")
    per = ls.where(in_a | in_b).groupBy("produto_id").agg(
        F.coalesce(F.sum(F.when(in_a, value)), F.lit(0)).cast("decimal(38,6)").alias("rev_a"),
        F.coalesce(F.sum(F.when(in_b, value)), F.lit(0)).cast("decimal(38,6)").alias("rev_b"),
        F.count_distinct(F.when(in_b, F.col("pedido_id"))).alias("orders_b"),
    )
    total_b = per.agg(F.sum("rev_b").cast("double").alias("_total_b"))
    top = top_k(per.where(F.col("rev_b") > 0), [F.col("rev_b").desc(), F.col("produto_id").asc()], n)
    titles = m.snap.lookup("produto").select(legacy_key("lookups", F.col("id")).alias("produto_id"), "titulo")
    j = with_totals(top.join(titles, "produto_id", "left"), total_b)
    delta = (F.col("rev_b") - F.col("rev_a")).cast("decimal(38,6)")
    return j.select(
        F.col("rank").cast("int"), "produto_id", "titulo", "rev_a", "rev_b", delta.alias("delta"),
        F.when(F.col("rev_a") != 0, delta.cast("double") / F.col("rev_a").cast("double") * 100).alias("delta_pct"),
        "orders_b", (F.col("rev_b").cast("double") / F.col("_total_b") * 100).alias("share_b"),
    )
