"""Cross-report consistency gates: the sales and finance reports must agree.

Each gate is one observed number from one-row report aggregates, so the
whole check is a handful of tiny rows no matter how large the tables are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.periods import year
from presswork.operators.totals import side_by_side
from presswork.plans import finance, sales
from presswork.plans.migrate import Migration
from presswork.session import work_dir
from presswork.sources.sinks import RunFolder, snapshot_tag
from presswork.sources.snapshots import snapshot_scan

# Gate name -> (comparison, threshold): observed must be <= threshold ('le') or == it ('eq').
GATES = {
    "ticket_x_orders": ("le", 2.0),
    "product_below_total": ("le", 100.0),
    "top15_within": ("le", 120.0),
    "shares_within": ("le", 100.0 + 1e-6),
    "retention_adds": ("eq", 0.0),
    "decomposition_adds": ("le", 0.01),
}


def report_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Six gates that the sales and finance reports agree with each other.

    All reports share one migration whose order, line and ledger stages are
    written once to the snapshot's report folder, so the gates read each raw
    table once however many reports they compare.
    """
    m = Migration.of(spark, root)
    out = RunFolder(spark, f"{work_dir(spark)}/reports/{snapshot_tag(root)}")
    for attr in ("orders_staged", "lines_staged", "ledger_staged"):
        m.materialize(attr, out.stage)
    summ = sales.sales_summary_of(m).select(
        F.col("faturamento").cast("double").alias("rev"), F.col("pedidos").alias("n"), F.col("ticket_medio").cast("double").alias("t")
    )
    prods = sales.product_totals(m, sales.PERIOD_2025)
    best = prods.agg(F.max("faturamento").cast("double").alias("best"))
    top15 = sales.top_products_of(m).agg(F.sum("faturamento").cast("double").alias("top15"))
    shares = finance.expense_shares_of(m).agg(F.sum("pct").alias("shares"))
    ret = sales.retention_counts(sales.customer_flags(m, year(2024), year(2025)))
    dec = sales.revenue_decomposition_of(m)
    k = side_by_side(summ, best, top15, shares, ret, dec)

    def pct_of_rev(c):
        return F.when(F.col("rev") != 0, c / F.col("rev") * 100)

    observed = {
        "ticket_x_orders": pct_of_rev(F.abs(F.col("t") * F.col("n") - F.col("rev"))),
        "product_below_total": pct_of_rev(F.col("best")),
        "top15_within": pct_of_rev(F.col("top15")),
        "shares_within": F.col("shares"),
        "retention_adds": (F.abs(F.col("retornantes") + F.col("perdidos") - F.col("ativos_a"))
                           + F.abs(F.col("retornantes") + F.col("novos") - F.col("ativos_b"))).cast("double"),
        "decomposition_adds": F.abs(F.col("efeito_volume") + F.col("efeito_ticket") - F.col("delta")),
    }
    rows = []
    for gate, (op, thr) in GATES.items():
        obs = observed[gate].cast("double")
        ok = (obs <= thr) if op == "le" else (obs == thr)
        rows.append(F.struct(F.lit(gate).alias("gate"), obs.alias("observed"), F.coalesce(ok, F.lit(False)).alias("passed")))
    return k.select(F.explode(F.array(*rows)).alias("g")).select("g.*")


def history_snapshot(spark: SparkSession, root: str, target: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """Status-history rows of the target snapshot date, else of the newest date present."""
    h = Migration.of(spark, root).snap.order_history
    return snapshot_scan(h, "data", target).select("id", "pedido", "item", "status", "usuario", "data")


__all__ = ["report_consistency", "history_snapshot"]
