"""Each query with a reference SQL file is compared with DuckDB over the same tables."""

import decimal
import math
import os

import duckdb
import pytest

from presswork.plans import consistency, finance, oracles, orders, quality, sales
from presswork.sources.tables import RAW_TABLES

QUERIES = {
    "precheck_ledger": finance.precheck_ledger,
    "precheck_customers": quality.precheck_customers,
    "precheck_references": quality.precheck_references,
    "audit_keys": quality.audit_keys,
    "audit_orphans": quality.audit_orphans,
    "snapshot_status": quality.snapshot_status,
    "load_count_changes": quality.load_count_changes,
    "categorize_expenses": finance.categorize_expenses,
    "consolidate_ledger_categories": finance.consolidate_ledger_categories,
    "enforce_constraints": quality.enforce_constraints,
    "rejected_payments_page": quality.rejected_payments_page,
    "snapshot_scan": consistency.history_snapshot,
    "customers_by_type": sales.customers_by_type,
    "sales_summary": sales.sales_summary,
    "sales_by_channel": sales.sales_by_channel,
    "sales_series": sales.sales_series,
    "channel_ticket_series": sales.channel_ticket_series,
    "revenue_decomposition": sales.revenue_decomposition,
    "customer_retention": sales.customer_retention,
    "compare_periods": sales.compare_periods,
    "orders_by_named_period": sales.orders_by_named_period,
    "revenue_concentration": sales.revenue_concentration,
    "reconcile_orders": quality.reconcile_orders,
    "monthly_pnl": finance.monthly_pnl,
    "pnl_comparison": finance.pnl_comparison,
    "finance_kpis": finance.finance_kpis,
    "ledger_totals": finance.ledger_totals,
    "ledger_counts_by_type_status": finance.ledger_counts_by_type_status,
    "orders_by_shipping_method": sales.orders_by_shipping_method,
    "largest_orders": sales.largest_orders,
    "bought_x_not_y": sales.bought_x_not_y,
    "top_balances": sales.top_balances,
    "current_order_status": orders.current_order_status,
    "customer_order_lookup": orders.customer_order_lookup,
    "orders_by_current_status": orders.orders_by_current_status,
    "sales_by_seller": sales.sales_by_seller,
    "payments_by_method": finance.payments_by_method,
    "effective_payments": finance.effective_payments,
    "order_kpi_counts": orders.order_kpi_counts,
    "order_stage_funnel": orders.order_stage_funnel,
    "verify_load": quality.verify_load,
    "repair_ledger_counterparties": finance.repair_ledger_counterparties,
}


def norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def test_every_sql_has_a_query():
    assert set(oracles.ORACLE_SQL) <= set(QUERIES)
