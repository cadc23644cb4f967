"""Plan checks: no row-at-a-time Python UDF, no cartesian product and no
nested-loop join in the plans of the jobs."""

import pytest

from presswork.plans import consistency, finance, orders, quality, sales
from presswork.plans.migrate import Migration

QUERIES = {
    "order_dashboard": orders.order_dashboard,
    "current_order_status": orders.current_order_status,
    "order_worklist": orders.order_worklist,
    "customer_names": orders.customer_names,
    "top_products": sales.top_products,
    "customer_comparison": sales.customer_comparison,
    "revenue_concentration": sales.revenue_concentration,
    "compare_periods": sales.compare_periods,
    "ledger_dashboard": finance.ledger_dashboard,
    "expense_shares": finance.expense_shares,
    "precheck_references": quality.precheck_references,
    "verify_load": quality.verify_load,
    "audit_orphans": quality.audit_orphans,
}

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_slow_operators(spark, small, name):
    plan = plan_text(QUERIES[name](spark, small))
    assert not [op for op in FORBIDDEN if op in plan], name


def test_migrated_tables_have_no_slow_operators(spark, small):
    m = Migration.of(spark, small)
    for df in (m.customers, m.subtypes, m.addresses, m.orders, m.lines, m.payments, m.ledger, m.shipments, m.history,
               m.categories, m.coupon_rows):
        plan = plan_text(df)
        assert not [op for op in FORBIDDEN if op in plan]


def test_consistency_gates_use_subqueries_not_joins(spark, small):
    plan = plan_text(consistency.report_consistency(spark, small))
    assert "Subquery" in plan and not [op for op in FORBIDDEN if op in plan]


def test_history_rows_are_checked_against_hashed_parents_without_a_sort(spark, small):
    assert plan_text(Migration.of(spark, small).history).count("ShuffledHashJoin") == 2


def test_latest_status_keeps_no_sorted_history(spark, small):
    assert "SortAggregate" not in plan_text(orders.current_order_status(spark, small))


def test_counts_by_current_status_keep_no_sorted_history(spark, small):
    assert "SortAggregate" not in plan_text(orders.orders_by_current_status(spark, small))


def test_latest_status_reads_the_history_without_removing_its_copies(spark, small):
    for query in (orders.current_order_status, orders.orders_by_current_status):
        assert "ShuffledHashJoin" not in plan_text(query(spark, small))
