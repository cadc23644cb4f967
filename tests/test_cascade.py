"""Cascading rejections against a plain walk down the tables."""

from collections import defaultdict

import pytest

from presswork.plans.cascade import PARENTS, cascade_rejections
from presswork.plans.migrate import Migration


def plain_cascade(m):
    own = {
        "shop_customers": m.customer_rejects, "customer_addresses": m.address_rejects, "shop_orders": m.order_rejects,
        "order_lines": m.line_rejects, "order_payments": m.payment_rejects, "shipment_events": m.shipment_rejects,
        "order_history": m.history_rejects,
    }
    reasons = {}
    for table, parents in PARENTS.items():
        found = defaultdict(set)
        for r in own[table].select("legacy_id").collect():
            found[int(r.legacy_id)].add("own")
        for row in m.snap.table(table).select("id", *parents).collect():
            for column, parent in parents.items():
                if row[column] and row[column] in reasons[parent]:
                    found[row.id].add(column)
        reasons[table] = found
    return {(t, i): sorted(why) for t, found in reasons.items() for i, why in found.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_plain_cascade(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = cascade_rejections(spark, root).collect()
    want = plain_cascade(Migration.of(spark, root))
    assert len(got) == len(want) and {(r.tabela, r.id): r.motivos for r in got} == want
    assert any("own" not in why for why in want.values())
