"""Rejections that carry over to everything that hangs on a rejected row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.keys import usable_id
from presswork.operators.relations import mark_existing
from presswork.plans.migrate import Migration
from presswork.plans.tables import load_folder

# Tables in loading order, each with the columns that name a row of an earlier table.
PARENTS = {
    "shop_customers": {},
    "customer_addresses": {"cliente": "shop_customers"},
    "shop_orders": {"cliente": "shop_customers"},
    "order_lines": {"pedido": "shop_orders"},
    "order_payments": {"cliente": "shop_customers", "pedido": "shop_orders"},
    "shipment_events": {"pedido": "shop_orders"},
    "order_history": {"pedido": "shop_orders", "item": "order_lines"},
}


def own_rejections(m: Migration) -> dict[str, tuple[DataFrame, Column]]:
    """Each raw table's rows, and whether its own rules leave a row out."""
    no_id = ~usable_id(F.col("id"))
    broken = ~F.col("accepted")
    return {
        "shop_customers": (m.customers_staged, broken),
        "customer_addresses": (m.snap.customer_addresses, no_id),
        "shop_orders": (m.orders_staged, broken),
        "order_lines": (m.lines_staged, broken),
        "order_payments": (m.payments_staged, broken),
        "shipment_events": (m.shipments_marked, no_id | ~F.col("_has_order")),
        "order_history": (m.snap.order_history, no_id),
    }


def with_reasons(rows: DataFrame, own: Column, rejected: dict[str, DataFrame]) -> DataFrame:
    """Add ``motivos``: 'own' and the columns that name a rejected parent, sorted; empty for accepted rows.

    ``rejected`` has the rejected ids for each parent column.
    """
    rows = rows.withColumn("_own", own)
    for column, ids in rejected.items():
        rows = mark_existing(rows, column, ids, f"_lost_{column}")
    flags = {"own": "_own"} | {c: f"_lost_{c}" for c in rejected}
    reasons = F.array_compact(F.array(*[F.when(F.col(flags[r]), F.lit(r)) for r in sorted(flags)]))
    return rows.withColumn("motivos", reasons).drop(*flags.values())


def cascade_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Load customers, orders and all that hangs on them; a rejected row rejects its dependants too.

    Every table is read and judged once: its accepted rows and its quarantine
    are written together, and the next tables are checked against the
    quarantined ids. Rows delivered twice are stored once. Returns the
    quarantine: table, raw id and the reasons of every rejected row.
    """
    m, out = Migration.of(spark, root), load_folder(spark, root)
    quarantine: dict[str, DataFrame] = {}
    for table, (rows, own) in own_rejections(m).items():
        raw = m.snap.table(table).columns
        judged = with_reasons(rows, own, {c: quarantine[p] for c, p in PARENTS[table].items()})
        judged = judged.select(*raw, "motivos", (F.size("motivos") == 0).alias("aceito")).dropDuplicates()
        stored = out.write(f"cascade/{table}", judged, partition_by=("aceito",))
        reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("motivos"))))
        rejected = stored.where(~F.col("aceito")).groupBy("id").agg(reasons.alias("motivos"))
        quarantine[table] = out.quarantine(f"cascade/{table}", rejected.select(F.lit(table).alias("tabela"), "id", "motivos"))
    whole = quarantine.pop("shop_customers")
    for more in quarantine.values():
        whole = whole.union(more)
    return whole
