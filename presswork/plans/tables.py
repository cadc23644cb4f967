"""Migration jobs for one target table each.

Each job migrates its raw table of a snapshot folder and loads the result: it
writes the target table (and, where the table has them, its quarantined rows,
its subtype or bridge tables and its load counts) to a new run folder under
the session's shared work folder, and returns the target table as written.

The staged frame of a table (every raw row with its typed columns and broken
rules) is written once, so the accepted table and the quarantine both read
that copy instead of recomputing the raw joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.constraints import quarantine, split
from presswork.operators.mapping import TableSpec, load_generic
from presswork.plans.migrate import Migration
from presswork.session import work_dir
from presswork.sources.sinks import RunFolder, snapshot_tag
from presswork.sources.tables import Snapshot


def load_folder(spark: SparkSession, root: str) -> RunFolder:
    """A new run folder for the loads of the snapshot ``root``."""
    return RunFolder(spark, f"{work_dir(spark)}/loads/{snapshot_tag(root)}")


def migrate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Load customers: the customer table, its quarantine, the person and
    company subtype tables and the derived principal addresses."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("customers_staged", out.stage)
    m.materialize("customers_full", out.stage)
    customers = out.write("customers", m.customers)
    out.quarantine("customers", m.customer_rejects)
    subtypes = m.subtypes
    out.write("customer_persons", subtypes.where(F.col("kind") == "person"))
    out.write("customer_companies", subtypes.where(F.col("kind") == "company"))
    out.write("customer_principal_addresses", m.derived_addresses)
    return customers


def split_customer_subtypes(spark: SparkSession, root: str) -> DataFrame:
    """Person and company rows of accepted customers."""
    return Migration.of(spark, root).subtypes


def migrate_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Load stored addresses plus one derived principal address per customer."""
    m = Migration.of(spark, root)
    return load_folder(spark, root).write("addresses", m.addresses)


def migrate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Load orders with resolved customer, seller and coupon; quarantine the rest."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("orders_staged", out.stage)
    orders = out.write("orders", m.orders)
    out.quarantine("orders", m.order_rejects)
    return orders


def migrate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the lines of existing orders; quarantine lines whose order is missing."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("lines_staged", out.stage)
    lines = out.write("order_lines", m.lines)
    out.quarantine("order_lines", m.line_rejects)
    return lines


def migrate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Load payments with instalment counts and links to loaded original
    payments; quarantine payments without a customer; count the links."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("payments_staged", out.stage)
    payments = out.write("payments", m.payments)
    out.quarantine("payments", m.payment_rejects)
    out.counts("payments", m.payment_link_counts(payments))
    return payments


def migrate_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Load ledger entries with recoded direction and resolved dimensions;
    quarantine entries with an invalid type."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("ledger_staged", out.stage)
    ledger = out.write("ledger", m.ledger)
    out.quarantine("ledger", m.ledger_rejects)
    return ledger


def migrate_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Load shipment events of existing orders with flattened JSON details;
    count orphan events and events whose details are not a JSON object."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("shipments_marked", out.stage)
    shipments = out.write("shipments", m.shipments)
    out.counts("shipments", m.shipment_counts())
    return shipments


def migrate_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the order status history with copies collapsed and unknown references nulled."""
    m = Migration.of(spark, root)
    return load_folder(spark, root).write("status_history", m.history.drop("_raw_id"))


def migrate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Load the product category tree with parents resolved by key and unique
    slugs; count parents resolved and unresolved."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("categories", out.stage)
    categories = out.write("product_categories", m.categories.drop("_pai"))
    out.counts("product_categories", m.category_parent_counts())
    return categories


def migrate_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Load the coupon table and the coupon-product bridge table; returns one
    row per coupon and linked product (product NULL when it has none)."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    coupons = out.write("coupons", m.coupons.select("id", "codigo", "tipo", "valor"))
    bridge = out.write("coupon_products", m.coupon_products)
    return coupons.join(bridge.withColumnRenamed("cupom_id", "id"), "id", "left")



def migrate_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the small dimension tables, one folder per kind; quarantine lookups
    without a usable id or title."""
    m = Migration.of(spark, root)
    out = load_folder(spark, root)
    m.materialize("dimensions_staged", out.stage)
    dimensions = out.write("dimensions", m.dimensions, partition_by=("tabela",))
    out.quarantine("lookups", m.dimension_rejects)
    return dimensions.select(m.dimensions.columns)


# The product table: product lookups mapped by the generic chain. The price is
# text in the target table; the category references the product category tree.
PRODUCT_SPEC = TableSpec(
    table="lookups",
    columns={"id": "id", "titulo": "titulo", "preco": "preco", "categoria_id": "categoria"},
    foreign_keys={"categoria_id": "product_categories"},
    overrides={"preco": "string"},
    required=("titulo",),
)


def migrate_products(spark: SparkSession, root: str) -> DataFrame:
    """Load the product table with the generic mapping chain; a category that
    is not in the category tree becomes NULL; products without a title are
    quarantined."""
    snap = Snapshot(spark, root)
    raw = snap.lookup("produto")
    parents = {"categoria_id": snap.product_categories.select("id")}
    checked = load_generic(raw, PRODUCT_SPEC, parent_ids=parents)
    out = load_folder(spark, root)
    staged = out.stage("products", checked)
    parts = split(staged)
    products = out.write("products", parts.accepted.drop("__legacy_id"))
    out.quarantine("products", quarantine(parts.rejected, "lookups", legacy_id="__legacy_id"))
    return products


__all__ = [n for n in dir() if n.startswith("migrate_") or n == "split_customer_subtypes"]
