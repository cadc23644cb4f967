"""Access to one snapshot of raw legacy tables.

A snapshot is a folder holding one Parquet dataset per raw table, named
``<table>.parquet``. Readers are lazy: nothing is scanned until a query runs,
and Catalyst prunes the columns and pushes the filters each query needs down
into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw tables of the order and finance system.
RAW_TABLES = (
    "shop_customers", "customer_addresses", "shop_orders", "order_lines", "order_payments",
    "order_history", "ledger_entries", "shipment_events", "lookups", "product_categories",
    "coupon_codes", "load_runs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` of the snapshot folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Snapshot:
    """Lazy readers for the raw tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The raw table ``name``; its files are listed and its schema read once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Read the table ``name`` from ``df`` (a stored copy) from now on."""
        self._tables[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def lookup(self, kind: str) -> DataFrame:
        """Rows of one kind of the small ``lookups`` dimension."""
        return self.table("lookups").where(F.col("kind") == kind)

    def lookup_ids(self, kind: str) -> DataFrame:
        """Distinct ids of one lookup kind, as column ``id``."""
        return self.lookup(kind).select("id").where(F.col("id").isNotNull()).distinct()

    def ids(self, name: str) -> DataFrame:
        """Distinct usable (non-NULL, non-zero) ids of a raw table."""
        return (
            self.table(name).select("id").where(F.col("id").isNotNull() & (F.col("id") != 0)).distinct()
        )

    @cached_property
    def customer_ids(self) -> DataFrame:
        return self.ids("shop_customers")

    @cached_property
    def order_ids(self) -> DataFrame:
        return self.ids("shop_orders")
