"""Primary-key and unique rules over the raw tables.

Repeated ids are copies of one row, of which one stays. Of the different ids
that share a unique value the lowest keeps it. Both are found by grouped
minimums and counts, so a value shared by very many rows costs one small row
per task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.convert import strip_ws
from presswork.plans.quality import union_all
from presswork.plans.tables import load_folder
from presswork.sources.tables import RAW_TABLES, Snapshot


@dataclass(frozen=True)
class UniqueRule:
    """A column whose trimmed, non-blank values may belong to one id only."""

    name: str
    column: str
    ignore_case: bool = False

    def value(self) -> Column:
        text = strip_ws(self.column)
        return F.lower(text) if self.ignore_case else text


KEYED_TABLES = tuple(t for t in RAW_TABLES if t != "load_runs")

UNIQUE_RULES = {
    "shop_customers": (UniqueRule("unique_email", "email", ignore_case=True),),
    "coupon_codes": (UniqueRule("unique_codigo", "codigo"),),
    "product_categories": (UniqueRule("unique_slug", "slug"),),
}


def key_violations(df: DataFrame, rules: tuple[UniqueRule, ...] = ()) -> DataFrame:
    """Rows (rule, id, kept_id, rejected) for every id with a rejected row.

    Rows without an id are left to the not-null rules.
    """
    rows = df.where(F.col("id").isNotNull()).withColumn("id", F.col("id").cast("bigint"))
    copies = rows.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("rejected")).where(F.col("rejected") > 0)
    found = [copies.select(F.lit("pk").alias("rule"), "id", F.col("id").alias("kept_id"), "rejected")]
    for rule in rules:
        values = rows.select("id", rule.value().alias("_value")).where(F.col("_value") != "").distinct()
        owner = values.groupBy("_value").agg(F.min("id").alias("kept_id"))
        losers = values.join(owner, "_value").where(F.col("id") != F.col("kept_id"))
        found.append(losers.select(F.lit(rule.name).alias("rule"), "id", "kept_id", F.lit(1).cast("bigint").alias("rejected")))
    return union_all(found)


def accepted_rows(df: DataFrame, violations: DataFrame) -> DataFrame:
    """``df`` without the rows that ``violations`` rejects: one copy of each
    repeated id stays, ids that lost a unique value go."""
    repeated = violations.where(F.col("rule") == "pk").select("id")
    losers = violations.where(F.col("rule") != "pk").select("id").distinct()
    once = df.join(repeated, "id", "left_anti").unionByName(df.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    return once.join(losers, "id", "left_anti").select(*df.columns)


def enforce_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every id that breaks a primary-key or unique rule, with the id that keeps the value.

    Each table's accepted rows are written to the snapshot's load folder, its
    rejected ids with the rules they break and their number of rows to the
    quarantine.
    """
    snap, out = Snapshot(spark, root), load_folder(spark, root)
    found = []
    for table in KEYED_TABLES:
        raw = snap.table(table)
        broken = out.stage(f"{table}_key_violations", key_violations(raw, UNIQUE_RULES.get(table, ())))
        out.write(f"{table}_unique", accepted_rows(raw, broken))
        out.quarantine(f"{table}_keys", broken.groupBy("id").agg(
            F.array_sort(F.collect_set("rule")).alias("reasons"), F.max("rejected").alias("rows")
        ).select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("legacy_id"), "reasons", "rows"))
        found.append(broken.select(F.lit(table).alias("table_name"), "rule", "id", "kept_id", "rejected"))
    return union_all(found)
