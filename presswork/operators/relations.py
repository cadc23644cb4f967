"""Foreign-key resolution, orphan handling and self-references.

Parent key sets are joined, never collected: Spark broadcasts a parent side
only when its measured size is under the broadcast threshold and otherwise
uses a sort-merge join, with adaptive execution splitting a hot child key
(such as the walk-in counter customer) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions.keys import legacy_key


def _hits(parent_ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    return parent_ids.select(F.col(id_col).alias(flag + "_pk")).distinct().withColumn(flag, F.lit(True))


def spread_key(df: DataFrame, fk: str, buckets: int = 4096) -> Column:
    """Join key for ``fk`` that scatters rows which can never match.

    NULL and 0 keys would all hash to one shuffle partition; they get distinct
    negative stand-ins instead (parents are matched only on usable keys), so a
    mostly-NULL reference column does not pile up in one task. The stand-in is
    a hash of the row's id (of the whole row when it has none), so it is the
    same on every run and every retry.
    """
    valid = F.col(fk).isNotNull() & (F.col(fk) != 0)
    row = [F.col("id")] if "id" in df.columns else [F.col(c) for c in df.columns]
    scatter = -1 - F.pmod(F.xxhash64(*row), F.lit(buckets))
    return F.when(valid, F.col(fk).cast("bigint")).otherwise(scatter)


def mark_existing(df: DataFrame, fk: str, parent_ids: DataFrame, flag: str, id_col: str = "id") -> DataFrame:
    """Add boolean ``flag``: the non-zero value of ``fk`` is an id of the parent."""
    hits = _hits(parent_ids, id_col, flag)
    jk = flag + "_jk"
    keyed = df.withColumn(jk, spread_key(df, fk))
    cond = (F.col(jk) == F.col(flag + "_pk").cast("bigint")) & F.col(fk).isNotNull() & (F.col(fk) != 0)
    out = keyed.join(hits, cond, "left").drop(flag + "_pk", jk)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def drop_orphans(child: DataFrame, fk: str, parent_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Child rows whose non-zero ``fk`` exists among the parent ids."""
    keys = parent_ids.select(F.col(id_col).alias("_parent_pk")).distinct()
    return child.join(keys, (F.col(fk) == F.col("_parent_pk")) & (F.col(fk) != 0), "left_semi")


def orphans(child: DataFrame, fk: str, parent_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Child rows with a non-NULL, non-zero ``fk`` that no parent id matches."""
    keys = parent_ids.select(F.col(id_col).alias("_parent_pk")).distinct()
    checked = child.where(F.col(fk).isNotNull() & (F.col(fk) != 0))
    return checked.join(keys, F.col(fk) == F.col("_parent_pk"), "left_anti")


def link_self_references(df: DataFrame, ref_col: str, key_table: str, out: str, id_col: str = "id") -> DataFrame:
    """Keep a self-reference only when the referenced row is itself in ``df``.

    ``df`` holds the accepted rows; the referenced legacy id is checked against
    their legacy ids. No second write or update pass is needed, and rows
    without a reference are scattered over all tasks.
    """
    marked = mark_existing(df, ref_col, df.select(F.col(id_col).alias("id")), "_self_hit")
    return marked.withColumn(out, legacy_key(key_table, F.when(F.col("_self_hit"), F.col(ref_col)))).drop("_self_hit")


def resolve_lookup(
    df: DataFrame,
    fk: str,
    lookups: DataFrame,
    kind: str,
    out: str,
    key_table: str = "lookups",
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Re-key ``fk`` against lookups of one kind; optional lookup columns come along.

    ``extra`` maps lookup column -> output column name.
    """
    extra = extra or {}
    dim = lookups.where(F.col("kind") == kind).select(
        F.col("id").alias("_lk_id"), *[F.col(k).alias(v) for k, v in extra.items()]
    )
    joined = df.join(dim, F.col(fk) == F.col("_lk_id"), "left")
    return joined.withColumn(out, legacy_key(key_table, F.when(F.col("_lk_id").isNotNull(), F.col(fk)))).drop(
        "_lk_id"
    )


def value_in(df: DataFrame, value: Column, allowed: DataFrame, allowed_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``value`` equals one of the (distinct) allowed values."""
    vals = allowed.select(F.col(allowed_col).alias(flag + "_v")).where(F.col(flag + "_v").isNotNull()).distinct()
    joined = df.join(vals.withColumn(flag, F.lit(True)), value == F.col(flag + "_v"), "left").drop(flag + "_v")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
