"""What changed between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_print(columns: list[str]) -> Column:
    """A 64-bit fingerprint of a row; NULL differs from every value, and columns never swap."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose rows differ: (key, ``change``, ``columns``).

    ``change`` is inserted, deleted or updated; ``columns`` names the columns
    that differ in an updated row, sorted, and is empty otherwise. Values are
    compared as they stand. Keys have to be unique on both sides. Only
    fingerprints of all rows are matched; whole rows are read again for the
    updated keys alone.
    """
    columns = sorted(c for c in after.columns if c != key)
    old, new = (df.select(key, row_print(columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    one_side = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
    differ = both.select(key, F.coalesce(one_side, F.lit("updated")).alias("change"))
    updated = differ.where(F.col("change") == "updated").select(key)
    a = before.join(updated, key, "left_semi").select(key, F.struct(*columns).alias("a"))
    b = after.join(updated, key, "left_semi").select(key, F.struct(*columns).alias("b"))
    names = F.array_compact(F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in columns]))
    named = a.join(b, key).select(key, names.alias("columns"))
    none = F.array().cast("array<string>")
    return differ.join(named, key, "left").select(key, "change", F.coalesce("columns", none).alias("columns"))
