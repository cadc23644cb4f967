"""De-duplication of unique columns where the lowest legacy id wins.

The winner of each value is found with a grouped minimum (partially
aggregated before the shuffle) and joined back, instead of a window: a value
shared by very many rows never has to be sorted inside one task, and NULLs,
which never collide, bypass the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _winners(df: DataFrame, col: str, order_col: str) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_dd_value"))
        .agg(F.min(order_col).alias("_dd_first"))
    )


def dedupe_by_suffix(df: DataFrame, col: str, order_col: str = "erp_id") -> DataFrame:
    """The first row keeps its value; later ones become '<value>__dup_<order_col>'."""
    w = _winners(df, col, order_col)
    j = df.join(w, F.col(col) == F.col("_dd_value"), "left")
    new = F.when(
        F.col(col).isNotNull() & (F.col(order_col) != F.col("_dd_first")),
        F.concat(F.col(col), F.lit("__dup_"), F.col(order_col).cast("string")),
    ).otherwise(F.col(col))
    return j.withColumn(col, new).drop("_dd_value", "_dd_first")


def dedupe_by_nulling(df: DataFrame, col: str, order_col: str) -> DataFrame:
    """The first row keeps its value; later ones get NULL."""
    w = _winners(df, col, order_col)
    j = df.join(w, F.col(col) == F.col("_dd_value"), "left")
    new = F.when(F.col(order_col) == F.col("_dd_first"), F.col(col))
    return j.withColumn(col, new).drop("_dd_value", "_dd_first")
