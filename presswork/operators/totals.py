"""Attaching one-row aggregates (grand totals, gate counts) to other rows.

A one-row aggregate is attached as a scalar subquery: Spark computes it once
and hands its value to every task as a constant, so there is no join, no
nested loop and no shuffle of the rows it is attached to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row frame ``one_row`` on every row."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_t")).scalar()
    return df.withColumn("_totals", packed).select(
        *[F.col(c) for c in df.columns], *[F.col("_totals")[c].alias(c) for c in one_row.columns]
    )


def side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames, in order."""
    out = first
    for o in others:
        out = with_totals(out, o)
    return out
