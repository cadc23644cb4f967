"""Ordering operators: top-k with ranks, pages and positions over a sort.

Top-k plans as ``TakeOrderedAndProject`` (each task keeps only its best k),
so ranking k rows never sorts the whole table. Positions over an unbounded
result are numbered without a single-partition window: the globally sorted
rows are counted per partition, and each partition's offset is added to the
local row index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import work_dir


def top_k(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: list[Column], page_no: int, size: int, pos_col: str = "position") -> DataFrame:
    """Rows of the 1-based page ``page_no``, with their place in the full order."""
    skip = (page_no - 1) * size
    rows = df.orderBy(*order).offset(skip).limit(size)
    return rows.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)) + F.lit(skip))


def with_position(df: DataFrame, order: list[Column], pos_col: str = "position") -> DataFrame:
    """Every row with its 1-based place in ``order`` (which must be total).

    The sort is range-partitioned across tasks; the per-partition row counts
    (one small row per partition) give each partition's starting offset. The
    sorted rows with their row ids are checkpointed to the session's shared
    checkpoint folder, so the sort runs once and the counts and the rows read
    the same ids, also after a lost executor.
    """
    work_dir(df.sparkSession)
    ided = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ided = ided.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("_n")
    out = ided.join(F.broadcast(offsets), "_part")
    out = out.withColumn(pos_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_offset")
