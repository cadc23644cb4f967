"""Choosing the snapshot to read: the target date, else the newest present."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_scan(df: DataFrame, date_col: str, target: dt.date) -> DataFrame:
    """Rows whose snapshot date (date of ``date_col``) is the target, else the newest date.

    The choice is one small aggregate used as a scalar subquery in the
    filter: it is computed once, and on a table partitioned by snapshot date
    Spark prunes the partitions it does not pick. A table with no dated row
    raises an error when the result is computed.
    """
    day = F.to_date(F.col(date_col))
    chosen = df.agg(F.coalesce(F.max(F.when(day == F.lit(target), day)), F.max(day)).alias("_d"))
    chosen = chosen.select(
        F.when(F.col("_d").isNull(), F.raise_error(F.lit("snapshot_scan: no snapshot present"))).otherwise(F.col("_d")).cast("date")
    )
    return df.where(day == chosen.scalar())
