"""Load checks as rows of ``(check, subject, observed, threshold, passed)``.

Each check is a struct expression over one table's aggregate, so all checks of
a table come from a single pass over it, and a report holds every check,
failed or not; raising on failures is a separate step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.periods import moment


def check_row(check: str, observed: Column, threshold: Column, passed: Column) -> Column:
    """One check result; a check that cannot be evaluated (NULL) fails."""
    return F.struct(
        F.lit(check).alias("check"), observed.cast("double").alias("observed"),
        threshold.cast("double").alias("threshold"), F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def row_count_check(rows: Column, min_rows: int = 1) -> Column:
    """The table holds at least ``min_rows`` rows."""
    return check_row("row_count", rows, F.lit(float(min_rows)), rows >= F.lit(min_rows))


def freshness_check(newest: Column, as_of: dt.datetime, max_hours: float = 72) -> Column:
    """The newest timestamp is at most ``max_hours`` old at ``as_of``; the age
    is reported as observed (negative when the newest value lies ahead)."""
    age = (F.unix_micros(moment(as_of).cast("timestamp")) - F.unix_micros(newest.cast("timestamp"))) / 3.6e9
    return check_row("freshness", age, F.lit(float(max_hours)), age <= F.lit(float(max_hours)))


def rows_after_check(after: Column, min_rows: int = 1) -> Column:
    """At least ``min_rows`` rows lie strictly after the cutoff."""
    return check_row("rows_after", after, F.lit(float(min_rows)), after >= F.lit(min_rows))


def count_changed(rows: Column, previous: Column) -> Column:
    """The count check of a table without a time column: it fails when the
    count equals the previous run's; a drop, a rise or no baseline passes."""
    return previous.isNull() | (rows != previous)


def check_count_changed(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Current counts ``(table_name, rows)`` checked against a stored baseline
    ``(table_name, rows)``; every current table gets a row, pass or fail."""
    b = baseline.select("table_name", F.col("rows").alias("_previous"))
    c = check_row("count_changed", F.col("rows"), F.col("_previous"), count_changed(F.col("rows"), F.col("_previous")))
    return counts.join(b, "table_name", "left").select(
        c["check"].alias("check"), F.col("table_name").alias("subject"), c["observed"].alias("observed"),
        c["threshold"].alias("threshold"), c["passed"].alias("passed"),
    )
