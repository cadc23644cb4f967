"""Load checks: row counts, freshness, rows after a cutoff, changed counts."""

import datetime as dt

from pyspark.sql import functions as F

from presswork.operators.checks import check_count_changed, freshness_check, row_count_check, rows_after_check


def test_freshness_reports_age_and_fails_without_data(spark):
    as_of = dt.datetime(2026, 4, 6, 0, 0, 0)
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 4, 5, 0, 0, 0)), (2, dt.datetime(2026, 4, 1, 0, 0, 0)), (3, dt.datetime(2026, 4, 7, 0, 0, 0)), (4, None)],
        "k int, newest timestamp_ntz")
    got = {r.k: r.c for r in df.select("k", freshness_check(F.col("newest"), as_of, 72).alias("c")).collect()}
    assert (got[1].observed, got[1].passed) == (24.0, True)
    assert (got[2].observed, got[2].passed) == (120.0, False)
    assert (got[3].observed, got[3].passed) == (-24.0, True)
    assert (got[4].observed, got[4].passed) == (None, False)


def test_counts_and_rows_after(spark):
    df = spark.createDataFrame([(0, 0), (5, 2)], "n long, after long")
    rows = df.select(row_count_check(F.col("n")).alias("a"), rows_after_check(F.col("after"), 2).alias("b")).collect()
    assert [(r.a.passed, r.b.passed) for r in rows] == [(False, False), (True, True)]


def test_count_changed_fails_only_on_equal_counts(spark):
    now = spark.createDataFrame([("a", 10), ("b", 7), ("c", 3), ("d", 1)], "table_name string, rows long")
    before = spark.createDataFrame([("a", 10), ("b", 9), ("c", 1)], "table_name string, rows long")
    got = {r.subject: r.passed for r in check_count_changed(now, before).collect()}
    assert got == {"a": False, "b": True, "c": True, "d": True}
