"""Streaming refresh: which snapshots count as loaded."""

import datetime as dt

from presswork.plans.job import RUN_SCHEMA
from presswork.streaming.refresh import loaded_snapshots


def test_only_successful_runs_count_as_loaded(spark, scratch):
    t = dt.datetime(2026, 4, 5, 1, 0, 0)
    # made-up run records for the test
    runs = [
        ("snapA-e0-0a1b2c3d", t, None, "running", None),
        ("snapA-e0-0a1b2c3d", t, t, "success", {"orders": 3}),
        ("snapB-e1-00ff00ff", t, t, "failed", {"orders": 1}),
        ("snap-C-e2-12345678", t, t, "success", {}),
    ]
    spark.createDataFrame(runs, RUN_SCHEMA).write.parquet(f"{scratch}/_runs")
    assert loaded_snapshots(spark, scratch) == {"snapA", "snap-C"}
    assert loaded_snapshots(spark, f"{scratch}/nothing-here") == set()
