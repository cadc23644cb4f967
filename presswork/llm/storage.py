"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from presswork.session import work_dir


# Spark removes the shuffle files of a query when it ends, not when its plan is forgotten.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark, label: str) -> str:
    """A folder name under the shared work folder that no other run uses."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, settings: dict[str, str] | None = None) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Several readers then share one computation, and a lost executor re-reads
    files instead of recomputing the plan behind them. The shuffle files of the
    computation are removed once the table is written. ``settings`` of the
    session hold for this computation only.
    """
    path, conf = new_folder(df.sparkSession, label), df.sparkSession.conf
    wanted = {CLEANUP: "true"} | (settings or {})
    before = {name: conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
