"""Loading only what changed since the last snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators.changes import changed_rows
from presswork.session import work_dir
from presswork.sources.sinks import RunFolder
from presswork.sources.store import TableStore


def load_changes(store: TableStore, snapshot: dict[str, DataFrame]) -> DataFrame:
    """Bring the stored tables to the state of ``snapshot`` by their changed rows alone.

    Returns one row per table and id that was new, changed or gone, with the
    columns that differ. Loading the same snapshot again returns and writes
    nothing.
    """
    log = RunFolder(store.spark, f"{work_dir(store.spark)}/changes")
    whole = None
    for name, rows in snapshot.items():
        changes = log.write(name, changed_rows(store.read(name), rows))
        gone = F.col("change") == "deleted"
        store.change(name, rows.join(changes.where(~gone), "id", "left_semi"), changes.where(gone).select("id"))
        named = changes.select(F.lit(name).alias("tabela"), "id", F.col("change").alias("mudanca"), F.col("columns").alias("colunas"))
        whole = named if whole is None else whole.union(named)
    return whole
