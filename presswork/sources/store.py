"""Published tables that are changed in part, and together.

A store keeps its tables in buckets of keys. What readers see is listed in a
manifest: for every table the folders it was written to and the buckets that
count in each. A change writes the buckets it touches to a new folder and then
adds one new version of the manifest, in a single file, so that readers see all
of a change, across several tables, or nothing of it. Nothing is overwritten.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswork.operators.changes import row_print
from presswork.operators.relations import mark_existing
from presswork.sources.sinks import new_run_id

MANIFEST = "version long, table_name string, path string, key string, buckets int, held array<int>, schema string"
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Part:
    """The buckets of a table that count in one folder."""

    path: str
    key: str
    buckets: int
    held: tuple[int, ...]
    schema: str


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Whether two rows agree in every column; NULL equals NULL."""
    same = F.lit(True)
    for c in a.columns:
        same = same & a[c].eqNullSafe(b[c])
    return same


def not_stored(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Key and bucket of the incoming rows that are not stored as they are.

    Rows are matched by key and fingerprint, so whole rows are never shuffled.
    """
    types = {f.name: f.dataType for f in stored.schema if f.name != "_bucket"}
    whole = row_print([F.col(c).cast(t) for c, t in types.items()]).alias("_print")
    ours, theirs = incoming.select(key, "_bucket", whole), stored.select(key, whole)
    return ours.join(theirs, same_row(theirs, ours), "left_anti").select(key, "_bucket")


class TableStore:
    """The tables under ``root``, as listed in its newest manifest version."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.rows_per_bucket = spark, root.rstrip("/"), rows_per_bucket

    def state(self) -> tuple[int, dict[str, list[Part]]]:
        """The newest version and the parts of each table; a few rows for each table."""
        try:
            listed = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/_manifest")
        except AnalysisException:
            return 0, {}
        newest = listed.agg(F.max("version")).first()[0]
        tables: dict[str, list[Part]] = {}
        for r in listed.where(F.col("version") == newest).collect():
            tables.setdefault(r.table_name, []).append(Part(r.path, r.key, r.buckets, tuple(r.held), r.schema))
        return newest, tables

    def read(self, name: str) -> DataFrame:
        """The published rows of a table."""
        return self._rows(self.state()[1][name]).drop("_bucket")

    def _rows(self, parts: list[Part], only: list[int] | None = None) -> DataFrame:
        """Rows with their ``_bucket``; Spark reads the folders of the wanted buckets alone."""
        found = None
        for p in parts:
            held = [b for b in p.held if only is None or b in only]
            schema = StructType.fromJson(json.loads(p.schema)).add("_bucket", "integer")
            rows = self.spark.read.schema(schema).parquet(p.path).where(F.col("_bucket").isin(held))
            found = rows if found is None else found.union(rows)
        return found

    def _write(self, name: str, rows: DataFrame, key: str, buckets: int, held: list[int]) -> Part:
        path = f"{self.root}/{name}/write={new_run_id()}"
        rows.repartition(len(held), "_bucket").write.partitionBy("_bucket").parquet(path)
        return Part(path, key, buckets, tuple(held), rows.drop("_bucket").schema.json())

    def _publish(self, version: int, tables: dict[str, list[Part]]) -> None:
        rows = [(version, t, p.path, p.key, p.buckets, list(p.held), p.schema) for t, parts in tables.items() for p in parts]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")

    def branch(self, root: str) -> TableStore:
        """A new store under ``root`` that starts with the tables published here.

        Written folders never change, so the new store lists them and copies
        nothing; what is changed in one store later is not seen in the other.
        """
        new = TableStore(self.spark, root, self.rows_per_bucket)
        new._publish(1, self.state()[1])
        return new

    def replace(self, tables: dict[str, DataFrame], key: str = "id") -> None:
        """Replace the given tables together; the others stay as they are."""
        version, now = self.state()
        for name, rows in tables.items():
            buckets = rows.count() // self.rows_per_bucket + 1
            now[name] = [self._write(name, rows.withColumn("_bucket", _bucket(key, buckets)), key, buckets, list(range(buckets)))]
        self._publish(version + 1, now)

    def change(self, name: str, incoming: DataFrame, gone: DataFrame | None = None) -> list[int]:
        """Upsert ``incoming`` by key and delete the keys in ``gone``; returns the buckets that were written.

        Incoming rows win whole, NULLs included; their keys have to be unique.
        Rows that are stored already, and keys that are not, change nothing: a
        change that is applied again writes and publishes nothing.
        """
        version, now = self.state()
        parts = now[name]
        key, buckets = parts[0].key, parts[0].buckets
        columns = StructType.fromJson(json.loads(parts[0].schema)).names
        incoming = incoming.select(*columns).withColumn("_bucket", _bucket(key, buckets))
        gone = (incoming if gone is None else gone).select(key).where(F.lit(gone is not None)).withColumn("_bucket", _bucket(key, buckets))
        asked = [r[0] for r in incoming.select("_bucket").union(gone.select("_bucket")).distinct().collect()]
        stored = self._rows(parts, asked)
        new = not_stored(incoming, stored, key)
        gone = gone.join(stored.select(key), key, "left_semi").select(key, "_bucket")
        written = sorted(r[0] for r in new.select("_bucket").union(gone.select("_bucket")).distinct().collect())
        if not written:
            return []
        kept = self._rows(parts, written).join(incoming.select(key).union(gone.select(key)), key, "left_anti")
        merged = kept.select(*columns, "_bucket").union(incoming.where(F.col("_bucket").isin(written)))
        part = self._write(name, merged, key, buckets, written)
        left = [Part(p.path, p.key, p.buckets, tuple(b for b in p.held if b not in written), p.schema) for p in parts]
        now[name] = [p for p in left if p.held] + [part]
        self._publish(version + 1, now)
        return written


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Reference:
    """A column of ``child`` that names rows of ``parent``; NULL and 0 name none."""

    child: str
    column: str
    parent: str


def refresh_together(store: TableStore, incoming: dict[str, DataFrame], references: list[Reference],
                     known: dict[str, DataFrame], dry_run: bool = False) -> DataFrame:
    """Replace the ``incoming`` tables together unless that would leave orphans.

    Each reference is audited on the tables as the refresh would leave them,
    replaced or kept. A row is a new orphan if it names one of the parent's
    ``known`` ids that is no longer there; values that never named a row are no
    reason to stop. Returns (child, column, orphans, published); a dry run
    reports the same and publishes nothing.
    """
    after = lambda name: incoming[name] if name in incoming else store.read(name)
    found = []
    for r in references:
        lost = known[r.parent].select("id").join(after(r.parent).select("id"), "id", "left_anti")
        rows = mark_existing(after(r.child), r.column, lost, "_lost")
        found.append((r.child, r.column, rows.where("_lost").count()))
    publish = not any(n for *_, n in found)
    if publish and not dry_run:
        store.replace(incoming)
    return store.spark.createDataFrame([(*f, publish and not dry_run) for f in found], "child string, column string, orphans long, published boolean")


__all__ = ["Reference", "TableStore", "refresh_together", "same_row"]
