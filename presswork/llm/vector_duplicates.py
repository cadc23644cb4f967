"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by fast Hadamard transforms with random signs; the axis it
then lies nearest to, with its sign, is its hash. Several hashes make a bucket,
and several tables of buckets, each probed at the nearest other buckets too,
make close vectors meet. Every pair that meets is verified by its cosine.

Equal vectors are one class from the start. Pairs are never written out: each
bucket adds up its members' links and reduces them to a spanning tree, and a
pair that meets in several buckets counts in the first of them only. Large
buckets are compared tile by tile in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.components import components, smallest_reachable
from presswork.llm.storage import stored
from presswork.llm.words import mix

COSINE = 0.95
TABLES = 10
PROBES = 3
BUCKET_ROWS = 16  # vectors that an even spread would put into a bucket
TILE = 512
_OUT = "vec_id long, links long, root long"


def _hadamard(x: np.ndarray) -> np.ndarray:
    step = 1
    while step < x.shape[1]:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def bucket_keys(vectors: np.ndarray, hashes: int, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Keys of the buckets that each vector is put into: tables x probes, its own bucket first."""
    n, dim = vectors.shape
    width = 1 << max(1, (dim - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dim] = vectors
    keys, rows = [], np.arange(n)
    for table in range(tables):
        rng = np.random.default_rng([table, dim])
        best, gaps = [], []
        for _ in range(hashes):
            x = padded
            for _ in range(3):
                x = _hadamard(x * rng.choice([-1.0, 1.0], width))
            size = np.abs(x)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            top = np.where(size[rows, top[:, 0]] >= size[rows, top[:, 1]], top.T, top[:, ::-1].T)
            best.append([(2 * t + (x[rows, t] > 0)).astype(np.uint64) for t in top])
            gaps.append((size[rows, top[0]] - size[rows, top[1]]) / np.maximum(size[rows, top[0]], 1e-300))
        order = np.argsort(np.array(gaps), axis=0)  # the closest decisions are the likeliest to differ
        for probe in range(min(probes, hashes + 1)):
            key = np.full(n, table * 1_000_003 + dim, np.uint64)
            for k in range(hashes):
                other = (order[probe - 1] == k) if probe else np.zeros(n, bool)
                key = mix(key + np.where(other, best[k][1], best[k][0]) + np.uint64(k))
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _hash_batches(hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0), batch.column(1)
            lengths = np.asarray(vectors.value_lengths())
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                part = vectors.take(pa.array(at))
                keys = bucket_keys(np.asarray(part.flatten()).reshape(len(at), dim).astype(float), hashes)
                flat = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), flat], ["rep", "buckets"])

    return run


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket key that rows of a and b (row x table x probe) have in common."""
    shared = np.full(len(a), np.iinfo(np.int64).max)
    for table in range(a.shape[1]):
        for probe in range(a.shape[2]):
            key = a[:, table, probe]
            hit = (b[:, table] == key[:, None]).any(axis=1) & (key < shared)
            shared[hit] = key[hit]
    return shared


def _compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("row_tile", "ascending"), ("col_tile", "ascending"), ("tile", "ascending")])
        col = lambda name: np.asarray(table.column(name).combine_chunks())
        bucket, rows, cols, tile, rep, copies = map(col, ("bucket", "row_tile", "col_tile", "tile", "rep", "copies"))
        buckets = np.asarray(table.column("buckets").combine_chunks().flatten())
        buckets = buckets.reshape(len(rep), TABLES, len(buckets) // max(1, len(rep) * TABLES))
        vectors = table.column("embedding").combine_chunks()
        starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (rows[1:] != rows[:-1]) | (cols[1:] != cols[:-1])]) if len(rep) else []
        out: list[list[np.ndarray]] = [[], [], []]
        for a, b in zip(starts, [*starts[1:], len(rep)], strict=True):
            if b - a < 2:
                continue
            x = np.asarray(vectors[a:b].flatten()).reshape(b - a, -1).astype(float)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            i, j = np.nonzero(np.triu(x @ x.T >= cosine, 1))
            if rows[a] != cols[a]:
                far = tile[a:b][i] != tile[a:b][j]
                i, j = i[far], j[far]
            own = np.concatenate([_first_shared(buckets[a:b][i[k : k + 50_000]], buckets[a:b][j[k : k + 50_000]]) == bucket[a] for k in range(0, len(i), 50_000)] or [np.zeros(0, bool)])
            i, j = i[own], j[own]
            if len(i):
                ids = np.argsort(rep[a:b], kind="stable")  # number the members by id, so that the smallest is the root
                place = np.empty_like(ids)
                place[ids] = np.arange(len(ids))
                links = np.bincount(i, copies[a:b][j], b - a) + np.bincount(j, copies[a:b][i], b - a)
                root = rep[a:b][ids[smallest_reachable(b - a, place[i], place[j])[place]]]
                some = links > 0
                for o, v in zip(out, (rep[a:b], links.astype(np.int64), root), strict=True):
                    o.append(v[some])
        return pa.table({n: np.concatenate(o) if o else np.zeros(0, np.int64) for n, o in zip(("vec_id", "links", "root"), out, strict=True)})

    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and component of every row of (vec_id, embedding).

    Null, zero and non-finite vectors link with nothing, and neither do vectors
    of different length. A row without id is nobody's link and has no component.
    """
    e = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    keyed = vectors.select("vec_id", e, usable.alias("usable"), F.xxhash64(e).alias("k1"), F.xxhash64(F.lit(1), e).alias("k2"))
    classes = keyed.where("usable").groupBy("k1", "k2").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    classes = stored(classes, "vectors")
    size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    hashes = 1
    while size[0] and size[0] / (2 * size[1]) ** hashes > BUCKET_ROWS:
        hashes += 1
    hashed = stored(classes.select("rep", "embedding").mapInArrow(_hash_batches(hashes), "rep long, buckets array<long>"), "buckets")
    placed = hashed.select("rep", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    members = placed.join(shared, "bucket").select("rep", "bucket", tiles.alias("tiles"), F.pmod(F.xxhash64("rep"), tiles).alias("tile"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda o: F.struct(F.least("tile", o).alias("row_tile"), F.greatest("tile", o).alias("col_tile")))
    tiled = members.select("rep", "bucket", "tile", F.explode(pairs).alias("t")).select("rep", "bucket", "tile", "t.*")
    full = tiled.join(classes.select("rep", "copies", "embedding"), "rep").join(hashed, "rep")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    group = F.pmod(F.xxhash64("bucket", "row_tile", "col_tile"), F.lit(parts)).alias("part")
    found = stored(full.groupBy(group).applyInArrow(_compare(cosine), _OUT), "links")
    links = found.groupBy(F.col("vec_id").alias("rep")).agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("high"), F.col("root").alias("low")))
    judged = classes.select("k1", "k2", "rep", "copies").join(links, "rep", "left").join(joined, F.col("rep") == F.col("node"), "left")
    judged = judged.select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "rep").alias("component"))
    rows = keyed.select("vec_id", "usable", "k1", "k2").join(judged.withColumn("usable", F.lit(True)), ["usable", "k1", "k2"], "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all vectors of the corpus folder ``root``."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
