"""Groups of near-duplicate documents by an exact join on word shingles.

Two documents link when their sets of 5-word shingles overlap by at least 75%
of their union. Candidates come from adaptive prefixes: with a document's
shingles in order of rarity, documents that link share at least k of their
first ``n - ceil(0.75 n) + k`` shingles. Each document picks its k by estimated
cost: a longer prefix means more shared shingles to look at, but fewer
documents that share enough of them and have to be verified.

Only the groups are wanted, so most pairs inside a group need no look: every
document is first verified against the documents it shares most with, which
joins nearly every group, and then the prefix join runs over the pairs that are
still apart. Nothing is lost: any two documents that could link and are not yet
in one group become a pair of that join.

Most pairs share some phrases and are no near copies. A bitmap of each set rules
them out, so that only the texts of the other pairs are read and compared.

Documents with equal sets are one entity from the start. Entities are named by
a 64-bit fingerprint of their set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from presswork.llm.components import components
from presswork.llm.storage import free_name, stored
from presswork.llm.words import mix, shingle_sets, text_slices

WORDS = 5
PERCENT = 75
MOST_SHARED = 4
VERIFY_COST = 20  # of a candidate, in shared shingles looked at
# Shingle counts are kept in a table of fixed size, so a count may be too high
# but never too low. It is cut into blocks that are added up in parallel.
COUNTERS, BLOCKS = 1 << 22, 64
HOT = 1 << 20  # the postings of a shingle counted more often are spread over tasks
POSTINGS = 4 << 20  # per task
LONG, TILE = 50, 512  # entities of a shingle above which it is compared in tiles, and of a tile
BITS = 2048
# Texts are looked up with a Bloom filter of the wanted rows, so that the others are not shuffled.
_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
LOOKUP = {f"{_BLOOM}.enabled": "true", f"{_BLOOM}.applicationSideScanSizeThreshold": "0", f"{_BLOOM}.creationSideThreshold": "1g", f"{_BLOOM}.numBits": str(1 << 25)}


def fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of hashes."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def least_overlap(size: np.ndarray | int):
    """The fewest shingles that a set of this size shares with any set it links to."""
    return -(-PERCENT * size // 100)


def bitmap(shingles: np.ndarray) -> bytes:
    """``BITS`` bits of which every shingle flips one."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % BITS, minlength=BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_link(size_a, size_b, differ):
    """Whether sets of these sizes can overlap enough if their bitmaps differ in so many bits.

    Two bitmaps differ in at most as many bits as their sets differ in
    shingles, which bounds the overlap from above.
    """
    both = (size_a + size_b - differ) // 2
    return 100 * both >= PERCENT * (size_a + size_b - both)


def _sets(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for a, b in text_slices(batch.column(column)):
            yield batch.slice(a, b - a), shingle_sets(batch.column(column)[a:b], WORDS)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each document's set, then the partition's shingle counts by block.

    The first document of the partition that has a set also has its bitmap.
    """
    names = ["row", "doc_id", "n_shingles", "entity", "bits", "block", "counts"]
    counts, seen = np.zeros(COUNTERS, np.int32), set()
    for batch, sets in _sets(batches, 2):
        entity = [fingerprint(s) if len(s) else None for s in sets]
        bits: list[bytes | None] = [None] * len(sets)
        for i, (name, s) in enumerate(zip(entity, sets, strict=True)):
            if name is not None and name not in seen:
                seen.add(name)
                bits[i] = bitmap(s)
                counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)] += 1
        n = len(sets)
        cols = [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(entity, pa.int64()), pa.array(bits, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
        yield pa.RecordBatch.from_arrays(cols, names)
    if seen:
        packer = zstandard.ZstdCompressor(level=1)
        packed = [packer.compress(part.tobytes()) for part in np.split(counts, BLOCKS)]
        cols = [pa.nulls(BLOCKS, pa.int64())] * 4 + [pa.nulls(BLOCKS, pa.binary()), pa.array(range(BLOCKS), pa.int32()), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(cols, names)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, block, reader = np.zeros(COUNTERS // BLOCKS, np.int64), None, zstandard.ZstdDecompressor()
    for batch in batches:
        for block, counts in zip(batch.column(0), batch.column(1), strict=True):
            total += np.frombuffer(reader.decompress(counts.as_py()), np.int32)
    total = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])


def choose_prefix(counts: np.ndarray, size: int, usual: float) -> tuple[int, int]:
    """Length of the prefix of the least estimated cost, and how many shingles have to be shared in it.

    ``counts`` are those of the set's shingles in ascending order; ``usual`` is
    what a counter holds without any frequent shingle.
    """
    overlap = int(least_overlap(size))
    shared = np.arange(1, min(MOST_SHARED, overlap) + 1)
    length = size - overlap + shared
    looks = np.cumsum(np.maximum(counts[: length[-1]] - usual, 0.01))[length - 1]
    k = int((looks * (1 + VERIFY_COST / shared)).argmin())
    return int(length[k]), int(shared[k])


def _postings(table, buckets: int):
    """Each partition's prefix shingles, packed into one row for every bucket of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = table.value, set()
        usual = float(np.median(counts))
        tokens, owner, about, held = [], [], [], 0
        for _, sets in _sets(batches, 0):
            for s in sets:
                if not len(s) or (name := fingerprint(s)) in seen:
                    continue
                seen.add(name)
                often = counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.lexsort([s, often])
                length, shared = choose_prefix(often[order], len(s), usual)
                tokens.append(s[order[:length]])
                owner.append(length)
                about.append((name, len(s), shared))
                held += length
            if held > POSTINGS // 4:
                yield _pack(tokens, owner, about, counts, buckets)
                tokens, owner, about, held = [], [], [], 0
        if tokens:
            yield _pack(tokens, owner, about, counts, buckets)

    return run


def _pack(tokens, owner, about, counts, buckets: int) -> pa.RecordBatch:
    token = np.concatenate(tokens)
    doc = np.repeat(np.arange(len(owner), dtype=np.uint32), owner)
    about = np.array(about, np.int64)
    bucket = (token >> np.uint64(24)) % np.uint64(buckets)
    hot = counts[(token & np.uint64(COUNTERS - 1)).astype(np.int64)] > HOT
    bucket[hot] = (bucket[hot] + mix(about[doc[hot], 0].view(np.uint64))) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[b] : cuts[b + 1]]
        own, local = np.unique(doc[at], return_inverse=True)
        rows.append((b, token[at].tobytes(), local.astype(np.uint32).tobytes(), about[own].tobytes()))
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["bucket", "tokens", "docs", "about"])


def _shared(table):
    """The postings of shingles that several entities of a bucket have, with the entity they are first compared to."""

    def run(packed: pa.Table) -> pa.Table:
        tokens, docs, about, base = [], [], [], 0
        for t, d, a in zip(packed.column("tokens"), packed.column("docs"), packed.column("about"), strict=True):
            tokens.append(np.frombuffer(t.as_py(), np.uint64))
            docs.append(np.frombuffer(d.as_py(), np.uint32).astype(np.int64) + base)
            about.append(np.frombuffer(a.as_py(), np.int64).reshape(-1, 3))
            base += len(about[-1])
        token, doc, about = np.concatenate(tokens), np.concatenate(docs), np.concatenate(about)
        lead = mix(about[:, 0].view(np.uint64))  # which entity leads is chance, but the same for all shingles
        order = np.lexsort([lead[doc], token])
        token, doc = token[order], doc[order]
        new = np.r_[True, (token[1:] != token[:-1]) | (lead[doc[1:]] != lead[doc[:-1]])]  # equal sets of several partitions
        token, doc = token[new], doc[new]
        start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        run_of = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(token))))
        low, high = np.minimum.reduceat(lead[doc], start), np.maximum.reduceat(lead[doc], start)
        hot = table.value[(token & np.uint64(COUNTERS - 1)).astype(np.int64)] > HOT
        at = np.flatnonzero((low != high)[run_of] | hot)
        by_lead = np.argsort(lead, kind="stable")
        first = by_lead[np.searchsorted(lead[by_lead], low)][run_of[at]]
        own = about[doc[at]]
        cols = [token[at].view(np.int64), own[:, 0], own[:, 1], own[:, 2], about[first, 0], about[first, 1]]
        return pa.table(dict(zip(_SHARED, cols, strict=True)))

    return run


_SHARED = ("token", "entity", "size", "shared", "lead", "lead_size")


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' sets overlap enough."""
    out, at = [], 0
    for lo, hi in text_slices(a):
        one = shingle_sets(a[lo:hi], WORDS)
        for lo2, hi2 in text_slices(b[lo:hi]):
            for x, y in zip(one[lo2:hi2], shingle_sets(b[lo + lo2 : lo + hi2], WORDS), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        at = hi
    return pa.array(out, pa.bool_())


@F.arrow_udf(BooleanType())
def _in_reach(size_a: pa.Array, bits_a: pa.Array, size_b: pa.Array, bits_b: pa.Array) -> pa.Array:
    """Whether the bitmaps of two sets leave room for a link."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (bits_a, bits_b))
    return pa.array(may_link(np.asarray(size_a), np.asarray(size_b), np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)))


def _verified(pairs: DataFrame, docs: DataFrame, entities: DataFrame) -> DataFrame:
    """The pairs of (high, low) that link."""
    about = {"entity": "", "size": "_size", "bits": "_bits", "first.row": "_row"}
    for end in ("high", "low"):
        pairs = pairs.join(entities.select(*[F.col(c).alias(end + name) for c, name in about.items()]), end)
    close = pairs.where(_in_reach("high_size", "high_bits", "low_size", "low_bits"))
    close = stored(close.select("high", "low", "high_row", "low_row"), "close")
    wanted = stored(close.select(F.explode(F.array("high_row", "low_row")).alias("row")).distinct(), "wanted")
    wanted = wanted.where("row >= 0")  # true of all rows, but Spark builds the filter only from a side with a condition
    texts = docs.select("row", "text").join(wanted, "row").dropDuplicates(["row"])
    one, two = (texts.select(F.col("row").alias(f"{end}_row"), F.col("text").alias(f"{end}_text")) for end in ("high", "low"))
    both = close.join(one, "high_row").join(two, "low_row")
    return stored(both.where(_linked("high_text", "low_text")).select("high", "low"), "links", LOOKUP)


def _similar_size(a: str, b: str):
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _pair(a, b):
    return [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]


def _pairs_apart(placed: DataFrame, entities: DataFrame) -> DataFrame:
    """Pairs of entities in different groups that share enough prefix shingles.

    Shingles that few entities have are joined. A shingle that many have is
    compared tile by tile inside tasks, which leave out the pairs whose bitmaps
    already rule out a link, so the pairs of a large family are never written.
    """
    lists = placed.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("a"), F.max("group").alias("b"))
    apart = stored(placed.join(lists.where("a <> b").select("token", "n"), "token"), "apart")

    few = apart.where(F.col("n") <= LONG)
    other = few.select("token", *[F.col(c).alias(f"{c}2") for c in ("entity", "size", "shared", "group")])
    met = few.join(other, "token").where((F.col("group") < F.col("group2")) & _similar_size("size", "size2"))
    enough = met.groupBy("entity", "entity2").agg(F.count(F.lit(1)).alias("k"), F.min(F.least("shared", "shared2")).alias("need")).where("k >= need")

    many = apart.where(F.col("n") > LONG)
    held = many.groupBy("entity").agg(F.array_sort(F.collect_list("token")).alias("long_tokens"))
    prefix = placed.join(held, "entity").groupBy("entity").agg(F.array_sort(F.collect_list("token")).alias("tokens"), F.first("long_tokens").alias("long_tokens"))
    marked = entities.join(prefix, "entity").select("entity", "tokens", "long_tokens", "bits")
    tiles = F.ceil(F.col("n") / TILE)
    tiled = many.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("entity"), tiles))
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda o: F.struct(F.least("tile", o).alias("row_tile"), F.greatest("tile", o).alias("col_tile")))
    tiled = tiled.withColumn("t", F.explode(meets)).select("token", "entity", "size", "shared", "group", "tile", "t.*").join(marked, "entity")
    close = tiled.groupBy("token", "row_tile", "col_tile").applyInArrow(_close_pairs, "high long, low long")
    return enough.select(*_pair("entity", "entity2")).union(close).distinct()


def _close_pairs(members: pa.Table) -> pa.Table:
    """Pairs of one tile of a shingle's entities that may link, each at the first long list it shares."""
    col = lambda name: np.asarray(members.column(name).combine_chunks())
    entity, size, need, group, tile = map(col, ("entity", "size", "shared", "group", "tile"))
    token, cross = members.column("token")[0].as_py(), members.column("row_tile")[0] != members.column("col_tile")[0]
    bits = np.frombuffer(b"".join(members.column("bits").to_pylist()), np.uint64).reshape(len(entity), -1)
    tokens = [np.asarray(t.values) for t in members.column("tokens")]
    lists = [np.asarray(t.values) for t in members.column("long_tokens")]
    high, low = [], []
    for i in range(len(entity) - 1):
        j = np.arange(i + 1, len(entity))
        j = j[(group[j] != group[i]) & ((tile[j] != tile[i]) | (not cross))]
        differ = np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1)
        for k in j[may_link(size[i], size[j], differ)]:
            if np.intersect1d(lists[i], lists[k], assume_unique=True)[0] == token and len(
                np.intersect1d(tokens[i], tokens[k], assume_unique=True)
            ) >= min(need[i], need[k]):
                high.append(max(entity[i], entity[k]))
                low.append(min(entity[i], entity[k]))
    return pa.table({"high": pa.array(high, pa.int64()), "low": pa.array(low, pa.int64())})


def _with_row(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` written once, with a key of its own for every row in the column ``row``."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")


def _row_groups(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, first) of every row of (row, doc_id, text).

    Rows may share the number ``row``, which is not negative, if they are equal.
    ``first`` has the ``row`` and ``doc_id`` of the group's row of the smallest
    id; rows without id come last. It is null for a document without words.
    """
    spark = docs.sparkSession
    described = stored(docs.mapInArrow(_describe, "row long, doc_id long, n_shingles long, entity long, bits binary, block int, counts binary"), "shingles")
    rows = described.where("block is null").select("row", "doc_id", "n_shingles", "entity")
    blocks = described.where("block is not null").select("block", "counts").groupBy("block").applyInArrow(_add_up, "block int, counts binary").collect()
    counts = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.int32)
    for row in blocks:
        counts[row.block] = np.frombuffer(row.counts, np.int32)
    table = spark.sparkContext.broadcast(counts.ravel())

    total = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 3 // POSTINGS + 1)
    packed = docs.select("text").mapInArrow(_postings(table, buckets), "bucket int, tokens binary, docs binary, about binary")
    kinds = "token long, entity long, size long, shared long, lead long, lead_size long"
    shared = stored(packed.groupBy("bucket").applyInArrow(_shared(table), kinds), "postings")

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    named = rows.where("entity is not null").groupBy("entity").agg(F.min(order).alias("first"))
    sketches = described.where("bits is not null").select("entity", F.col("n_shingles").alias("size"), "bits").dropDuplicates(["entity"])
    entities = stored(named.join(sketches, "entity"), "entities")

    leads = shared.where("entity <> lead").where(_similar_size("size", "lead_size")).groupBy("entity", "lead").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("entity").orderBy(F.desc("n"), "lead")
    first = leads.withColumn("k", F.row_number().over(best)).where("k <= 2").select(*_pair("entity", "lead")).distinct()
    links = _verified(first, docs, entities)

    known = shared.join(components(links), F.col("entity") == F.col("node"), "left")
    placed = stored(known.select("token", "entity", "size", "shared", F.coalesce("component", "entity").alias("group")), "grouped")
    pairs = stored(_pairs_apart(placed, entities), "pairs")
    more = _verified(pairs, docs, entities)
    groups = components(links.union(more))
    members = entities.join(groups, F.col("entity") == F.col("node"), "left").select("entity", "first", F.coalesce("component", "entity").alias("group"))
    smallest = members.groupBy("group").agg(F.min("first").alias("first"))
    found = members.select("entity", "group").join(smallest, "group").select("entity", "first")
    return rows.join(found, "entity", "left").select("row", "doc_id", "n_shingles", "first")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of (doc_id, text).

    ``component_id`` is the smallest id in the document's group. A document
    without words has an empty set and a group of its own. Rows without id take
    part but name no group, unless all of it is without ids. ``docs`` is read
    several times.
    """
    found = _row_groups(docs.select(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("row"), "doc_id", "text"))
    return found.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents of the corpus folder ``root``."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group, that of the smallest id, all columns unchanged.

    Ids may be missing or repeated. A document without words is a group of its own.
    """
    row = free_name(docs, "_row")
    keyed = _with_row(docs, row)
    groups = _row_groups(keyed.select(F.col(row).alias("row"), "doc_id", "text"))
    kept = groups.where("first is null or first.row = row").select(F.col("row").alias(row))
    return keyed.join(kept, row, "left_semi").select(docs.columns)
