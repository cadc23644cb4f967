"""Cut passages that occur more than once out of a corpus, to the byte.

A byte goes if any string of ``SPAN`` bytes that covers it also starts somewhere
else. Strings are sorted into buckets the way a suffix array is built by bucket
pointers: a first bucket holds the strings that begin alike, and it is refined by
the identifiers of the buckets at later offsets. An identifier of 2n bytes is made
of two of n bytes, so each refinement reuses the one before. Identifiers depend
on the bytes alone, so tasks agree on them without a common sort.

Not every position is sorted. Each string is represented by one of its first
positions, that of the smallest identifier of ``FIRST`` bytes; equal strings have
the same. A whole block of strings shares such an anchor. It is settled at once if
what they have in common occurs nowhere else, or if all that they cover does. Only
the blocks between, at the edges of repeated passages, are split into smaller ones
down to single strings, and of blocks with equal content only one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.storage import stored
from presswork.llm.words import mix, text_bytes, text_slices

SPAN = 400
FIRST = 64
BLOCKS = (320, 20, 1)  # strings in a block, from the anchors' to single strings
PIECE = 1 << 17  # bytes that are sorted at a time

_PLACE = np.uint64((1 << 24) - 1)
_SPREAD = mix(np.arange(1, 257, dtype=np.uint64))


def refine(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets whose strings begin in one bucket and go on in another."""
    new = near * np.uint64(0x9E3779B97F4A7C15)
    new += far
    new ^= new >> np.uint64(31)
    return new


def identifiers(data: np.ndarray) -> np.ndarray:
    """For each position the bucket of the next ``FIRST`` bytes."""
    ids, known = _SPREAD[data], 1
    while known < FIRST:
        ids = refine(ids[:-known], ids[known:])
        known *= 2
    return ids


@dataclass
class Piece:
    """Some whole texts, or part of a long one with enough bytes around it."""

    row: int  # of the first text
    data: np.ndarray
    bounds: np.ndarray  # of the texts
    offset: int  # of the data in its text
    low: int
    high: int  # anchors from low to high belong to this piece

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, at, side="right") - 1

    def anchors(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each anchor with the first and the last string that it stands for."""
        least, n = (first & ~_PLACE) | np.arange(len(first), dtype=np.uint64), 1
        while n < BLOCKS[0]:
            step = min(n, BLOCKS[0] - n)
            least = np.minimum(least[:-step], least[step:])
            n += step
        end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        start = np.flatnonzero(end - np.arange(len(end)) >= SPAN)
        anchor = (least[start] & _PLACE).astype(np.int64)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = start[np.append(new, len(start))[1:] - 1]
        own = (anchor[new] >= self.low) & (anchor[new] < self.high)
        return anchor[new][own], start[new][own], last[own]

    def content(self, parts: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of what the ``size`` strings up to ``at`` have in common, and of all that they cover."""
        text = self.text_of(at)
        low, high = np.maximum(self.bounds[text], at - size + 1), np.minimum(self.bounds[text + 1], at + SPAN)
        return _name(parts, at, at, at - size + 1 + SPAN), _name(parts, at, low, high)


def _name(parts: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A name for the bytes from ``low`` to ``high`` and how they lie around ``at``."""
    name = ((at - low) * (1 << 20) + high - at).astype(np.uint64)
    for k in range(12):  # near enough to each other to cover every byte
        name = refine(name, parts[low + (high - low - FIRST) * k // 11])
    return mix(name)


def pieces(texts: pa.Array) -> Iterator[Piece]:
    for a, b in text_slices(texts, PIECE):
        data, bounds = text_bytes(texts[a:b])
        if len(data) <= 2 * PIECE:
            yield Piece(a, data, bounds, 0, 0, len(data))
            continue
        for low in range(0, len(data), PIECE):
            begin, end = max(0, low - 2 * BLOCKS[0]), min(len(data), low + PIECE + SPAN)
            yield Piece(a, data[begin:end], np.array([0, end - begin]), begin, low - begin, low - begin + PIECE)


_BLOCK = {"key": pa.int64(), "at": pa.int32(), "first": pa.int32(), "last": pa.int32(), "many": pa.bool_(), "core": pa.int64(), "whole": pa.int64()}
_BLOCK_TYPE = "key long, at int, first int, last int, many boolean, core long, whole long"


def _block_rows(piece: Piece, keys: pa.Array, parts: np.ndarray, size: int, at, first, last, many) -> pa.RecordBatch:
    text = piece.text_of(at)
    begin = piece.bounds[text] - piece.offset
    core, whole = piece.content(parts, at, size)
    cols = [keys.take(pa.array(text + piece.row)), at - begin, first - begin, last - begin, many, core.view(np.int64), whole.view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) if isinstance(c, np.ndarray) else c for c, k in zip(cols, _BLOCK.values(), strict=True)], list(_BLOCK))


def _first_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of strings around the anchors of (key, text)."""
    for batch in batches:
        for piece in pieces(batch.column(1)):
            if len(piece.data) >= SPAN:
                parts = identifiers(piece.data)
                at, first, last = piece.anchors(parts)
                yield _block_rows(piece, batch.column(0), parts, BLOCKS[0], at, first, last, np.zeros(len(at), bool))


def _smaller_blocks(before: int, size: int):
    """Blocks of ``size`` strings out of the listed blocks of (key, text, blocks)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                listed = batch.column(2)[piece.row : piece.row + len(piece.bounds) - 1]
                begin = piece.bounds[np.asarray(pc.list_parent_indices(listed))] - piece.offset
                at, first, last = (np.asarray(listed.flatten().field(c)) + begin for c in ("at", "first", "last"))
                many = np.asarray(listed.flatten().field("many").cast(pa.int8())).astype(bool)
                own = (at >= piece.low) & (at < piece.high)
                at = (at[own][:, None] - np.arange(0, before, size)).ravel()
                first, last, many = (np.repeat(x[own], before // size) for x in (first, last, many))
                first, last = np.maximum(first, at - size + 1), np.minimum(last, at)
                some = first <= last
                if some.any():
                    parts = identifiers(piece.data)
                    yield _block_rows(piece, batch.column(0), parts, size, at[some], first[some], last[some], many[some])

    return run


def _compared(blocks: DataFrame) -> DataFrame:
    """The blocks whose common bytes occur more than once, and what is known of each.

    ``repeated``: all that it covers also occurs elsewhere. ``split``: smaller
    blocks have to be compared, because blocks with the same common bytes go on
    differently; of those with equal content the blocks of one text stand for
    all, and count as ``many``.
    """
    times = F.sum(F.when(F.col("many"), 2).otherwise(1)).alias("times")
    cores = blocks.groupBy("core").agg(times, (F.min("whole") == F.max("whole")).alias("alike")).where(F.col("times") > 1)
    shared = stored(blocks.join(cores.select("core", "alike"), "core"), "shared")
    same = shared.where("alike").select("key", "at", "first", "last", F.lit(True).alias("many"), (~F.col("many")).alias("repeated"), F.lit(False).alias("split"))
    mixed = shared.where("not alike")
    wholes = mixed.groupBy("core", "whole").agg(times, F.min("key").alias("lead"))
    more = F.col("times") > 1
    split = ~more | (F.col("key") == F.col("lead"))
    mixed = mixed.join(wholes, ["core", "whole"]).select("key", "at", "first", "last", more.alias("many"), (more & ~F.col("many")).alias("repeated"), split.alias("split"))
    return stored(same.union(mixed).where("repeated or split"), "compared")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed spans out of the texts of (doc_id, text, spans)."""
    for batch in batches:
        for row in range(len(batch)):
            data = text_bytes(batch.column(1)[row : row + 1])[0]
            spans = batch.column(2)[row].values if batch.column(2)[row].is_valid else _NO_SPANS
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.maximum(np.asarray(spans.field("start")), 0), 1)
            np.add.at(change, np.minimum(np.asarray(spans.field("stop")), len(data)), -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            removed = [{"start": a, "stop": b} for a, b in edge.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + 1], pa.array([data[~gone].tobytes()]), pa.array([removed], _SPANS)], ["doc_id", "kept", "removed"])


_SPANS = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_NO_SPANS = pa.array([], _SPANS.value_type)
_CUT_TYPE = "doc_id long, kept binary, removed array<struct<start:bigint,stop:bigint>>"


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte of a string of 400 bytes that also starts elsewhere from all rows of (doc_id, text).

    Returns doc_id, the bytes ``kept`` (a cut may fall inside a character) and
    the ``removed`` spans in order. Strings may overlap and may repeat inside
    one text, but never cross texts. All copies of a passage go, the first
    included, so a row that is there twice loses all its strings. Texts shorter
    than 400 bytes stay whole; a null text counts as empty. Texts are told apart
    by a 64-bit fingerprint of id and text.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    blocks = stored(docs.select("key", "text").mapInArrow(_first_blocks, _BLOCK_TYPE), "blocks")
    spans, texts = None, docs.select("key", "text")
    for size, smaller in zip(BLOCKS, (*BLOCKS[1:], None), strict=True):
        compared = _compared(blocks)
        stop = F.col("at") + SPAN
        found = compared.where("repeated").select("key", F.struct((F.col("at") - size + 1).alias("start"), stop.alias("stop")).alias("span"))
        spans = found if spans is None else spans.union(found)
        if smaller:
            lists = compared.where("split").groupBy("key").agg(F.collect_set(F.struct("at", "first", "last", "many")).alias("blocks"))
            open_texts = stored(texts.join(lists, "key"), "open")
            blocks = stored(open_texts.select("key", "text", "blocks").mapInArrow(_smaller_blocks(size, smaller), _BLOCK_TYPE), "blocks")
            texts = open_texts.select("key", "text")  # what is still open lies in these
    lists = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    return docs.join(lists, "key", "left").select("doc_id", "text", "spans").mapInArrow(_cut, _CUT_TYPE)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document of the corpus folder ``root`` without its repeated passages."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    rows = found.select("doc_id", F.octet_length("kept").cast("long").alias("left"), gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    return rows.select("doc_id", (F.col("left") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
