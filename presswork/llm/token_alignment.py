"""Align the tokens that two tokenizers make of the same documents.

Each text is encoded whole by a byte-level tokenizer (A) and by one that marks
spaces in its pieces (B); parts that texts of one task share are encoded once. Where tokens of both end at the same byte and the next
token of both begins with a space, the document is cut into windows, mostly of
one word. Texts repeat their words, so the alignment of a window is worked out
once and found again by its token ids.

An aligned pair of ids counts by the number of documents that hold it. Each
document's links are kept in packed form between the two passes, and the counts
are looked up in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from presswork.llm.storage import stored
from presswork.llm.words import text_bytes, text_slices

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
CACHED = 500_000  # windows that a worker remembers
SLICE = 8 << 20  # bytes of text that are encoded together
PAIRS = 4 << 20  # counts of id pairs that are broadcast at a time
DOCUMENTS = 500  # whose links are unpacked at a time

# How byte-level tokenizers of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space: single bytes, two-byte characters, and the first two bytes of
# three-byte ones (with some punctuation, which only makes a part longer).
_WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_WHITE_PAIRS, _WHITE_LEADS = [0xC285, 0xC2A0], [0xE19A, 0xE280, 0xE281, 0xE380]


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def spell_byte_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer, whose ids have to be in the order of its merges."""
    model, symbols = json.loads(tokenizer_json)["model"], byte_of_symbol()
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in symbols for c in token):
            spelled[i] = bytes(map(symbols.__getitem__, token))
    return spelled


def spell_pieces(pieces) -> list[bytes]:
    """The bytes of each id of a piece tokenizer."""
    named = [(i, pieces.id_to_piece(i)) for i in range(pieces.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in named]


class Windows(dict):
    """Numbers of the windows met so far, by their ids; a new window is aligned when it is first asked for."""

    def __init__(self, size_a: np.ndarray, size_b: np.ndarray):
        super().__init__()
        self.sizes = size_a.tolist(), size_b.tolist()
        self.text: list[str] = []
        self.groups, self.links, self.pairs = array("q"), array("q"), array("q")

    def __missing__(self, ids: tuple[bytes, bytes]) -> int:
        a, b = (iter(np.frombuffer(x, "<u4").tolist()) for x in ids)
        groups, links = self._align(a, b)
        self.text.append(";".join(groups))
        self.groups.append(len(groups))
        self.links.append(len(links))
        self.pairs.extend(links)
        self[ids] = len(self.text) - 1
        return self[ids]

    def _align(self, a: Iterator[int], b: Iterator[int]) -> tuple[list[str], list[int]]:
        """The groups between shared ends as text, and the pairs of overlapping ids as a * (number of b ids) + b."""
        size_a, size_b = self.sizes
        groups, links, end_a, end_b = [], [], 0, 0
        for x in a:  # every turn begins after a shared end
            y = next(b)
            text_a, text_b, end_a, end_b = str(x), str(y), size_a[x], size_b[y]
            links.append(x * len(size_b) + y)
            while end_a != end_b:
                if end_a < end_b:
                    x = next(a)
                    text_a, end_a = f"{text_a},{x}", end_a + size_a[x]
                else:
                    y = next(b)
                    text_b, end_b = f"{text_b},{y}", end_b + size_b[y]
                links.append(x * len(size_b) + y)
            groups.append(f"{text_a}|{text_b}")
        return groups, links


class Aligner:
    """Both tokenizers, with the windows that a worker has met."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.spelled = spell_byte_tokens(byte_tokenizer), spell_pieces(self.b)
        ranks = {token: i for i, token in enumerate(self.spelled[0]) if token}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = [np.array([len(t) for t in s]) for s in self.spelled]
        self.spaced = [np.array([t.startswith(b" ") for t in s]) for s in self.spelled]
        self.windows = Windows(*self.size)

    def encode(self, parts: list[str]) -> list[tuple[int, list[int], list[int]]]:
        """The ids of parts in a row, as (number of parts, a ids, b ids); none for a part that an id list does not give back."""
        text = "".join(parts)
        ids = self.a.encode_ordinary(text), self.b.encode(text[1:])
        if all(b"".join(map(s.__getitem__, x)) == text.encode() for s, x in zip(self.spelled, ids, strict=True)):
            return [(len(parts), *ids)]
        half = len(parts) // 2
        return self.encode(parts[:half]) + self.encode(parts[half:]) if half else [(1, [], [])]

    def documents(self, texts: pa.Array) -> Iterator[tuple]:
        """Each text's numbers of a and b tokens, groups and links, its groups' digest and its packed links."""
        if len(self.windows) > CACHED:
            self.windows = Windows(*self.size)
        parts, first = split_parts(texts)
        coded = parts.dictionary_encode()
        code, known = np.asarray(coded.indices), coded.dictionary.to_pylist()
        last = np.array([p[-1].isspace() for p in known], bool)  # white space would join the next part's
        order = np.argsort(last, kind="stable")
        bodies = self.encode([known[i] for i in order[: len(known) - last.sum()]]) if not last.all() else []
        bodies += [e for i in order[len(known) - last.sum() :] for e in self.encode([known[i]])]
        length = np.array([len(p.encode()) for p in known])[order]
        window, begin, tokens = self._windows(bodies, length)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        code = place[code]
        groups, links, pairs = (np.array(x) for x in (self.windows.groups, self.windows.links, self.windows.pairs))
        starts, size = np.cumsum(links) - links, np.diff(begin)
        for i, empty in enumerate(np.asarray(pc.equal(pc.binary_length(pc.fill_null(texts, "")), 0)).tolist()):
            own = code[first[i] : first[i + 1]]
            if empty or not size[own].all():
                yield 0, 0, 0, 0, "", None
                continue
            own, (n_a, n_b) = window[runs(begin[own], size[own])], tokens[:, own].sum(axis=1).tolist()
            text = ";".join(map(self.windows.text.__getitem__, own.tolist()))
            kind, often = np.unique(own, return_counts=True)
            linked, at = np.unique(pairs[runs(starts[kind], links[kind])], return_inverse=True)
            times = np.bincount(at, np.repeat(often, links[kind])).astype(np.int64)
            yield n_a, n_b, int(groups[own].sum()), int(times.sum()), hashlib.sha256(text.encode()).hexdigest(), pack_links(linked, times)

    def _windows(self, bodies: list[tuple[int, list[int], list[int]]], length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows of all parts in a row, where each part's begin, and each part's numbers of tokens."""
        held = np.repeat([bool(a) for _, a, _ in bodies], [n for n, *_ in bodies])
        stop = np.cumsum(length * held)
        ids = [np.fromiter(chain.from_iterable(b[k] for b in bodies), "<u4") for k in (1, 2)]
        if not len(ids[0]):
            return np.zeros(0, np.int64), np.zeros(len(length) + 1, np.int64), np.zeros((2, len(length)), np.int64)
        ends = [np.cumsum(size[x]) for size, x in zip(self.size, ids, strict=True)]
        anchors = [e[:-1][spaced[x[1:]]] for e, spaced, x in zip(ends, self.spaced, ids, strict=True)]
        shared = np.append(np.intersect1d(*anchors, assume_unique=True), ends[0][-1])
        cuts = [np.append(0, np.searchsorted(e, shared) + 1) for e in ends]
        own = []
        for x, c in zip(ids, cuts, strict=True):
            packed, at = x.tobytes(), (4 * c).tolist()
            own.append([packed[i:j] for i, j in zip(at[:-1], at[1:], strict=True)])
        numbers = np.fromiter(map(self.windows.__getitem__, zip(*own, strict=True)), np.int64)
        begin = np.append(0, np.searchsorted(shared, stop, side="right"))
        tokens = np.diff([np.append(0, np.searchsorted(e, stop, side="right")) for e in ends], axis=1)
        return numbers, begin, tokens


def split_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A space and each text, cut before every space that neither tokenizer joins to the character before.

    Those are the spaces after anything but white space, except at a text's end.
    Encoding the parts gives the ids of the whole.
    """
    data, bounds = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    white = _WHITE[data]
    lead = data[:-1].astype(np.int64) << 8 | data[1:]
    white[1:] |= np.isin(lead, _WHITE_PAIRS)
    white[2:] |= np.isin(lead[:-1], _WHITE_LEADS)
    cut = np.append(False, (data[1:] == 32) & ~white[:-1])
    cut[bounds[1:] - 1] = False
    cut[bounds[:-1]] = True
    offsets = np.append(np.flatnonzero(cut), len(data))
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return parts, np.searchsorted(offsets, bounds)


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start[i] .. start[i] + size[i] - 1 of all i in a row."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def pack_links(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending id pairs and how often each is linked, in few bytes."""
    return zstandard.compress(np.concatenate([np.diff(pairs, prepend=0), times]).astype("<i8").tobytes(), 1)


def unpack_links(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs and times of several documents, and the document of each."""
    parts = [np.frombuffer(zstandard.decompress(p.as_py()) if p.is_valid else b"", "<i8").reshape(2, -1) for p in packed]
    doc = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    return np.concatenate([np.cumsum(p[0]) for p in parts]), np.concatenate([p[1] for p in parts]), doc


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The aligner that all tasks of a worker process share."""
    return Aligner(byte_tokenizer, piece_model)


_KINDS = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary()}
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
_COUNTED = _ALIGNED + ", n_best long, count_sum long"


def _align(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = aligner(*models.value)
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE):
                found = zip(*worker.documents(batch.column(1)[a:b]), strict=True)
                cols = [pa.array(c, k) for c, k in zip(found, list(_KINDS.values())[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *cols], list(_KINDS))

    return run


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS):
            yield batch.slice(at, DOCUMENTS)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of some documents hold each pair."""
    for part in _slices(batches):
        pairs, docs = np.unique(unpack_links(part.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])


def _look_up(table):
    """Add what the links whose pairs are in the table contribute."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = table.value
        for part in _slices(batches):
            pairs, times, doc = unpack_links(part.column("links"))
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0)
            total = np.zeros((2, len(part)), np.int64)
            np.add.at(total[0], doc, times * best[at])
            np.add.at(total[1], doc, times * docs[at])
            sums = [pa.array(np.asarray(part.column(c)) + t) for c, t in zip(("n_best", "count_sum"), total, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], *sums], part.schema.names)

    return run


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers align in every row of (doc_id, text).

    Returns doc_id, the numbers of tokens (``n_a``, ``n_b``), of smallest groups
    between shared ends and of overlapping token pairs (``n_links``);
    ``n_best``, the links whose id pair is in as many documents as any pair of
    its A id; ``count_sum``, the documents that hold each link's pair, added up;
    and a digest of the groups. Texts that are null or empty, or that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an
    empty digest. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((byte_tokenizer, piece_model))
    rows = stored(docs.select("doc_id", "text").mapInArrow(_align(models), _ALIGNED), "aligned")
    counts = rows.where("links is not null").select("links").mapInArrow(_holders, "pair long, docs long")
    pieces = SentencePieceProcessor(model_proto=piece_model).vocab_size()
    counts = counts.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pair div {pieces}"))
    most = F.max("docs").over(Window.partitionBy("a"))
    counts = stored(counts.select("pair", "docs", (F.col("docs") == most).alias("best")), "pairs")
    blocks = counts.count() // PAIRS + 1
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for b in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == b).toArrow().sort_by("pair")
        if len(block):
            table = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in block.columns))
            rows = rows.mapInArrow(_look_up(table), _COUNTED)
            rows = stored(rows, "aligned") if b + 1 < blocks else rows
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the two tokenizers on all documents of the corpus folder ``root``.

    The tokenizers' folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as f:
        byte_tokenizer = f.read()
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as f:
        piece_model = f.read()
    return aligned(spark.read.parquet(f"{root}/documents.parquet"), byte_tokenizer, piece_model)
