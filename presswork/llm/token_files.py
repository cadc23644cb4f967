"""Token ids of documents in seekable zstandard files.

A file is a row of independent zstandard frames and ends with a seek table that
holds each frame's packed size, unpacked size and checksum (the public
zstandard seekable format, so other tools can unpack the files too). Frame 0 is
the index: the file's place in the order of files and its document ids. Every
further frame holds one document's ids as little-endian unsigned 32-bit
integers, so a reader unpacks the index and the requested documents only.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.storage import new_folder, stored
from presswork.llm.words import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FILE_IDS = 4 << 20  # a file is closed once it holds this many ids
CACHED_WORDS = 500_000
BETWEEN, TOGETHER = b"\x01", 1000  # what stands between new parts that are encoded together, and their number
ENCODED_BYTES = 8 << 20  # of text encoded at a time

# The last four bytes of a seekable file. Spark's text writer ends every row
# with a separator of the caller's choice; this one completes the file.
MAGIC = b"\xb1\xea\x92\x8f"
TABLE_MAGIC = 0x184D2A5E
CHECKSUMS = 0x80
# For each byte: 1 for ASCII letters and digits, 2 for ASCII symbols.
_KIND = np.array([0 if not 32 < b < 127 else 1 if chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_ACCENT = re.compile(rb"[\xcc\xcd]")  # begins every combining accent in UTF-8
_ENTRY, _FOOT = struct.Struct("<III"), struct.Struct("<IB4s")


class DamagedFrame(ValueError):
    """A frame whose checksum does not match its content."""


def pack_frames(parts: list[bytes]) -> bytes:
    """A whole seekable file of one frame for each part."""
    packer = zstandard.ZstdCompressor(level=3)
    frames = [packer.compress(p) for p in parts]
    table = b"".join(_ENTRY.pack(len(f), len(p), xxhash.xxh64_intdigest(p) & 0xFFFFFFFF) for f, p in zip(frames, parts, strict=True))
    table += _FOOT.pack(len(parts), CHECKSUMS, MAGIC)
    return b"".join([*frames, struct.pack("<II", TABLE_MAGIC, len(table)), table])


class FrameReader:
    """Random access to the frames of one seekable file."""

    def __init__(self, content: bytes):
        count, _, magic = _FOOT.unpack_from(content, len(content) - _FOOT.size)
        if magic != MAGIC:
            raise DamagedFrame("the seek table is missing")
        entries = np.frombuffer(content, "<u4", 3 * count, len(content) - _FOOT.size - _ENTRY.size * count).reshape(-1, 3)
        self.content, self.entries = content, entries
        self.starts = np.concatenate([[0], np.cumsum(entries[:, 0], dtype=np.int64)])
        self._unpacker = zstandard.ZstdDecompressor()

    def frame(self, k: int) -> bytes:
        part = self._unpacker.decompress(self.content[self.starts[k] : self.starts[k + 1]])
        if xxhash.xxh64_intdigest(part) & 0xFFFFFFFF != self.entries[k, 2]:
            raise DamagedFrame(f"frame {k} does not match its checksum")
        return part


def pack_documents(place: tuple[int, int], doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    index = [*place, *(x is not None for x in doc_ids), *(x or 0 for x in doc_ids)]
    return pack_frames([np.array(index, "<i8").tobytes(), *ids])


def document_index(reader: FrameReader) -> tuple[tuple[int, int], list[int | None]]:
    """The file's place and its document ids; document ``i`` is frame ``i + 1``."""
    index = np.frombuffer(reader.frame(0), "<i8").tolist()
    n = (len(index) - 2) // 2
    return (index[0], index[1]), [x if known else None for known, x in zip(index[2 : 2 + n], index[2 + n :], strict=True)]


class WordEncoder:
    """Encode texts part by part with a tokenizer that ignores case and never joins parts.

    A part ends at white space and where a symbol follows a letter or a digit,
    so a word is the same part in any case and with any punctuation after it.
    Texts repeat their parts: the different ones of many texts are found first,
    and the ids of recent ones are kept. Of new parts, those of small letters go
    to the tokenizer's model as they are. The others are encoded many at a time,
    with a control character between them whose id shows where each one ends.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = np.uint32(end_id).tobytes()
        self.between = self.tokenizer.encode(BETWEEN.decode(), add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}

    def spaced(self, text: str | None) -> bytes:
        """The text with white space between all of its parts."""
        raw = (text or "").encode()
        low = raw.lower()
        if any(s in low for s in self.special):  # these are found as they are written, symbols and case included
            return raw
        if _ACCENT.search(raw):  # an accent of its own may join a small letter but not its capital
            low = raw
        data = np.frombuffer(low, np.uint8)
        kind = _KIND[data]
        return np.insert(data, np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2)) + 1, 32).tobytes()

    def _learn(self, parts: list[bytes]) -> None:
        """Add the ids of new parts to the known ones."""
        letters, others = [], []
        for p in parts:
            (letters if p.isalpha() and p.islower() else others).append(p)
        tokens = list(map(self.tokenizer.model.tokenize, map(bytes.decode, letters)))
        ends = np.cumsum([0, *map(len, tokens)])
        self._keep(letters, np.array([t.id for found in tokens for t in found], "<u4"), ends[:-1], ends[1:])

        plain = [p for p in others if BETWEEN not in p]
        groups = [plain[k : k + TOGETHER] for k in range(0, len(plain), TOGETHER)] + [[p] for p in others if BETWEEN in p]
        joined = [(b" %b " % BETWEEN).join(g).decode() for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            cuts = np.flatnonzero(ids == self.between[0]) if len(group) > 1 else np.zeros(0, np.int64)
            self._keep(group, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))

    def _keep(self, parts: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        self.known.update((p, raw[a:b]) for p, a, b in zip(parts, (4 * starts).tolist(), (4 * ends).tolist(), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids and the end id, as bytes."""
        spaced = [self.spaced(t) for t in texts]
        bounds = np.cumsum([0, *map(len, spaced)], dtype=np.int64)
        column = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(b"".join(spaced)))
        split = pc.ascii_split_whitespace(column)
        parts = split.flatten().dictionary_encode()
        distinct = parts.dictionary.cast(pa.large_binary()).to_pylist()
        new = [p for p in distinct if p and p not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {p: self.known[p] for p in distinct if p in self.known}
        self._learn(new)

        ids = [self.known[p] if p else b"" for p in distinct]
        size = np.array([len(i) // 4 for i in ids], np.int64)
        at = np.asarray(parts.indices)
        n = size[at]
        after = np.cumsum(n)
        first = (np.cumsum(size) - size)[at] - (after - n)
        flat = np.frombuffer(b"".join(ids), "<u4")[np.repeat(first, n) + np.arange(n.sum())]
        cuts = np.append(0, after)[np.asarray(split.offsets)]
        return [flat[a:b].tobytes() + self.end for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that all tasks of a worker process share, with the words it knows."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, file_ids: int = FILE_IDS) -> None:
    """Encode the texts of (doc_id, text) and write them to ``path`` in ascending order of id.

    Null ids come first; a null text has the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, n = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for a, b in text_slices(batch.column(1), ENCODED_BYTES):
                piece = batch.slice(a, b - a)
                doc_ids += piece.column(0).to_pylist()
                ids += (new := encoder.encode(piece.column(1).to_pylist()))
                held += sum(map(len, new)) // 4
                if held >= file_ids:
                    yield _row(pack_documents((part, n), doc_ids, ids))
                    doc_ids, ids, held, n = [], [], 0, n + 1
        if doc_ids:
            yield _row(pack_documents((part, n), doc_ids, ids))

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    packed = rows.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
    end = {"lineSep": MAGIC.decode("latin-1"), "encoding": "ISO-8859-1"}
    packed.write.options(maxRecordsPerFile=1, **end).text(path)


def _row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content.removesuffix(MAGIC)], pa.binary())], ["value"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its file's place, its number in the file, id, ids' count and checksum."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                reader = FrameReader(content.as_py())
                (part, n), doc_ids = document_index(reader)
                frames = [reader.frame(k + 1) for k in range(len(doc_ids))]
                cols = [[part] * len(frames), [n] * len(frames), range(len(frames)), doc_ids]
                cols += [[len(f) // 4 for f in frames], [zlib.crc32(f) for f in frames]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols], names)

    names = ["part", "file", "number", "doc_id", "n_tokens", "ids_crc32"]
    found = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return found.mapInArrow(documents, ", ".join(f"{c} long" for c in names))


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents of the corpus folder ``root`` and describe what they hold.

    ``start`` is the number of ids of all documents before. The tokenizer's
    folder defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = new_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_json, path)
    rows = stored(read_token_files(spark, path), "token-index")
    sizes = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part", "file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(starts, ["part", "file"])
    return placed.select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
