"""Find documents that hold passages of benchmark items, also edited ones.

Each item's word trigrams are its seeds. Where a document has a seed, however
frequent, the words around it are aligned with the item by Smith-Waterman: a
matching word scores 1, a changed, missing or added word costs 1. A copy is
reported when its best alignment scores at least half of the item's words.

The benchmark is the query set. It is read in blocks of a bounded number of
words, and every block is compared with all documents in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.storage import free_name
from presswork.llm.words import Words, split_words, text_slices, word_ngrams

SEED_WORDS = 3
SCORE = 0.5
BLOCK_WORDS = 1_000_000
PLACES = 1 << 20  # seeds' places in items that are looked at together
_MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()[]"))
_PAD = np.uint64(0)


def _plain_hashes(words: Words) -> np.ndarray:
    """Word hashes without the punctuation around the words."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        end -= _MARKS[words.data[end - 1]] & (end - start > 1)
        start += _MARKS[words.data[start]] & (end - start > 1)
    return Words(words.data, start, end, words.first).hashes()


@dataclass
class Block:
    """Benchmark items and where their seeds stand in them."""

    items: list
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted distinct hashes
    first: np.ndarray  # places of seed k: first[k]:first[k + 1]
    item: np.ndarray
    place: np.ndarray


def index_items(items: list, texts: pa.Array) -> Block:
    words = split_words(texts)
    hashes = _plain_hashes(words)
    grams, at = word_ngrams(words, hashes, SEED_WORDS)
    order = np.argsort(grams, kind="stable")
    seeds, first = np.unique(grams[order], return_index=True)
    item = words.text_of[at][order]
    return Block(items, np.split(hashes, words.first[1:-1]), seeds, np.append(first, len(grams)), item, at[order] - words.first[item])


def _find(seeds: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which grams are seeds, and which seeds they are."""
    if not len(seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(seeds, grams), len(seeds) - 1)
    hit = np.flatnonzero(seeds[at] == grams)
    return hit, at[hit]


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item row with its window row: score and last aligned word."""
    n = windows.shape[1]
    steps = np.arange(n + 1, dtype=np.int32)
    row = np.zeros((len(items), n + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        word = items[:, k : k + 1]
        same = (windows == word) & (word != _PAD)
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(same, 1, -1))
        row = np.maximum.accumulate(new + steps, axis=1) - steps  # words missing from the item
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        better = score > best
        best[better], end[better] = score[better], top[better] - 1
    return best, end


def _first_of_each(text: np.ndarray, item: np.ndarray, band: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first row of each text, item and band."""
    order = np.lexsort([begin, band, item, text])
    text, item, band, begin = (x[order] for x in (text, item, band, begin))
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
    return text[new], item[new], band[new], begin[new]


def find_copies(texts: pa.Array, block: Block, least: float = SCORE) -> tuple[np.ndarray, ...]:
    """Text, item, score and last word of the best copy of each item in each text."""
    words = split_words(texts)
    hashes = _plain_hashes(words)
    grams, at = word_ngrams(words, hashes, SEED_WORDS)
    hit, seed = _find(block.seeds, grams)
    at_hit = at[hit]
    times = block.first[seed + 1] - block.first[seed]
    sizes = np.array([len(w) for w in block.words], np.int64)
    text_of, found = words.text_of, []
    for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(times) // PLACES)) + 1):
        n = times[part]
        place = np.repeat(block.first[seed[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, at = block.item[place], np.repeat(at_hit[part], n)
        # one window for all seeds of an item that lie on about the same diagonal
        begin = at - block.place[place]
        found.append(_first_of_each(text_of[at], item, begin // (4 + sizes[item] // 4), begin))
    text, item, _, begin = _first_of_each(*map(np.concatenate, zip(*found, strict=True)))
    length = sizes[item]
    slack = 4 + length // 4
    low = np.maximum(begin - 2 * slack, words.first[text])
    high = np.minimum(begin + length + 2 * slack, words.first[text + 1])
    score, end = np.zeros(len(text)), np.zeros(len(text), np.int64)
    order, k = np.argsort(length, kind="stable"), 0
    while k < len(order):
        rows = order[k : k + max(1, 400_000 // int(2 * length[order[min(k + 255, len(order) - 1)]] + 16))][:256]
        width, tall = int((high - low)[rows].max()), int(length[rows].max())
        window, wanted = np.full((len(rows), width), _PAD), np.full((len(rows), tall), _PAD)
        for r, i in enumerate(rows):
            window[r, : high[i] - low[i]] = hashes[low[i] : high[i]]
            wanted[r, : length[i]] = block.words[item[i]]
        got, last = align(wanted, window)
        score[rows], end[rows] = got / length[rows], low[rows] + last - words.first[text[rows]]
        k += len(rows)
    order = np.lexsort([end, -score, item, text])
    top = np.ones(len(order), bool)
    top[1:] = (text[order][1:] != text[order][:-1]) | (item[order][1:] != item[order][:-1])
    top = order[top]
    top = top[score[top] >= least]
    return text[top], item[top], score[top], end[top]


def copies_in(text: Column | str, block: Block, spark: SparkSession, least: float = SCORE) -> Column:
    """An array of (item_id, score, last_word) for each text: the items that it holds copies of."""
    shared = spark.sparkContext.broadcast(block)
    kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())])

    @F.arrow_udf("array<struct<item_id: long, score: double, last_word: long>>")
    def search(texts: pa.Array) -> pa.Array:
        ids = np.array(shared.value.items, np.int64)
        counts, parts = [np.zeros(1, np.int64)], [[], [], []]
        for a, b in text_slices(texts):
            row, item, score, end = find_copies(texts[a:b], shared.value, least)
            counts.append(np.bincount(row, minlength=b - a))
            for p, v in zip(parts, (ids[item], score, end), strict=True):
                p.append(v)
        cols = [pa.array(np.concatenate(p) if p else np.zeros(0), t.type) for p, t in zip(parts, kind, strict=True)]
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), pa.StructArray.from_arrays(cols, fields=list(kind)))

    return search(text)


def item_blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The items of (item_id, text) with their seeds, in blocks of a bounded number of words.

    Items without id and items of fewer than three words are left out.
    """
    items, texts, held = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").orderBy("item_id").toLocalIterator():
        items.append(row.item_id)
        texts.append(row.text)
        held += len(row.text.split())
        if held >= BLOCK_WORDS:
            yield index_items(items, pa.array(texts, pa.string()))
            items, texts, held = [], [], 0
    if items:
        yield index_items(items, pa.array(texts, pa.string()))


def with_copies(docs: DataFrame, benchmark: DataFrame, column: str) -> DataFrame:
    """``docs`` with an array ``column`` of the benchmark items that each text holds copies of."""
    found = [copies_in("text", block, docs.sparkSession) for block in item_blocks(benchmark)]
    return docs.withColumn(column, F.concat(*found) if found else F.array().cast("array<struct<item_id: long, score: double, last_word: long>>"))


def without_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    found = free_name(docs, "_copies_found")
    return with_copies(docs, benchmark, found).where(F.size(found) == 0).drop(found)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document of the corpus folder ``root`` holds a copy of.

    ``last_word`` is the number of the copy's last word in the document.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_copies(docs, spark.read.parquet(f"{root}/benchmark.parquet"), "found")
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
