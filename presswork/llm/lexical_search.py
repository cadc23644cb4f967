"""Exact top-k lexical search of a query table over all documents.

Every document is a sparse vector of term impacts, every item a set of terms,
and a score is the sum of the impacts of the item's terms. A task sorts its
vectors by length and cuts them into buckets. By the Cauchy-Schwarz inequality a
bucket whose longest vector is too short for an item's current tenth score is
skipped, with all that follow. Inside a bucket the impacts of the item's rarest
terms are added up, the rest is bounded by what length the vector has left, and
only documents that can still reach the tenth score are scored, in integers.

Nothing is approximate: the bounds only leave out documents that cannot enter
the result. Only the terms of the items matter, so vectors hold no others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.storage import stored
from presswork.llm.words import text_slices

TERM_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP = 10
ITEM_BYTES = 4 << 20  # items are searched in blocks of about this much text
ENTRIES = 4 << 20  # impacts that a task holds at a time
BUCKET = 1024  # documents
FOCUS = 8  # terms of an item that are added up before the rest is bounded


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in lower case (A-Z only), and the text of each."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), TERM_BREAK)
    solid = pc.not_equal(pc.binary_length(parts.flatten()), 0)
    return parts.flatten().filter(solid), np.asarray(pc.list_parent_indices(parts).filter(solid))


@dataclass
class Items:
    """A block of items: their ids, the terms that occur in any, and each item's term numbers."""

    ids: list[int | None]
    vocabulary: list[str]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        texts = table.column("text").combine_chunks()
        terms, item = split_terms(texts)
        coded = pc.dictionary_encode(terms)
        pairs = np.unique(np.stack([item, np.asarray(coded.indices)], axis=1), axis=0)
        cuts = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        own = [pairs[a:b, 1] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return cls(table.column("item_id").to_pylist(), coded.dictionary.to_pylist(), own)


def _vectors(items):
    """Each document's id, number of terms, and the item terms in it with how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(items.value.vocabulary, pa.string())
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                terms, doc = split_terms(batch.column(1)[a:b])
                place = pc.index_in(terms, value_set=known)
                hit = np.asarray(place.is_valid())
                pairs, often = np.unique(doc[hit].astype(np.int64) * len(known) + np.asarray(place.drop_null()), return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(b - a + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (pairs % max(len(known), 1), often)]
                n = pa.array(np.bincount(doc, minlength=b - a), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], n, *lists], ["doc_id", "n", "terms", "often"])

    return run


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start[i] .. start[i] + size[i] - 1 of all i in a row."""
    return np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())


class Search:
    """The best documents of each item among all vectors that were added."""

    def __init__(self, items: Items, weight: np.ndarray, documents: int, length: int):
        self.weight, self.documents, self.length = weight, documents, length
        self.terms = [t[np.argsort(-weight[t], kind="stable")] for t in items.terms]
        none = np.zeros(0, np.int64)
        self.best = [(none, none.astype(bool), none)] * len(items.terms)  # score, whether without id, id
        self.least = np.ones(len(items.terms), np.int64)  # score from which a document still counts

    def add(self, ids: pa.Array, n: np.ndarray, size: np.ndarray, term: np.ndarray, often: np.ndarray) -> None:
        """Search documents with these ids, numbers of terms and vectors (``size`` entries each)."""
        m = np.repeat(10 + 90 * n * self.documents // self.length, size)
        impact = self.weight[term] * (1_000_000_000 * often // (1000 * often + 8 * m))
        doc = np.repeat(np.arange(len(n)), size)
        square = np.bincount(doc, impact.astype(float) ** 2, len(n))
        order = np.argsort(-square, kind="stable")
        order = order[square[order] > 0]
        first = np.cumsum(size) - size
        unnamed, ids = np.asarray(ids.is_null()), np.asarray(ids.fill_null(0))
        for at in range(0, len(order), BUCKET):
            docs = order[at : at + BUCKET]
            entry = _runs(first[docs], size[docs])
            self._bucket(unnamed[docs], ids[docs], square[docs], size[docs], term[entry], impact[entry])

    def _bucket(self, unnamed, ids, square, size, term, impact) -> None:
        by_term = np.argsort(term, kind="stable")
        holder = np.repeat(np.arange(len(size)), size)[by_term]
        cuts = np.searchsorted(term[by_term], np.arange(len(self.weight) + 1))
        listed, first, wanted = impact[by_term], np.cumsum(size) - size, np.zeros(len(self.weight), bool)
        longest = math.sqrt(square[0])
        for i, terms in enumerate(self.terms):
            if not self._reaches(math.sqrt(len(terms)) * longest, i):
                continue
            known, left = np.zeros(len(size)), square.copy()
            for t in terms[:FOCUS]:
                held, x = holder[cuts[t] : cuts[t + 1]], listed[cuts[t] : cuts[t + 1]].astype(float)
                known[held] += x
                left[held] -= x * x
            rest = math.sqrt(max(len(terms) - FOCUS, 0))
            docs = np.flatnonzero(self._reaches(known + rest * np.sqrt(np.maximum(left, 0)), i))
            if len(docs):
                wanted[terms] = True
                entry = _runs(first[docs], size[docs])
                score = np.add.reduceat(np.where(wanted[term[entry]], impact[entry], 0), np.cumsum(size[docs]) - size[docs])
                wanted[terms] = False
                self._keep(i, score, unnamed[docs], ids[docs])

    def _reaches(self, bound, item: int):
        """Whether a score of at most ``bound``, up to rounding, can count."""
        return bound * (1 + 1e-9) + 1 >= self.least[item]

    def _keep(self, item: int, *found: np.ndarray) -> None:
        good = found[0] >= self.least[item]
        if good.any():
            score, unnamed, ids = (np.append(old, new[good]) for old, new in zip(self.best[item], found, strict=True))
            top = np.lexsort([ids, unnamed, -score])[:TOP]
            self.best[item] = score[top], unnamed[top], ids[top]
            if len(top) == TOP:
                self.least[item] = score[top[-1]]


def _search(items, weight: np.ndarray, documents: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(items.value, weight, documents, length)
        for batch in batches:
            size = np.asarray(pc.list_value_length(batch.column(2))).astype(np.int64)
            ends = np.cumsum(size)
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] - size[at] + ENTRIES, side="right")))
                part = batch.slice(at, to - at)
                term, often = (np.asarray(part.column(c).flatten()).astype(np.int64) for c in (2, 3))
                search.add(part.column(0), np.asarray(part.column(1)), size[at:to], term, often)
                at = to
        for i, (score, unnamed, ids) in enumerate(search.best):
            n = len(score)
            cols = [pa.array([i] * n, pa.int32()), pa.array([items.value.ids[i]] * n, pa.int64()), pa.array(ids, pa.int64(), mask=unnamed), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(cols, ["item", "item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, table: pa.Table) -> DataFrame:
    spark, found = docs.sparkSession, Items.of(table)
    items = spark.sparkContext.broadcast(found)
    vectors = stored(docs.select("doc_id", "text").mapInArrow(_vectors(items), "doc_id long, n long, terms array<int>, often array<int>"), "vectors")
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(found.vocabulary), np.int64)
    for row in holding:
        weight[row.term] = term_weight(documents, row["count"])
    best = vectors.where(F.size("terms") > 0).mapInArrow(_search(items, weight, documents, length), "item int, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ten best documents of (doc_id, text) for each item of (item_id, text).

    Documents with equal scores are ranked by ascending id, those without id
    last. Texts that are null or hold no term match nothing. Repeated rows of
    ``items`` are one item; repeated documents are ranked one by one. Items are
    searched in blocks of bounded size, however many there are.
    """
    items = items.select("item_id", "text").distinct()
    held = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = held // ITEM_BYTES + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(number == b).toArrow()) for b in range(blocks)]
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of the corpus folder ``root`` for each item of its benchmark."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
