"""Score texts with a probabilistic suffix tree.

The tree predicts the next byte of a text from up to five bytes before it,
across the ends of words; at a text's end it predicts the end. A context is a
state of the tree if it occurs a few times and its next-byte distribution
diverges from that of the longest shorter state. Every byte is scored by the
longest state that ends where it stands; bytes that a state has not seen get
their share from the shorter one. A text's score is the probability of its
words in lower case with one space between them, learned and new words alike.

The base line is a unigram count of words, in which all new words are one symbol.

Neither the tree nor the vocabulary is held in one place. Both are tables cut
into buckets, the tree by the last two bytes of the context, so that a state and
the shorter ones it builds on meet in one bucket. Blocks of texts ask the
buckets for their distinct words and steps and get the counts and scores back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.language import fold
from presswork.llm.storage import stored
from presswork.llm.words import mix, split_words, text_slices

DEPTH = 5
LEAST = 4  # occurrences of a context, for it to become a state
DIVERGENCE = 12.0  # nats that a state has to save over the shorter one
PRIOR = 4.0  # weight of the shorter state's distribution
BLOCK_BYTES = 6 << 20
END = 0  # the symbol for the end of a text; in a context, its start
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(8)], np.uint64)


def pack(values: np.ndarray) -> bytes:
    """The values compressed byte by byte: first the lowest byte of each, then the next.

    Neighbours in a sorted or counted column share their high bytes, which take
    next to no room this way.
    """
    columns = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(columns.tobytes())


def unpack(packed: bytes, kind) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(columns.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and the number of each key among them."""
    coded = pa.array(keys).dictionary_encode()
    found = np.asarray(coded.dictionary)
    order = np.argsort(found)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return found[order], rank[np.asarray(coded.indices)]


@dataclass
class Contents:
    """The distinct words and steps of a block of texts and where they occur.

    A step is a byte with the bytes before it: the byte itself is the lowest of
    the number, the nearest one before it the next.
    """

    words: np.ndarray  # hashes, ascending
    word: np.ndarray  # of each token
    word_text: np.ndarray
    steps: np.ndarray  # ascending
    step: np.ndarray  # of each byte and each text's end
    step_text: np.ndarray


def contents(texts: pa.Array) -> Contents:
    w = split_words(texts)
    word_text, data = w.text_of, np.maximum(w.data, 1)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[w.start] += 1
    edges[w.end] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) > 0
    space = w.start[1:][word_text[1:] == word_text[:-1]] - 1
    kept[space], data[space] = True, 32
    size = np.bincount(word_text, w.end - w.start, len(texts)).astype(np.int64) + np.maximum(w.counts - 1, 0)
    symbols = np.insert(data[kept], np.cumsum(size), END)
    words = _distinct(w.hashes())
    del w, data, edges, kept, space  # a block's steps take many times the memory of its texts
    steps, inside = symbols.astype(np.uint64), np.ones(len(symbols), bool)
    for k in range(1, DEPTH + 1):
        before = np.zeros_like(symbols)
        before[k:] = symbols[:-k]
        inside &= before != END
        steps.view(np.uint8).reshape(-1, 8)[:, k] = before * inside
    return Contents(*words, word_text, *_distinct(steps), np.repeat(np.arange(len(texts), dtype=np.int32), size + 1))


@dataclass
class SuffixTree:
    """By context length: the states, the log weight they pass on, and their known next bytes."""

    states: list[np.ndarray]
    rest: list[np.ndarray]
    known: list[np.ndarray]  # state number x 256 + symbol, ascending
    log_p: list[np.ndarray]

    def score(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after its context."""
        out, open_ = np.zeros(len(symbol)), np.arange(len(symbol))
        for k in range(len(self.states) - 1, -1, -1):
            states = self.states[k]
            if not len(states) or not len(open_):
                continue
            key = context[open_] & _MASK[k]
            state = np.minimum(np.searchsorted(states, key), len(states) - 1)
            on = states[state] == key
            want = state.astype(np.int64) * 256 + symbol[open_].astype(np.int64)
            at = np.minimum(np.searchsorted(self.known[k], want), len(self.known[k]) - 1)
            found = on & (self.known[k][at] == want)
            out[open_[found]] += self.log_p[k][at[found]]
            passed = on & ~found
            out[open_[passed]] += self.rest[k][state[passed]]
            open_ = open_[~found]
        out[open_] -= np.log10(257)  # never seen anywhere: any of the bytes or the end
        return out


def grow_tree(contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> SuffixTree:
    """Build the tree from (context, symbol, count) of each length, shortest first, sorted by context and symbol."""
    tree = SuffixTree([], [], [], [])
    for k, (context, symbol, count) in enumerate(contexts):
        states, first = np.unique(context, return_index=True)
        state = np.repeat(np.arange(len(states)), np.diff(np.append(first, len(context))))
        total = np.bincount(state, count, len(states))
        if k:
            shorter = 10 ** tree.score(context & _MASK[k - 1], symbol)
        else:
            shorter = np.full(len(symbol), 1 / 257)
        p = (count + PRIOR * shorter) / (total[state] + PRIOR)
        saved = np.bincount(state, count * np.log(p / shorter), len(states))
        keep = (saved > DIVERGENCE) | (k == 0)
        number = np.cumsum(keep) - 1
        on = keep[state]
        tree.states.append(states[keep])
        tree.rest.append(np.log10(PRIOR / (total[keep] + PRIOR)))
        tree.known.append(number[state[on]] * 256 + symbol[on].astype(np.int64))
        tree.log_p.append(np.log10(p[on]))
    return tree

def count_contexts(steps: np.ndarray, counts: np.ndarray, length: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, symbol, count) of the contexts of one length that occur at least ``least`` times, sorted."""
    if length > 1:  # the text has begun by then
        real = (steps >> np.uint64(8 * (length - 1))) & np.uint64(255) != 0
        steps, counts = steps[real], counts[real]
    key, inverse = np.unique(steps & _MASK[length + 1], return_inverse=True)
    n = np.bincount(inverse, counts, len(key))
    _, state = np.unique(key >> np.uint64(8), return_inverse=True)
    often = np.bincount(state, n)[state] >= least if len(key) else np.zeros(0, bool)
    return key[often] >> np.uint64(8), key[often] & np.uint64(255), n[often]


def _step_buckets(steps: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each step, by the last two bytes of its context."""
    return (mix((steps >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(buckets)).astype(np.int64)


def _word_buckets(words: np.ndarray, buckets: int) -> np.ndarray:
    return (words % np.uint64(buckets)).astype(np.int64)


_ASKED = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("texts", pa.binary())])


def _ask(buckets: int):
    """A row with each block's texts, and its distinct words and steps with their learned counts for every bucket.

    Words go to the first ``buckets`` buckets, steps to as many after them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in text_slices(batch.column(1), BLOCK_BYTES):
                part = batch.slice(a, b - a)
                learn, c, sink = np.asarray(part.column(2)), contents(part.column(1)), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                rows = [(number, None, None, None, sink.getvalue().to_pybytes())]
                words = (c.words, c.word[learn[c.word_text]], _word_buckets(c.words, buckets))
                steps = (c.steps, c.step[learn[c.step_text]], _step_buckets(c.steps, buckets) + buckets)
                for keys, learned, bucket in (words, steps):
                    counts = np.bincount(learned, minlength=len(keys)).astype(np.uint32)
                    order = np.argsort(bucket, kind="stable")
                    at = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                    for own in np.split(order, at[1:]) if len(at) else []:
                        rows.append((number, bucket[own[0]], pack(keys[own]), pack(counts[own]), None))
                yield pa.RecordBatch.from_arrays([pa.array(col, f.type) for col, f in zip(zip(*rows, strict=True), _ASKED, strict=True)], schema=_ASKED)
                number += 1

    return run


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other byte."""
    total = np.zeros(1 << 16)
    for batch in batches:
        for keys, counts in zip(batch.column(0), batch.column(1), strict=True):
            pair = unpack(keys.as_py(), np.uint64) & np.uint64(0xFFFF)
            total += np.bincount(pair.astype(np.int64), unpack(counts.as_py(), np.uint32), 1 << 16)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].astype(np.int64))], ["pair", "n"])


def _answer(pairs, buckets: int):
    """The corpus's count of every word, or the tree's score of every step, that a block asks a bucket for.

    The first row of a bucket of words also has its totals.
    """

    def run(asked: pa.Table) -> pa.Table:
        keys = [unpack(k.as_py(), np.uint64) for k in asked.column("keys")]
        counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in asked.column("counts")])
        distinct, inverse = _distinct(np.concatenate(keys))
        total = np.bincount(inverse, counts, len(distinct))
        first = (np.arange(len(keys)) == 0) & (asked.column("bucket")[0].as_py() < buckets)
        if first[0]:
            value = total
        else:
            short, n = pairs.value
            levels = [count_contexts(short, n, k, LEAST) for k in (0, 1)]
            levels += [count_contexts(distinct[total > 0], total[total > 0], k, LEAST) for k in range(2, DEPTH + 1)]
            value = grow_tree(levels).score(distinct >> np.uint64(8), distinct & np.uint64(255)).astype(np.float32)
        found = [pack(x) for x in np.split(value[inverse], np.cumsum([len(k) for k in keys])[:-1])]
        cols = {"block": asked.column("block"), "bucket": asked.column("bucket"), "found": pa.array(found, pa.binary())}
        return pa.table(cols | {"n": pa.array(first * int(total.sum())), "v": pa.array(first * int((total > 0).sum()))})

    return run


def _finish(tokens: int, distinct: int, ends: int, buckets: int):
    """Each document's row, scored with the answers."""

    def in_order(answers: list, bucket: np.ndarray, kind) -> np.ndarray:
        out = np.zeros(len(bucket))
        if len(bucket):
            out[np.argsort(bucket, kind="stable")] = np.concatenate([unpack(x["found"], kind) for x in answers])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_all = np.log10(tokens + 0.5 * (distinct + 1))
        for batch in batches:
            for texts, answers in zip(batch.column(0), batch.column(1), strict=True):
                part = pa.ipc.open_stream(texts.as_py()).read_next_batch()
                c, answers = contents(part.column(1)), sorted(answers.as_py(), key=lambda x: x["bucket"])
                count = in_order([x for x in answers if x["bucket"] < buckets], _word_buckets(c.words, buckets), np.float64)
                log_p = in_order([x for x in answers if x["bucket"] >= buckets], _step_buckets(c.steps, buckets), np.float32)
                rows = len(part)
                n = np.bincount(c.word_text, minlength=rows) + 1
                base = np.bincount(c.word_text, np.log10(count + 0.5)[c.word], rows) + np.log10(ends + 0.5) - n * log_all
                known = np.bincount(c.word_text, (count > 0)[c.word], rows).astype(np.int64) + (ends > 0)
                score = np.bincount(c.step_text, log_p[c.step], rows)
                cols = [part.column(0), pa.array(~np.asarray(part.column(2))), pa.array(n), pa.array(known)]
                cols += [pa.array(np.full(rows, tokens)), pa.array(base), pa.array(score)]
                yield pa.RecordBatch.from_arrays(cols, _RESULT)

    return run


_RESULT = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of (doc_id, text), learning from the rows for which ``learn`` holds.

    A null text has no words and only ends.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", learn.alias("learn"))
    asked = stored(rows.mapInArrow(_ask(buckets), "block long, bucket int, keys binary, counts binary, texts binary"), "steps")
    pairs = asked.where(F.col("bucket") >= buckets).select("keys", "counts").mapInArrow(_count_pairs, "pair long, n long")
    short = pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()
    shared = spark.sparkContext.broadcast((np.array([r.pair for r in short], np.uint64), np.array([r.n for r in short], float)))
    questions = asked.where("bucket is not null").select("block", "bucket", "keys", "counts")
    answers = stored(questions.groupBy("bucket").applyInArrow(_answer(shared, buckets), "block long, bucket int, found binary, n long, v long"), "answers")
    n, v = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "v")]).first()
    ends = docs.where(learn).count()
    told = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias("answers"))
    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    full = asked.where("bucket is null").select("block", "texts").join(told, "block").select("texts", "answers")
    scores = full.mapInArrow(_finish(n + ends, v + (ends > 0), ends, buckets), kinds)
    return stored(scores, "scores", {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})  # a row is a whole block


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the corpus folder ``root``; fold 1 of 5 is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, fold("doc_id", 5) != 1)
