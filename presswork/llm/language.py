"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed 3- and 4-byte subwords,
classified by a linear softmax. Embeddings and classifier are trained together
by stochastic gradient descent on a bounded sample of labelled rows. At
prediction time the two linear layers are one: every subword has a score for
each language, and a text's logits are the mean of these scores, so whole texts
of any length are scored in vectorised passes.

Confidence is calibrated on sampled rows that training does not see: a
temperature scales the logits, and a text is rejected when its confidence lies
where wrong predictions outnumber right ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.storage import free_name
from presswork.llm.words import CHUNK_BYTES, text_bytes, text_slices

BUCKETS = 1 << 16
GRAMS = (3, 4)
SHORT = 60  # characters of the short texts to learn from
UNKNOWN = "und"


def _subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each subword, and the bounds of each text's subwords."""
    edge, glue = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(edge, pc.utf8_lower(texts.cast(pa.large_string())), edge, glue)
    data, bounds = text_bytes(padded)
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    data = np.where(letter, data, 32).astype(np.uint32)  # digits and marks say nothing about the language
    found, owner = [], []
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for n in GRAMS:
        size = len(data) - n + 1
        if size <= 0:
            continue
        inside = text_of[:size] == text_of[n - 1 :]
        code = np.full(size, n, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) ^ data[k : k + size]
            if 0 < k < n - 1:
                inside &= letter[k : k + size]
        at = np.flatnonzero(inside)
        code = code[at] * np.uint32(0x9E3779B1)
        found.append((code >> np.uint32(16)).astype(np.int64))
        owner.append(text_of[at])
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owners[order], np.arange(len(texts) + 1))


def _mean_rows(table: np.ndarray, index: np.ndarray, bounds: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
    """Mean of the table rows that each text's subwords point to; zero without subwords.

    ``times`` says how often each subword counts; without it, once.
    """
    out = np.zeros((len(bounds) - 1, table.shape[1]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        starts = bounds[:-1][full]
        total = np.diff(bounds)[full] if times is None else np.add.reduceat(times, starts)
        for k in range(table.shape[1]):
            values = table[:, k][index] if times is None else table[:, k][index] * times
            out[full, k] = np.add.reduceat(values, starts, dtype=np.float64) / total
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, *subwords: np.ndarray) -> np.ndarray:
        return _mean_rows(self.scores, *subwords) + self.bias

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and its calibrated confidence."""
        p = _softmax(self.logits(*_subwords(texts)) / self.temperature)
        best = p.argmax(axis=1)
        return best, p[np.arange(len(p)), best]


@dataclass
class Sample:
    """A labelled text as its different subwords and how often it has each."""

    lang: str
    index: np.ndarray
    times: np.ndarray


def _joined(samples: list[Sample], rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subwords of some samples, their bounds and how often they count."""
    some = [samples[i] for i in rows]
    bounds = np.cumsum([0, *(len(s.index) for s in some)])
    return np.concatenate([s.index for s in some]).astype(np.int64), bounds, np.concatenate([s.times for s in some]).astype(np.float64)


def train(texts: list[tuple[Sample, ...]], dim: int = 12, epochs: int = 12, rate: float = 0.6, seed: int = 7) -> LanguageModel:
    """Fit the model on the samples of labelled texts; a fifth of the texts calibrate its confidence."""
    languages = sorted({s.lang for text in texts for s in text})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    n_held = len(texts) // 5 if len(texts) >= 50 else 0
    held, samples = ([s for i in part for s in texts[i]] for part in (np.sort(order[:n_held]), order[n_held:]))
    label = {name: k for k, name in enumerate(languages)}
    y = np.array([label[s.lang] for s in samples])
    emb = rng.normal(0, 0.1, (BUCKETS, dim))
    weight, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 32)):
            flat, spread, times = _joined(samples, batch)
            own = np.repeat(np.arange(len(batch)), np.diff(spread))
            hidden = _mean_rows(emb, flat, spread, times)
            error = _softmax(hidden @ weight + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            back = (error @ weight.T) / np.maximum(np.bincount(own, times, len(batch)), 1)[:, None]
            weight -= step * hidden.T @ error
            bias -= step * error.sum(axis=0) / len(batch)
            np.subtract.at(emb, flat, 8 * step * back[own] * times[:, None])
    model = LanguageModel(languages, (emb @ weight).astype(np.float32), bias)
    if held:
        logits = model.logits(*_joined(held, range(len(held))))
        model.temperature, model.reject_below = _calibrate(logits, np.array([label[s.lang] for s in held]))
    return model


def _calibrate(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The temperature of least log loss, and the confidence below which errors outnumber hits."""
    rows = np.arange(len(y))
    loss = {t: -np.log(_softmax(logits / t)[rows, y] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = min(loss, key=loss.get)
    p = _softmax(logits / temperature)
    order = np.argsort(p.max(axis=1))
    balance = np.cumsum(np.where(p.argmax(axis=1)[order] == y[order], 1, -1))
    worst = int(balance.argmin())
    reject = float(p.max(axis=1)[order][worst]) if balance[worst] < 0 else 0.0
    return float(temperature), reject


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counted subwords of each whole text and of a short cut from its middle."""
    for batch in batches:
        for a, b in text_slices(batch.column(0), CHUNK_BYTES // 2):
            some = batch.column(0)[a:b]
            cuts = pa.array([t[len(t) // 2 :][:SHORT] for t in some.to_pylist()], pa.string())
            columns = [batch.column(1)[a:b]]
            for texts in (some, cuts):
                index, bounds = _subwords(texts)
                counted = [np.unique(index[i:j], return_counts=True) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                columns += [pa.array([c[k].astype(kind).tobytes() for c in counted], pa.binary()) for k, kind in ((0, np.uint16), (1, np.uint32))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "whole", "whole_times", "short", "short_times"])


def fit(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Train on about ``per_language`` rows of each language of (doc_id, text, lang).

    The rows are picked by a hash of their id and text, so reruns pick the same
    ones; null labels and texts are left out. Each text is used whole and as a
    short cut from its middle, so that short texts are predicted and calibrated
    as well as long ones. Tasks count the subwords; the Spark driver holds only
    these counts, at most ``BUCKETS`` for a text of any length.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()  # one row for each class of the model
    if not sizes:
        return train([])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, per_language / r.n)])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    kinds = "lang string, whole binary, whole_times binary, short binary, short_times binary"
    rows = known.where(draw < share).select("text", "lang").mapInArrow(_count_subwords, kinds).collect()
    sample = lambda lang, index, times: Sample(lang, np.frombuffer(index, np.uint16), np.frombuffer(times, np.uint32))
    return train([(sample(r[0], r[1], r[2]), sample(r[0], r[3], r[4])) for r in sorted(rows)])


def language_of(text: Column | str, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct (lang, score, rejected) for each whole text.

    A null text and one without any letter have no language: they get ``und``,
    a score of 0 and are rejected.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        m, parts = shared.value, []
        names = pa.array([*m.languages, UNKNOWN], pa.string())
        readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        for a, b in text_slices(texts, CHUNK_BYTES // 2):
            some = np.asarray(readable[a:b]) if m.languages else np.zeros(b - a, bool)
            best, score = np.full(b - a, len(m.languages)), np.zeros(b - a)
            if some.any():
                best[some], score[some] = m.predict(texts[a:b].filter(pa.array(some)))
            reject = ~some | (score < m.reject_below)
            parts.append(pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score), pa.array(reject)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return predict(text)


def fold(doc_id: Column | str, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of the corpus folder ``root``.

    The model learns from the documents outside fold 2 of 4; ``held_out`` marks
    the documents of that fold.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = fold("doc_id", 4) == 2
    model = fit(docs.where(~held))
    out = docs.select("doc_id", held.alias("held_out"), language_of("text", model, spark).alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model accepts, all columns unchanged."""
    found = free_name(docs, "_language_found")
    marked = docs.withColumn(found, language_of("text", model, docs.sparkSession))
    return marked.where(~F.col(found)["rejected"]).drop(found)
