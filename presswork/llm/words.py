"""Words and word shingles of whole Arrow text columns, as numpy arrays.

A word is a maximal run of bytes other than the space and the control
characters tab to carriage return, with A-Z in lower case. Words are handled
as 64-bit hashes, so a column of texts becomes a few flat arrays and no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_PRIME = np.uint64(0x100000001B3)
_BASIS = np.uint64(0xCBF29CE484222325)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each text, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        length = self.end - self.start
        h = np.full(len(length), _BASIS)
        live, step = np.arange(len(length)), 0
        while len(live):
            h[live] = (h[live] ^ self.data[self.start[live] + step]) * _PRIME
            step += 1
            live = live[length[live] > step]
        return mix(h)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
    cut[bounds] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return Words(data, start, end, np.searchsorted(start, bounds))


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into row ranges of at most ``limit`` bytes (or one longer text)."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, min(to, len(texts))
        at = to


def word_ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each position, and the positions that have them in one text."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    joined = np.full(size, np.uint64(n))
    for k in range(n):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + size]
    text_of = words.text_of
    at = np.flatnonzero(text_of[:size] == text_of[n - 1 :])
    return mix(joined[at]), at


def shingle_sets(texts: pa.Array, n: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingles, as hashes.

    A text with fewer than ``n`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = split_words(texts)
    hashes, counts = words.hashes(), words.counts
    grams, at = word_ngrams(words, hashes, n)
    bounds = np.searchsorted(at, words.first)
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        joined = np.full(1, np.uint64(counts[i]))
        for h in hashes[words.first[i] : words.first[i + 1]]:
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + h
        sets[i] = mix(joined)
    return sets
