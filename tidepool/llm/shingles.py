"""Word shingles as 64-bit hashes, and one-permutation sketches of shingle sets.

A text's words are the runs of bytes other than ASCII white space, with A-Z
lower-cased.  A shingle is ``width`` consecutive words; a text with fewer words
is one shingle, a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: spreads close values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Word to 64-bit hash; each word is hashed once while it stays in the table."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words; ``bytes`` methods touch ASCII letters and white space only."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_set(text: str | None, width: int, table: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _M1 + hashes[i:len(words) - width + 1 + i])
    return np.unique(total)


class Sketcher:
    """One permutation hashing: the smallest hash in each of ``bins`` equal ranges.

    An empty bin borrows from the first non-empty bin in a fixed random order of
    its own, the same for every set, so that two sets agree in a bin with
    probability equal to their Jaccard similarity even when they are small.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, bins = bands, rows, bands * rows
        self.edges = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
        self.order = np.random.default_rng(7).permuted(np.tile(np.arange(bins, dtype=np.int16), (bins, 1)), axis=1)

    def bins_of(self, hashes: np.ndarray) -> np.ndarray:
        """The densified sketch of a non-empty sorted set."""
        first = np.searchsorted(hashes, self.edges)
        stop = np.append(first[1:], len(hashes))
        empty = first == stop
        out = hashes[np.minimum(first, len(hashes) - 1)]
        if empty.any():
            lent = np.flatnonzero(~empty)
            out[empty] = out[lent[self.order[np.ix_(empty, lent)].argmin(axis=1)]]
        return out

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; equal keys of two sets mean equal rows of that band."""
        rows = self.bins_of(hashes).reshape(self.bands, self.rows)
        key = np.arange(1, self.bands + 1, dtype=np.uint64)
        for i in range(self.rows):
            key = mix(key * _M1 + rows[:, i])
        return key.view(np.int64)
