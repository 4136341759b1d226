"""Words of a text and NumPy arrays of their hashes.

A word is a run of bytes other than the ASCII white space characters.  Every
word gets a 64-bit hash, and every run of ``n`` words a polynomial hash of its
word hashes, so equal runs get equal values and different runs different ones
(two of 10^9 runs meet by chance with a probability of about 3 %).
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_CACHED_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of ``text`` as UTF-8; ``lower`` turns A-Z, and only these, into a-z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, 1 << 16)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1 << 16)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, by the run's first word."""
    global _UP, _DOWN
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if len(hashes) > len(_UP):
        _UP = _powers(_BASE, 2 * len(hashes))
        _DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _UP[: len(hashes)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _DOWN[:count])


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` lower-cased words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes = hash_words(split_words(text, lower=True))
    if not len(hashes):
        return hashes
    return np.unique(hash_runs(hashes, min(n, len(hashes))))
