"""Hashes of words and word shingles, equal in every process and run."""

from __future__ import annotations

import numpy as np
import xxhash

from vintner.llm.memo import Memo

WORD_LIMIT = 300_000


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Unsigned 64-bit values with all bits stirred; another seed gives an unrelated order."""
    z = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


class Shingler:
    """Shingles of texts given as UTF-8: words are what ASCII white space parts, A-Z in lower case."""

    def __init__(self, size: int):
        self.size = size
        self.words = Memo(xxhash.xxh64_intdigest, WORD_LIMIT)

    def shingles(self, text: bytes | None) -> np.ndarray:
        """One hash per run of ``size`` words, in text order.

        A shorter text is a single shingle; a text without words or a null has none.
        """
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            total = total * np.uint64(0x100000001B3) + hashes[i:len(hashes) - size + 1 + i]
            total ^= total >> np.uint64(29)
        return mixed(total)
