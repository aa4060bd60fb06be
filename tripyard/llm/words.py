"""Hashes of words and word shingles, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

HELD_WORDS = 200_000
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words given as bytes, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """One hash for each word between ASCII white space, with A-Z in lower case."""
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text has one for all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    mixed = np.full(runs, size, np.uint64)
    for i in range(size):
        mixed = mixed * STEP + words[i : i + runs]
    mixed ^= mixed >> np.uint64(31)
    return mixed * STEP
