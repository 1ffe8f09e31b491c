"""Hashes of five-word shingles, in text order."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

SHINGLE_WORDS = 5
KNOWN_WORDS = 200_000
#: Odd 64-bit constants of the xxHash and SplitMix algorithms.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


class WordHashes(dict):
    """64-bit hashes of the words this worker has met."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@functools.lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * FACTORS[1]
    return x ^ (x >> np.uint64(32))


def text_words(text: str | None) -> np.ndarray:
    """The hash of each word of a text, in order."""
    words = (text or "").split()
    return np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))


def shingle_hashes(text: str | None) -> np.ndarray:
    """One hash for every five words in a row, repeated ones told apart by their occurrence.

    A text of one to four words is one shingle; a text without words has none.
    """
    hashes = text_words(text)
    n = max(1, len(hashes) - SHINGLE_WORDS + 1) if len(hashes) else 0
    if 0 < len(hashes) < SHINGLE_WORDS:
        hashes = np.concatenate([hashes, np.zeros(SHINGLE_WORDS - len(hashes), np.uint64)])
    shingles = np.zeros(n, np.uint64)
    for i, factor in enumerate(FACTORS):
        shingles += hashes[i:n + i] * factor
    shingles = mix(shingles)
    order = np.argsort(shingles, kind="stable")
    again = np.zeros(n, bool)
    again[1:] = shingles[order][1:] == shingles[order][:-1]
    if again.any():
        place = np.arange(n)
        occurrence = np.empty(n, np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(again, 0, place))
        shingles = np.where(occurrence > 0, mix(shingles + occurrence * FACTORS[2]), shingles)
    return shingles
