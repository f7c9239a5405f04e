"""Keys that near copies of a text share, by min-hashing its word shingles.

The smallest value of a random hash function over two sets of shingles is equal
with a probability of their Jaccard similarity. ``KEY_VALUES`` such values make a
key. Of two texts that share 80 % of their shingles, all ``KEYS`` keys differ in
about one case of 5,000; texts with nothing in common share none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEYS = 16
KEY_VALUES = 4
#: Shingles hashed at a time, which bounds the memory of very long texts.
BLOCK = 4096

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1 << 63, size=(KEYS * KEY_VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1 << 63, size=(KEYS * KEY_VALUES, 1), dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def near_copy_keys(word_hashes: np.ndarray) -> np.ndarray:
    """The keys of a text given as its words' 64-bit hashes; none without words.

    A text of fewer than ``SHINGLE_WORDS`` words is one shingle.
    """
    h = word_hashes.astype(np.int64, copy=False).view(np.uint64)
    if not len(h):
        return np.empty(0, np.int64)
    n = max(1, len(h) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(h))):
        shingles = (shingles ^ h[i:i + n]) * _MIX
        shingles ^= shingles >> np.uint64(32)
    least = np.min([(shingles[at:at + BLOCK] * _FACTORS + _SHIFTS).min(1) for at in range(0, n, BLOCK)], axis=0)
    keys = np.arange(KEYS, dtype=np.uint64)
    for values in least.reshape(KEYS, KEY_VALUES).T:
        keys = (keys ^ values) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def keys_of_words(word_hashes: Column) -> Column:
    """``near_copy_keys`` of an array column of word hashes."""
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([near_copy_keys(h) for h in texts], dtype=object)

    return keys(word_hashes)
