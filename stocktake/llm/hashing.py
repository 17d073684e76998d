"""64-bit fingerprints of words and of runs of words, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of every ``width`` consecutive word hashes, by starting position."""
    count = max(len(words) - width + 1, 0)
    runs = np.zeros(count, np.uint64)
    for offset in range(width):
        runs += words[offset : offset + count]
        runs *= _GOLDEN_RATIO
        runs ^= runs >> 29
    return runs


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """True at the first element of each stretch of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """What ``np.unique`` returns, by a plain sort, which is several times faster on fingerprints."""
    ordered = np.sort(values)
    return ordered[differs_from_previous(ordered)]
