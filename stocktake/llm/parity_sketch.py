"""Parity sketches of shingle sets: the per-row computations used by ``jaccard_join``.

Each shingle is XOR-ed into one cell of a sketch. Shingles shared by two sets affect both sketches identically, so
the Hamming distance between the sketches (the number of differing cells) is at most the size of the sets'
symmetric difference. 64-bit cells are selective enough to use as join keys; 1-bit cells give a sketch that is
fast to compare.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stocktake.llm.hashing import hash_ngrams, sorted_distinct, hash_words

# Maximum set size of each size band. All sketches in a band have the same number of cells.
BAND_TOPS = tuple(256 * 4**band for band in range(13))
BAND_MASK = 0xF
# Gives a set considerably more non-empty cells than allowed differences, so that frequent cells can be skipped.
_CELLS_PER_DIFFERENCE = 1.8
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard index of ``percent`` or more."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 65 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and below 65% similar sketches need not agree in any filled cell"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text, with A-Z lowercased.

        A text shorter than ``width`` words is a single shingle.
        """
        word_hashes = hash_words((text or b"").lower().split())
        return sorted_distinct(
            hash_ngrams(word_hashes, min(self.width, len(word_hashes)) or 1)
        )

    def bands(self, size: int) -> range:
        """Return the size bands to sketch a set in. Two similar sets are matched in the smaller set's band."""
        return range(
            bisect_left(BAND_TOPS, size * self.percent / 100),
            bisect_left(BAND_TOPS, size) + 1,
        )

    def differences(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference size between a set and a similar set matched in ``band``."""
        return min(size, BAND_TOPS[band]) * (100 - self.percent) // self.percent

    def cell_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each non-empty cell of the 64-bit sketch, with the band in its lowest bits.

        A similar set shares at least one of any ``differences + 1`` keys. A set that happens to have no more
        non-empty cells than allowed differences gets an extra sentinel key representing its empty cells.
        """
        num_cells = (
            math.ceil(_CELLS_PER_DIFFERENCE * self.differences(BAND_TOPS[band], band))
            + 1
        )
        sketch = np.zeros(num_cells, np.uint64)
        np.bitwise_xor.at(sketch, _assign_cells(shingles, num_cells), shingles)
        keys = sketch[sketch != 0].view(np.int64)
        if len(keys) <= self.differences(len(shingles), band):
            keys = np.append(keys, 0)
        return keys & ~BAND_MASK | band

    def may_link(
        self, size: int, other_sizes: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that could be similar, given their set sizes and bit-sketch Hamming distances."""
        min_difference = np.maximum(distances, np.abs(other_sizes - size))
        return min_difference * (100 + self.percent) <= (other_sizes + size) * (
            100 - self.percent
        )

    def jaccard_if_similar(self, a: np.ndarray, b: np.ndarray) -> float | None:
        union_size = len(sorted_distinct(np.concatenate([a, b])))
        intersection_size = len(a) + len(b) - union_size
        return (
            intersection_size / union_size
            if 100 * intersection_size >= self.percent * union_size
            else None
        )


def build_bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build equal-length 1-bit sketches, each packed into a row of 64-bit words."""
    num_bits = 64 * math.ceil(_BITS_PER_SHINGLE * max(map(len, sets)) / 64)
    parities = (
        np.bincount(_assign_cells(shingles, num_bits), minlength=num_bits).astype(
            np.uint8
        )
        & 1
        for shingles in sets
    )
    return np.stack([np.packbits(parity).view(np.uint64) for parity in parities])


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)


def _assign_cells(shingles: np.ndarray, num_cells: int) -> np.ndarray:
    return ((shingles >> 32) * np.uint64(num_cells) >> 32).view(np.int64)
