"""Find token n-grams repeated across pages, using a suffix array of their concatenated tokens."""

from collections.abc import Sequence

import numpy as np

from stocktake.llm.hashing import differs_from_previous, hash_ngrams, sorted_distinct


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix start offsets in sorted order, and a mask marking the first suffix of each interval. Suffixes
    in an interval share a prefix of at least ``depth`` tokens. Deeper sorting would only reorder them within it.
    """
    keys, sorted_depth = tokens, 1
    while True:
        suffix_array = np.argsort(keys)
        is_interval_start = differs_from_previous(keys[suffix_array])
        if sorted_depth >= depth:
            return suffix_array, is_interval_start
        step = min(sorted_depth, depth - sorted_depth)
        rank = np.zeros(len(tokens) + step, np.int64)
        rank[suffix_array] = is_interval_start.cumsum()
        keys = rank[:-step] * (len(tokens) + 1) + rank[step:]
        sorted_depth = sorted_depth + step


def find_repeated_ngrams(
    pages: Sequence[np.ndarray], length: int, min_pages: int
) -> np.ndarray:
    """Return the hashes of the n-grams of ``length`` tokens that occur on at least ``min_pages`` distinct pages.

    A longer repeated substring is the union of such n-grams.
    """
    tokens = np.concatenate(pages)
    page_lengths = np.fromiter(map(len, pages), np.int64)
    suffix_array, is_interval_start = build_suffix_array(tokens, length)
    interval_ids = is_interval_start.cumsum() - 1
    page_ids = np.repeat(np.arange(len(pages)), page_lengths)[suffix_array]
    within_page = suffix_array + length <= page_lengths.cumsum()[page_ids]
    pages_per_interval = np.bincount(
        sorted_distinct((interval_ids * len(pages) + page_ids)[within_page])
        // len(pages)
    )
    return hash_ngrams(tokens, length)[
        suffix_array[is_interval_start][np.flatnonzero(pages_per_interval >= min_pages)]
    ]
