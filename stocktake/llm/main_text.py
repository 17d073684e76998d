"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long n-grams shared by many distinct
pages. Blocks covered by those n-grams are removed as the host's template; unique blocks are kept. Frequency alone
cannot distinguish a rotating ad or user comment from an article, or a quotation from a template, so markup is also
used: blocks marked as boilerplate are removed, and blocks marked as content have a much higher removal threshold.

Large hosts are split into chunks (``piece``) without changing the result (Savasere, Omiecinski and Navathe, 1995).
An n-gram that is frequent on a host is at least as frequent in some chunk, so each chunk's suffix array generates
candidates, all chunks count them, and thresholds are applied to the totals. The three passes reuse one shuffle.

Null HTML is treated as an empty page, and pages are never truncated. Pages whose URL has no host are not compared
with other pages. Rows with a null id are excluded, and duplicate ids resolve to the maximum row. Other columns are
ignored, and empty input produces an empty result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    trim,
    xxhash64,
)

from stocktake.functions.columns import column
from stocktake.llm.frames import broadcast_or_salted_join, deduplicate_by_id
from stocktake.llm.hashing import hash_ngrams, sorted_distinct, hash_words
from stocktake.llm.html_blocks import FURNITURE, UNMARKED, parse_page
from stocktake.llm.suffix_array import find_repeated_ngrams
from stocktake.operators.skew import deterministic_salt, collect_used_salts
from stocktake.sources.scratch import materialize

# Target HTML bytes per host chunk. Chunks also need enough pages, or every n-gram would appear frequent.
PIECE_BYTES = 1 << 20
_LEAST_PIECE_PAGES = 100
_PAGES_PER_BATCH = 512
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_PIECE = ("host", "piece")
_RUNS = "host string, pieces bigint, run bigint"


class FrequencyThreshold(NamedTuple):
    """A minimum page count and a minimum fraction of a host's pages, both of which must be met."""

    pages: int
    share: float

    def of(self, host_page_count: int) -> int:
        return max(self.pages, math.ceil(self.share * host_page_count))


@dataclass(frozen=True)
class TemplateDetectionConfig:
    """Thresholds for classifying repeated text as part of a host's template."""

    run_tokens: int = 6
    """Minimum length of a shared n-gram, in tokens. The start of a block also counts as a token."""
    template: FrequencyThreshold = FrequencyThreshold(2, 0.25)
    """Threshold for removing unmarked text."""
    recurring: FrequencyThreshold = FrequencyThreshold(2, 0.05)
    """Threshold for removing unmarked text unless it makes up most of the page, as in a republished article."""
    recurring_in_content: FrequencyThreshold = FrequencyThreshold(10, 0.9)
    """Like ``recurring``, but for text that the page marks as content."""

    def fewest_pages(self, host_page_count: int) -> int:
        return min(
            threshold.of(host_page_count)
            for threshold in (self.template, self.recurring, self.recurring_in_content)
        )


class _TokenStream(NamedTuple):
    blocks: list[bytes]
    block_tokens: np.ndarray
    tokens: np.ndarray


def extract_main_text(
    pages: DataFrame,
    repeats: TemplateDetectionConfig = TemplateDetectionConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``<id>, <url>, text, template_tokens``: space-joined retained blocks and the repeated-token count."""
    pages_by_chunk = _parse_page_chunks(
        deduplicate_by_id(pages, id_col, html=column(html_col), url=column(url_col))
    ).groupBy(*_PIECE)

    def apply_per_chunk(
        func: Callable[[pa.Table, pa.Table, TemplateDetectionConfig], pa.Table],
        ngrams: DataFrame,
        schema: str,
    ) -> DataFrame:
        replicated = ngrams.withColumn(
            "piece", explode(sequence(lit(0), col("pieces") - 1))
        )
        return pages_by_chunk.cogroup(replicated.groupBy(*_PIECE)).applyInArrow(
            lambda piece, host_ngrams: func(piece, host_ngrams.sort_by("run"), repeats),
            schema,
        )

    candidates = pages_by_chunk.applyInArrow(
        lambda piece: _find_candidate_ngrams(piece, repeats), _RUNS
    ).distinct()
    chunk_counts = apply_per_chunk(
        _count_candidate_pages, candidates, f"{_RUNS}, pages bigint"
    )
    totals = chunk_counts.groupBy(*candidates.columns).agg(
        F.sum("pages").alias("pages")
    )
    stripped = apply_per_chunk(
        _strip_boilerplate,
        totals,
        "id bigint, url string, text string, template_tokens bigint",
    )
    return stripped.toDF(id_col, url_col, "text", "template_tokens")


def _parse_page_chunks(pages: DataFrame) -> DataFrame:
    """Parse pages and assign them to host chunks. ``text`` has one block per line, each with an entry in ``zones``."""
    host = regexp_extract(lower(trim(coalesce("url", lit("")))), _HOST, 1)
    salt = deterministic_salt("id")
    num_chunks = least(
        ceil(F.sum(octet_length("html")) / PIECE_BYTES),
        floor(count("*") / _LEAST_PIECE_PAGES),
    )
    host_stats = pages.groupBy(host.alias("host")).agg(
        count("*").alias("host_pages"),
        greatest(num_chunks, lit(1)).alias("pieces"),
        collect_used_salts(salt),
    )

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                rows = batch.slice(start, _PAGES_PER_BATCH)
                parsed = [
                    parse_page(html or "").blocks for html in rows["html"].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "url": rows["url"],
                        "text": pa.array(
                            [
                                "\n".join(block.text for block in blocks).encode()
                                for blocks in parsed
                            ],
                            pa.binary(),
                        ),
                        "zones": pa.array(
                            [[block.zone for block in blocks] for blocks in parsed],
                            pa.list_(pa.int8()),
                        ),
                    }
                )

    parsed = pages.mapInArrow(
        parse_blocks, "id bigint, url string, text binary, zones array<tinyint>"
    )
    pages_with_stats = broadcast_or_salted_join(
        parsed.withColumn("host", host), materialize(host_stats, "hosts"), "host", salt
    )
    return pages_with_stats.withColumn("piece", pmod(xxhash64("id"), col("pieces")))


def _find_candidate_ngrams(
    piece: pa.Table, repeats: TemplateDetectionConfig
) -> pa.Table:
    """Return the n-grams that meet the host's minimum support, scaled to the size of this chunk."""
    host_page_count = piece["host_pages"][0].as_py()
    ngrams = np.zeros(0, np.uint64)
    if piece["host"][0].as_py():
        min_support = math.ceil(
            repeats.fewest_pages(host_page_count) * piece.num_rows / host_page_count
        )
        ngrams = find_repeated_ngrams(
            [stream.tokens for stream in _tokenize_pages(piece)],
            repeats.run_tokens,
            min_support,
        )
    return _build_host_table(piece, run=ngrams.view(np.int64))


def _count_candidate_pages(
    piece: pa.Table, nominees: pa.Table, repeats: TemplateDetectionConfig
) -> pa.Table:
    """Count the pages in the chunk that contain each candidate n-gram."""
    ngrams = nominees["run"].to_numpy()
    page_counts = np.zeros(len(ngrams) + 1, np.int64)
    if len(ngrams):
        for indices in _lookup_ngrams(ngrams, _tokenize_pages(piece), repeats):
            page_counts[sorted_distinct(indices)] += 1
    return _build_host_table(nominees, run=ngrams, pages=page_counts[:-1])


def _strip_boilerplate(
    piece: pa.Table, totals: pa.Table, repeats: TemplateDetectionConfig
) -> pa.Table:
    streams = _tokenize_pages(piece)
    page_counts = np.append(totals["pages"].to_numpy(), 0)
    pages = piece.select(["zones", "host_pages"]).to_pylist()
    results = [
        _select_main_text(
            stream,
            np.array(page["zones"], int),
            page_counts[indices],
            repeats,
            page["host_pages"],
        )
        for stream, page, indices in zip(
            streams, pages, _lookup_ngrams(totals["run"].to_numpy(), streams, repeats)
        )
    ]
    return pa.table(
        {
            "id": piece["id"],
            "url": piece["url"],
            "text": pa.array([text for text, _ in results], pa.string()),
            "template_tokens": pa.array(
                [template_tokens for _, template_tokens in results], pa.int64()
            ),
        }
    )


def _tokenize_pages(piece: pa.Table) -> list[_TokenStream]:
    """Tokenize each page into hashed words, inserting an empty token at the start of every block."""
    streams = []
    for text in piece["text"].to_pylist():
        blocks = text.splitlines()
        words = [(b" " + block).split(b" ") for block in blocks]
        streams.append(
            _TokenStream(
                blocks,
                np.fromiter(map(len, words), np.int64),
                hash_words(list(chain.from_iterable(words))),
            )
        )
    return streams


def _lookup_ngrams(
    ngrams: np.ndarray, streams: list[_TokenStream], repeats: TemplateDetectionConfig
) -> Iterator[np.ndarray]:
    """Yield, per page, the index in sorted ``ngrams`` of the n-gram at each position, or ``len(ngrams)`` if absent."""
    if not streams:
        return
    hashes = hash_ngrams(
        np.concatenate([stream.tokens for stream in streams]), repeats.run_tokens
    ).view(np.int64)
    indices = np.searchsorted(ngrams, hashes)
    indices[np.append(ngrams, 0)[indices] != hashes] = len(ngrams)
    start = 0
    for stream in streams:
        yield indices[
            start : start + max(len(stream.tokens) - repeats.run_tokens + 1, 0)
        ]
        start += len(stream.tokens)


def _select_main_text(
    stream: _TokenStream,
    zones: np.ndarray,
    ngram_page_counts: np.ndarray,
    repeats: TemplateDetectionConfig,
    host_page_count: int,
) -> tuple[str, int]:
    """Return the highest-priority zone's text, excluding mostly-template blocks, and the repeated-token count."""
    zone = zones.max(initial=FURNITURE)
    keep_mask = (zones == zone) & (zone != FURNITURE)
    if ngram_page_counts.max(initial=0) < repeats.fewest_pages(host_page_count):
        return b" ".join(compress(stream.blocks, keep_mask)).decode(), 0

    token_page_counts = sliding_window_view(
        np.pad(ngram_page_counts, repeats.run_tokens - 1), repeats.run_tokens
    ).max(axis=1)
    block_starts = stream.block_tokens.cumsum() - stream.block_tokens

    def is_mostly_repeated(pages: int) -> np.ndarray:
        is_repeated = token_page_counts >= pages
        is_repeated[block_starts] = False
        return (
            2 * np.add.reduceat(is_repeated, block_starts, dtype=np.int64)
            > stream.block_tokens - 1
        )

    if zone == UNMARKED:
        # If the template threshold drops every block, the page has many duplicates; keep its less frequent blocks.
        candidate_masks = (
            keep_mask & ~is_mostly_repeated(pages)
            for pages in (repeats.template.of(host_page_count), token_page_counts.max())
        )
        keep_mask = next(filter(np.any, candidate_masks), keep_mask)
    recurring_threshold = (
        repeats.recurring if zone == UNMARKED else repeats.recurring_in_content
    )
    unique_mask = keep_mask & ~is_mostly_repeated(
        recurring_threshold.of(host_page_count)
    )
    if (
        2 * stream.block_tokens[unique_mask].sum()
        >= stream.block_tokens[keep_mask].sum()
    ):
        keep_mask = unique_mask
    template_tokens = int(
        (token_page_counts >= repeats.fewest_pages(host_page_count)).sum()
    )
    return b" ".join(compress(stream.blocks, keep_mask)).decode(), template_tokens


def _build_host_table(piece: pa.Table, **values: np.ndarray) -> pa.Table:
    host = piece.select(["host", "pieces"]).take(np.zeros(len(values["run"]), np.intp))
    return pa.table([*host.columns, *values.values()], [*host.column_names, *values])
