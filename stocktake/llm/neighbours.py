"""Approximate nearest neighbour search by inner product, over learned partitions (see ``partition_router``).

Each vector is stored in its most probable partition. A query is routed to its most probable partitions, and their
rows are reranked exactly. The number of probes depends on the data, so it is calibrated: a sample of queries is
answered by brute force over all rows, and the search probes as many partitions as that sample needs to reach the
target recall. A partition's rows and queries are both split into blocks, so neither duplicate vectors nor a hot
partition causes task skew.

Rows with a null id are dropped, as are vectors that are null, empty or zero, that contain a null or non-finite
component, or whose dimension is not the most common one. Duplicate ids keep the greatest vector. Score ties are
broken by the lower id. Other columns are ignored, and empty input returns an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from stocktake.functions.columns import column, typed_literal, create_literal_df
from stocktake.llm.expressions import hash_to_uniform
from stocktake.llm.frames import deduplicate_by_id
from stocktake.llm.partition_router import Router, fit_router
from stocktake.operators.ranking import get_top_k_rows
from stocktake.sources.scratch import materialize

# Target average number of rows, and of queries, per task.
BLOCK_ROWS = 2048
_LEAST_PARTITIONS = 64
_SAMPLE_ROWS_PER_PARTITION = 16
_FOUND = "query_id bigint, id bigint, partition int, score double"


@dataclass(frozen=True)
class VectorIndex:
    rows: DataFrame
    """A materialized table of ``id, vector, partition``."""
    router: Router
    sizes: np.ndarray
    """The number of rows in each partition."""

    @property
    def dimension(self) -> int:
        return len(self.router.weights)


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    partitions: int | None = None,
    sample_rows: int = 16_384,
) -> VectorIndex:
    """Fit a router on at most ``sample_rows`` distinct vectors and use it to assign every row to a partition.

    Defaults to one partition per block of rows, with a minimum of 64. The sample size caps the partition count.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dimension, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    rows = valid_df.filter(size("vector") == dimension)

    sample_table = _sample_rows(rows, count, sample_rows)
    sample = (
        _to_matrix(sample_table["vector"])
        if sample_table.num_rows
        else np.ones((1, dimension))
    )
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    target_partitions = partitions or max(_LEAST_PARTITIONS, count // BLOCK_ROWS)
    router = fit_router(
        sample,
        max(1, min(target_partitions, len(sample) // _SAMPLE_ROWS_PER_PARTITION)),
    )

    @arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.logits(_to_matrix(batch)).argmax(axis=1), pa.int32())

    indexed_df = materialize(
        rows.withColumn("partition", assign_partition("vector")), "vector-index"
    )
    return VectorIndex(
        indexed_df, router, _count_rows_per_partition(indexed_df, router.partitions)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.96,
    probes: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id, rank, <id>, score``.

    The row with the query's own id is excluded. ``probes`` sets the number of partitions to probe and skips
    calibration. A query probes more if those contain fewer than ``k`` candidates. Scores are double-precision inner
    products, summed in component order.
    """
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
        size("vector") == index.dimension
    )
    if probes is None:
        probes = 1 + int(
            np.searchsorted(
                _compute_recall_by_probes(index, valid_queries, k), target_recall
            )
        )
    router, sizes = index.router, index.sizes

    @arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(batch))
        probe_counts = np.maximum(
            probes, 1 + (sizes[ranking].cumsum(axis=1) <= k).sum(axis=1)
        )
        return pa.array(
            [ranked[:n] for ranked, n in zip(ranking.astype(np.int32), probe_counts)],
            pa.list_(pa.int32()),
        )

    routed_df = materialize(
        valid_queries.withColumn("partitions", route("vector")), "routed-queries"
    )
    probes_df = routed_df.select(
        "id", "vector", explode("partitions").alias("partition")
    )
    row_blocks = _block_count(sizes)
    query_blocks = _block_count(_count_rows_per_partition(probes_df, router.partitions))
    row_tiles = index.rows.withColumns(
        {
            "row_block": _assign_block(row_blocks),
            "query_block": _explode_blocks(query_blocks),
        }
    )
    query_tiles = probes_df.withColumns(
        {
            "row_block": _explode_blocks(row_blocks),
            "query_block": _assign_block(query_blocks),
        }
    )

    def rerank(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        return _exact_knn(query_batch, candidates, k)

    tile_keys = ("partition", "row_block", "query_block")
    scored_df = (
        query_tiles.groupBy(*tile_keys)
        .cogroup(row_tiles.groupBy(*tile_keys))
        .applyInArrow(rerank, _FOUND)
    )
    return _top_k_per_query(scored_df, k).select(
        "query_id", col("position").alias("rank"), col("id").alias(id_col), "score"
    )


def recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``probes, recall``: the estimated recall@k for each number of partitions probed."""
    recalls = _compute_recall_by_probes(
        index,
        _filter_valid_vectors(queries, id_col, vector_col).filter(
            size("vector") == index.dimension
        ),
        k,
    )
    return create_literal_df(
        queries.sparkSession,
        enumerate(recalls.tolist(), 1),
        "probes int, recall double",
    )


def _compute_recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 256
) -> np.ndarray:
    query_sample = _sample_rows(queries, queries.count(), sample_size).sort_by("id")

    def search_exhaustively(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(query_sample, pa.table(batch), k).to_batches()

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(search_exhaustively, _FOUND), k
    ).toArrow()
    if not ground_truth.num_rows:
        return np.ones(index.router.partitions)
    probe_ranks = index.router.ranking(_to_matrix(query_sample["vector"])).argsort(
        axis=1
    )
    query_idx = np.searchsorted(
        query_sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    hits = np.bincount(
        probe_ranks[query_idx, ground_truth["partition"].to_numpy()],
        minlength=index.router.partitions,
    )
    return hits.cumsum() / ground_truth.num_rows


def _sample_rows(rows: DataFrame, count: int, max_rows: int) -> pa.Table:
    """Collect a shuffled sample of at most ``max_rows`` of ``count`` rows, prefiltered to limit what each task sends."""
    sample_key = hash_to_uniform(lit(max_rows), col("id"))
    return (
        rows.filter(sample_key * count < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours among ``rows``."""
    query_idx = row_idx = np.zeros(0, np.intp)
    scores = np.zeros(0)
    if queries.num_rows and rows.num_rows:
        rows = _limit_duplicate_vectors(rows, k + 1)
        query_matrix = _to_matrix(queries["vector"])
        row_matrix = _to_matrix(rows["vector"])
        ids = rows["id"].to_numpy()
        approx_scores = np.where(
            queries["id"].to_numpy()[:, None] == ids,
            -np.inf,
            query_matrix @ row_matrix.T,
        )
        # Matrix product rounding varies by position, so rescore all candidates near or above the cutoff.
        effective_k = min(k, len(ids))
        tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()
        cutoff = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = sum(
            left[query_idx] * right[row_idx]
            for left, right in zip(query_matrix.T, row_matrix.T)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k_idx = order[_rank_within_group(query_idx[order]) < k]
        query_idx, row_idx, scores = (
            query_idx[top_k_idx],
            row_idx[top_k_idx],
            scores[top_k_idx],
        )
    neighbours = rows.select(["id", "partition"]).take(row_idx)
    return pa.table(
        [queries["id"].take(query_idx), *neighbours.columns, scores],
        ["query_id", "id", "partition", "score"],
    )


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` lowest ids per vector. Duplicates tie on score, so higher ids cannot reach the top k."""
    matrix = _to_matrix(rows["vector"])
    group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((rows["id"].to_numpy(), group_ids))
    return rows.take(order[_rank_within_group(group_ids[order]) < max_copies])


def _rank_within_group(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    return get_top_k_rows(scored_df, [desc("score"), "id"], k, ["query_id"])


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    vector = column(vector_col)
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return deduplicate_by_id(
        vectors.filter(is_finite & exists(vector, lambda component: component != 0)),
        id_col,
        vector=vector,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _count_rows_per_partition(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _block_count(counts: np.ndarray) -> Column:
    return typed_literal(
        [max(1, math.ceil(count / BLOCK_ROWS)) for count in counts], "array<int>"
    )[col("partition")]


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks).cast("int")


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))
