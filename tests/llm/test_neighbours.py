"""Tests comparing the learned-partition nearest-neighbour index with brute-force search."""

import math

import numpy as np

from stocktake.llm import neighbours
from stocktake.llm.neighbours import build_index, recall_by_probes, search
from stocktake.llm.partition_router import (
    assign_with_capacity,
    partition_graph,
    build_knn_graph,
)
from stocktake.llm.queries import nearest_embeddings
from stocktake.sources.tables import read_table
from tests.comparing import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = np.cumsum(
            np.array(list(vectors.values())) * vectors[query_id], axis=1
        )[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vectors, scores)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(q, v, score) for q, _, v, score in actual}
        & {(q, v, score) for q, _, v, score in expected}
    ) / len(expected)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(6)
    return (
        rng.normal(size=(20, 16))[rng.integers(20, size=count)]
        + rng.normal(size=(count, 16)) / 4
    )


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors = dict(enumerate(generate_clustered_vectors(2000).tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(df, partitions=22, sample_rows=1000)
    queries = df.filter("vec_id < 400")
    assert index.sizes.sum() == 2000 and index.router.partitions == 22
    assert dict(collect_sorted_rows(recall_by_probes(index, queries, k=10)))[5] >= 0.95
    assert (
        compute_recall(
            collect_sorted_rows(search(index, queries, k=10)),
            brute_force_knn(vectors, list(range(400)), 10),
        )
        >= 0.93
    )


def test_exhaustive_search_is_exact_with_small_blocks_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    points = generate_clustered_vectors(300)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    result = search(build_index(df), df.filter("vec_id < 60"), k=7, probes=1000)
    assert collect_sorted_rows(result) == brute_force_knn(vectors, list(range(60)), 7)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.5, 2.0], 3: [-1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (2, [0.1, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS id", "1 AS score", "1 AS vector"
    )
    assert collect_sorted_rows(search(build_index(df), df)) == brute_force_knn(
        valid_vectors, [1, 2, 3], 20
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_sorted_rows(search(build_index(empty_df), empty_df)) == []


def test_graph_partitions_are_balanced_and_cut_few_edges():
    points = generate_clustered_vectors(800)
    graph = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True), 8)
    random_partitions = assign_with_capacity(np.random.default_rng(7).random((800, 8)))
    partitions = partition_graph(graph, random_partitions, 8)
    assert np.bincount(partitions).max() <= 105
    assert (
        (partitions[graph] != partitions[:, None]).mean()
        < 0.2
        < 0.7
        < (random_partitions[graph] != random_partitions[:, None]).mean()
    )


def test_query_meets_recall_threshold(spark, sample_dir):
    vectors = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    result = nearest_embeddings(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_sorted_rows(result)
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
