"""Test jump consistent hashing and slot assignment."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from stocktake.llm import sharding
from stocktake.llm.queries import document_shards
from stocktake.llm.sharding import assign_shards, jump_hash, rows_to_move, shard_for_key
from stocktake.sources.tables import read_table
from tests.comparing import collect_sorted_rows


def assert_contiguous_slots(slots: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in slots)
    assert sorted(slots) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize(
    ("key", "shards", "shard"),
    [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)],
)
def test_jump_hash_matches_published_test_vectors(key, shards, shard):
    assert jump_hash(np.array([key]), shards).tolist() == [shard]


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shards():
    keys = np.random.default_rng(8).integers(-(2**63), 2**63, 120_000)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 30)
    assert np.bincount(before) == pytest.approx([5000] * 24, rel=0.06)
    assert (after[before != after] >= 24).all()
    assert (before != after).mean() == pytest.approx(6 / 30, rel=0.03)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id % 1000) AS doc_id",
        "id % 2500 AS draw",
        "map(1, 2) AS row",
        "'x' AS shard",
    )
    sharded_df = assign_shards(df, 5)
    assert sharded_df.columns == ["doc_id", "draw", "row", "shard", "slot"]
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "draw")
    assert_contiguous_slots([row[:2] for row in assignments])
    assert len(assignments) == 3000 and len(
        {(row[0], row[2]) for row in assignments}
    ) == len({row[2] for row in assignments})
    configure({"spark.sql.shuffle.partitions": "11"})
    assert (
        collect_sorted_rows(
            assign_shards(df.repartition(7), 5), "shard", "slot", "doc_id", "draw"
        )
        == assignments
    )


@pytest.mark.parametrize(
    ("text", "shards"),
    [("'same'", 5), ("string(id)", 500)],
    ids=["exact copies", "frequent key"],
)
def test_slot_assignment_distributes_skewed_key_across_tasks(
    spark, configure, monkeypatch, text, shards
):
    configure(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", f"{text} AS `a.text`", "map(1, 2) AS mark"
    )
    columns = ("shard", "slot", "doc_id", "`a.text`")
    unsplit_assignments = collect_sorted_rows(assign_shards(df, shards), *columns)
    monkeypatch.setattr(sharding, "CROWDED_ROWS", 100)
    assignments = collect_sorted_rows(
        assign_shards(df, shards).withColumn("task", spark_partition_id()),
        *columns,
        "task",
    )
    assert [row[:-1] for row in assignments] == unsplit_assignments
    assert max(Counter(row[-1] for row in assignments).values()) < 800


def test_handles_resharding_empty_input_and_invalid_shard_count(spark):
    df = spark.range(2000).select(col("id").alias("doc_id"))
    moved_rows = collect_sorted_rows(rows_to_move(df, 3, 4), "grown_shard")
    assert set(moved_rows) == {(3,)} and len(moved_rows) == pytest.approx(500, rel=0.15)
    assert collect_sorted_rows(assign_shards(df.filter("doc_id < 0"), 3)) == []
    with pytest.raises(ValueError, match="number of shards"):
        shard_for_key("doc_id", 0)


def test_query_returns_shard_metadata_for_every_document(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = document_shards(spark, sample_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )
