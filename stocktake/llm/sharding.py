"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards; there is no hash ring or lookup table to maintain.
When shards are added, each new one takes an equal share from all existing ones, and no row moves between two
existing shards.

Keys are hashed as strings, so 7 and '7' are the same key. Null is a valid key. Rows with equal keys share a shard,
and duplicate rows are kept. Output columns replace input columns of the same name, other columns pass through
unchanged, and empty input returns an empty result.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    row_number,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from stocktake.functions.columns import ColumnLike, column
from stocktake.llm.expressions import hash_to_uniform
from stocktake.llm.frames import pack_rows, unpack_rows
from stocktake.operators.ranking import with_position
from stocktake.session import shuffle_partitions
from stocktake.sources.scratch import materialize

MAX_SHARDS = 1 << 20
# A slice is skewed if its row count exceeds both this threshold and the average number of rows per task.
CROWDED_ROWS = 10_000
_SLICES_PER_TASK = 8
_SLICE = ["shard", "slice"]
# The LCG multiplier from the paper, so that shard assignments match other implementations.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: the last in-range shard in its seeded sequence of forward jumps."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (
            (shard[active_idx] + 1) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard[active_idx] = next_shard[in_range]
    return shard


def shard_for_key(key: ColumnLike, num_shards: int) -> Column:
    """Return the key's shard, from 0 to ``num_shards - 1``. Only the key's hash is passed to Python."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")

    @pandas_udf("int")
    def jump_hash_udf(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(column(key).cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key: ColumnLike = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous, zero-based position in a seeded shuffle of its shard.

    No task ranks a whole shard. Each ranks a slice of the shuffled order, offset by the row count of earlier slices.
    The order is a hash of all columns, so duplicate rows get adjacent slots. Slices skewed by duplicates or a hot key
    are split further. The input is read more than once and must be deterministic.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    slices_per_shard = math.ceil(_SLICES_PER_TASK * num_tasks / num_shards)
    hash_cols = (
        (
            column(field.name)
            if isinstance(field.dataType, AtomicType)
            else column(field.name).cast("string")
        )
        for field in df.schema
    )
    sharded_df = pack_rows(
        df,
        shard=shard_for_key(key, num_shards),
        draw=hash_to_uniform(lit(seed), *hash_cols),
    )
    sharded_df = sharded_df.withColumn("slice", floor(col("draw") * slices_per_shard))

    slice_sizes = materialize(sharded_df.groupBy(*_SLICE).count(), "slice-sizes")
    earlier_slices = (
        Window.partitionBy("shard")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slice_sizes.withColumn(
        "offset", zeroifnull(F.sum("count").over(earlier_slices))
    )
    # Safe to broadcast: the offsets have at most num_shards x slices_per_shard rows, regardless of input size.
    sharded_df = sharded_df.join(broadcast(offsets), _SLICE, "left")

    total_rows, max_slice_rows = slice_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    skew_threshold = max(CROWDED_ROWS, total_rows // num_tasks)
    if max_slice_rows > skew_threshold:
        is_skewed = col("count") > skew_threshold
        ranked_df = _rank_within_slices(sharded_df.where(~is_skewed)).unionByName(
            _rank_within_skewed_slices(sharded_df.where(is_skewed))
        )
    else:
        ranked_df = _rank_within_slices(sharded_df)
    return unpack_rows(
        ranked_df, shard=col("shard"), slot=col("offset") + col("position") - 1
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: ColumnLike = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their current ``shard`` and new ``grown_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.where(col("shard") != col("grown_shard"))


def _rank_within_slices(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "position", row_number().over(Window.partitionBy(*_SLICE).orderBy("draw"))
    )


def _rank_within_skewed_slices(df: DataFrame) -> DataFrame:
    """Rank rows like ``_rank_within_slices``, but distribute each slice across tasks.

    Duplicate rows are interchangeable, so any materialized unique id works as a tiebreaker.
    """
    with_ids_df = materialize(
        df.withColumn("mark", monotonically_increasing_id()), "crowded-slices"
    )
    return with_position(with_ids_df, ["draw", "mark"], _SLICE).drop("mark")
