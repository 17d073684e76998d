"""Prefilter a large table against another table's keys to reduce shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from stocktake.functions.columns import column

BROADCAST_BYTES = 32 << 20
# Maximum Bloom filter size in 64-bit words. Gives a 1% false positive rate at ten million keys.
_FILTER_WORDS = 1 << 21


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated size is within ``BROADCAST_BYTES``. The table should be materialized."""
    row_bytes = octet_length(to_json(struct("*")))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the size limit. Otherwise the join shuffles as usual."""
    return broadcast(table) if fits_broadcast(table) else table


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``wanted``, plus false positives, without shuffling ``rows``.

    Uses a blocked Bloom filter of bounded size. The key must have the same type on both sides. More keys
    only raise the false positive rate, so follow with an exact join wherever false positives matter.
    """
    key_hash = xxhash64(column(key))
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    mask = (
        _bit_mask(key_hash, 40)
        .bitwiseOR(_bit_mask(key_hash, 46))
        .bitwiseOR(_bit_mask(key_hash, 52))
    )
    bloom_filter = wanted.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    might_contain = (word_index == col("_filter_word")) & (
        mask.bitwiseAND(bitwise_not("_filter_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain).drop(*bloom_filter.columns)


def _bit_mask(key_hash: Column, offset: int) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
    )
