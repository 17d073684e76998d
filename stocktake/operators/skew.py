"""Salted joins between rows and their group aggregates, for data with skewed keys.

A window or a plain join on the group key would send a whole group to one task. Instead, each row gets a
*salt*, and the join is on key and salt. Each group's aggregate records the salts its rows use and is
replicated only for those, so a group of two rows needs at most two copies, while a hot key is spread over
nearly every shuffle partition, however many the session has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from stocktake.functions.columns import ColumnLike, column
from stocktake.session import shuffle_partitions

# Salts are hash-partitioned, so several are needed per partition to leave few partitions empty.
SALTS_PER_PARTITION = 4
USED_SALTS = "_salts"
# Buckets up to this size are cheap enough for a single task and not worth salting.
HOT_BUCKET_MIN_ROWS = 1_000
# A hash bucket is hot if its row count exceeds this multiple of the mean bucket size.
HOT_BUCKET_FACTOR = 1.5


def deterministic_salt(*cols: ColumnLike) -> Column:
    """Return a salt hashed from ``cols``, so that a retried task assigns each row the same salt."""
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(SparkSession.active())
    return pmod(xxhash64(*cols), lit(num_salts)).cast("int")


def collect_used_salts(salt: Column) -> Column:
    """Aggregate a group's distinct salts, as required on the ``groups`` side of ``salted_join``."""
    return collect_set(salt).alias(USED_SALTS)


def is_in_hot_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all rows whose key is hot or shares a hash bucket with a hot key.

    Any other key fits in a fraction of one shuffle partition. This eagerly scans the key columns and collects
    a few counts per shuffle partition to the driver.
    """
    bucket = deterministic_salt(*keys)
    num_buckets = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        HOT_BUCKET_MIN_ROWS,
        HOT_BUCKET_FACTOR * sum(bucket_sizes.values()) / num_buckets,
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Null-safe join ``df`` to ``groups``, which must have been aggregated with ``collect_used_salts(salt)``."""
    replicated = groups.withColumn("_salt", explode(USED_SALTS)).drop(USED_SALTS)
    return join_null_safe(
        df.withColumn("_salt", salt), replicated, [*keys, "_salt"], how
    ).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``."""
    groups = df.groupBy(*keys).agg(*aggregates, collect_used_salts(salt))
    return salted_join(
        df, groups if having is None else groups.filter(having), keys, salt
    )
