"""Exact ranks, running totals and medians for data too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from stocktake.functions.columns import ColumnLike
from stocktake.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    weights: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add each weight's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    Rows are split into evenly sized range partitions. Each partition is summed independently and offset
    by the total of the preceding ones, so the only window that spans a whole group has one row per
    partition. The partitions are materialized because their boundaries are sampled. ``order_by`` must not
    have ties, and ``partition_by`` must not contain nulls.
    """
    range_partitioned = df.repartitionByRange(*partition_by, *order_by)
    materialized = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    partition_keys = [*partition_by, "_slice"]

    group_window = Window.partitionBy(*partition_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized.groupBy(*partition_keys)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in weights
            ),
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in weights
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.join(offsets, partition_keys)
        .withColumns(
            {
                name: col(name) + F.sum(weight).over(running_window)
                for name, weight in weights.items()
            }
        )
        .drop("_slice")
    )


def with_position(
    df: DataFrame, order_by: Sequence[ColumnLike], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``. Scales to any number of rows."""
    return with_running_totals(df, order_by, {"position": lit(1)}, partition_by).drop(
        "position_total"
    )


def get_top_k_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    k: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their ``position``. Each task emits its local top ``k``."""
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    candidates = df if partition_by else df.orderBy(*order_by).limit(k)
    return candidates.withColumn("position", position).filter(col("position") <= k)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str = "median"
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count.

    Avoids Spark's built-in ``median``, which holds all distinct values of a group in one task's memory.
    """
    counts = df.filter(value.isNotNull()).groupBy(*keys, value.alias("_value")).count()
    ranked = with_running_totals(counts, ["_value"], {"_rank": col("count")}, keys)
    last_rank = col("_rank")
    group_size = col("_rank_total")
    middle_values = ranked.filter(
        (2 * last_rank >= group_size) & (2 * (last_rank - col("count")) <= group_size)
    )
    return middle_values.groupBy(*keys).agg(
        (F.min("_value") / 2 + F.max("_value") / 2).alias(name)
    )
