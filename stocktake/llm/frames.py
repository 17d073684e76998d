"""Shared DataFrame helpers for operators that accept arbitrary input column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, struct

from stocktake.functions.columns import column
from stocktake.operators.prefilter import fits_broadcast
from stocktake.operators.skew import USED_SALTS, join_null_safe, salted_join

ROW_COL = "row"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into the ``row`` struct and add ``working_cols`` as top-level columns."""
    return df.select(
        struct("*").alias(ROW_COL),
        *(expr.alias(name) for name, expr in working_cols.items()),
    )


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append ``results``, replacing input columns of the same name."""
    passthrough_names = [
        name
        for name in packed_df.schema[ROW_COL].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *(col(ROW_COL)[name].alias(name) for name in passthrough_names),
        *(expr.alias(name) for name, expr in results.items()),
    )


def deduplicate_by_id(df: DataFrame, id_col: str, **value_cols: Column) -> DataFrame:
    """Select ``id`` and ``value_cols``, dropping null ids and keeping the row with the greatest values per id.

    Only the ids are shuffled unless duplicates exist.
    """
    selected_df = df.select(
        column(id_col).cast("bigint").alias("id"),
        *(expr.alias(name) for name, expr in value_cols.items()),
    )
    selected_df = selected_df.filter(isnotnull("id"))
    if not has_duplicate_ids(selected_df, "id"):
        return selected_df
    return (
        selected_df.groupBy("id")
        .agg(F.max(struct(*value_cols)).alias(ROW_COL))
        .select("id", f"{ROW_COL}.*")
    )


def has_duplicate_ids(df: DataFrame, id_col: str) -> bool:
    ids = df.select(column(id_col).alias("id")).filter(isnotnull("id"))
    return ids.groupBy("id").count().filter(col("count") > 1).count() > 0


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt: Column
) -> DataFrame:
    """Join a materialized ``lookup_df``: broadcast it if small to avoid a shuffle, otherwise use ``salted_join``."""
    unsalted_df = lookup_df.drop(USED_SALTS)
    if fits_broadcast(unsalted_df):
        return join_null_safe(df, broadcast(unsalted_df), [join_key])
    return salted_join(df, lookup_df, [join_key], salt)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch. The setting is not restored, since ``df`` is evaluated lazily.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, "4m")
