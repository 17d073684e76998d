"""Row, null, duplicate and negative counts per file, and a comparison of raw and pre-cleaned files.

These counts use the source types and never parse text as a number. A string in a quantity column is not
counted as null, and it excludes that column from the negative count. The quality metrics do parse such text.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from stocktake.functions.columns import column
from stocktake.functions.numbers import sum_if, nan_to_null

RAW, CLEAN = SIDES = ("raw", "clean")
COUNT_COLUMNS = ("righe", "valori_nulli", "duplicati", "negativi")


def compute_file_stats(
    files: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per file from the cells in ``rows`` and the column count ``colonne`` in ``files``.

    Rows are first deduplicated on their full content. This distributes a large file across all tasks, and the
    later stages process one row per column and then one per file.
    """
    distinct_rows = rows.groupBy(*keys, "cells").agg(count("*").alias("copies"))
    cells = distinct_rows.select(
        *keys, "copies", posexplode_outer("cells").alias("place", "cell")
    )
    # Count each row once, at its first cell. For a blank row, that cell and its position are null.
    is_first_cell = zeroifnull("place") == 0
    is_number = col("cell.kind") == "number"
    is_negative = is_number & (col("cell.value").try_cast("double") < 0)
    column_stats = cells.groupBy(*keys, "cell.col_idx").agg(
        sum_if(is_first_cell, "copies").alias("righe"),
        count_if(is_first_cell).alias("distinct_rows"),
        sum_if(isnotnull("cell"), "copies").alias("filled"),
        when(bool_and(is_number), sum_if(is_negative, "copies")).alias("negativi"),
    )
    sum_columns = ["righe", "distinct_rows", "filled", "negativi"]
    totals = column_stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return (
        files.join(totals, list(keys), "left")
        .fillna(0, ["colonne", *sum_columns])
        .select(
            *(name for name in files.columns if name != "colonne"),
            "righe",
            (col("righe") * col("colonne") - col("filled")).alias("valori_nulli"),
            (col("righe") - col("distinct_rows")).alias("duplicati"),
            "negativi",
        )
    )


def count_null_cells(columns: Sequence[str]) -> Column:
    """Count the null values in each row across ``columns``."""
    return _count_cells_where(column(name).isNull() for name in columns)


def count_negative_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the negative values in each row across ``columns``, skipping non-numeric columns."""
    return _count_cells_where(
        column(name) < 0
        for name in columns
        if isinstance(df.schema[name].dataType, NumericType)
    )


def compute_table_stats(df: DataFrame, group_key: str) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per group of a typed table, over all non-key columns. NaN counts as null."""
    data_columns = [name for name in df.columns if name != group_key]
    copies = col("_copies")
    values = (nan_to_null(df, name).alias(name) for name in data_columns)
    distinct_rows = df.groupBy(column(group_key), *values).agg(
        count("*").alias("_copies")
    )
    return distinct_rows.groupBy(column(group_key)).agg(
        F.sum(copies).alias("righe"),
        F.sum(copies * count_null_cells(data_columns)).alias("valori_nulli"),
        F.sum(copies - 1).alias("duplicati"),
        F.sum(copies * count_negative_cells(df, data_columns)).alias("negativi"),
    )


def compare_file_stats(stats: DataFrame) -> DataFrame:
    """Pivot the ``raw`` and ``clean`` folder counts to one row per ``file``, with zeros for a missing side.

    A renamed file therefore produces two rows, and the baseline is all zeros if there are no raw files.
    """
    folder = col("folder")
    side_counts = (
        sum_if(folder == side, metric).alias(f"{metric}_{side}")
        for side in SIDES
        for metric in COUNT_COLUMNS
    )
    return stats.filter(folder.isin(*SIDES)).groupBy("file").agg(*side_counts)


def _count_cells_where(conditions: Iterable[Column]) -> Column:
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))
