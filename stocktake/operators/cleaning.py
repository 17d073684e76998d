"""Clean and deduplicate the integrated sheet rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct

from stocktake.functions.numbers import parse_numeric_column
from stocktake.functions.text import normalize_code, normalize_uom
from stocktake.schema import INVENTORY_COLUMNS, KEY_COLUMNS, LOAD_ORDER, MEASURES


def parse_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse the measure columns present in ``df`` as numbers. Unparseable values become null."""
    return df.withColumns(
        {
            name: parse_numeric_column(df, name)
            for name in measures
            if name in df.columns
        }
    )


def fill_zero(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace null and NaN with 0 in the numeric measure columns present in ``df``."""
    return df.fillna(0.0, [name for name in measures if name in df.columns])


def coerce_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse the measures as numbers, filling nulls and missing columns with 0. Negative values are preserved."""
    missing_cols = {name: lit(0.0) for name in measures if name not in df.columns}
    return fill_zero(parse_measures(df, measures), measures).withColumns(missing_cols)


def clean_values(lines: DataFrame) -> DataFrame:
    """Normalise codes and units, and set missing, unparseable and negative quantities to 0."""
    return lines.withColumns(
        {
            "code": normalize_code("code"),
            "uom": normalize_uom("uom"),
            # ``greatest`` ignores nulls, so it fills nulls and clamps negatives while parsing each value only once.
            **{
                name: greatest(lit(0.0), parse_numeric_column(lines, name))
                for name in MEASURES
            },
        }
    )


def first_row(columns: Sequence[str], order: Sequence[str] = LOAD_ORDER) -> Column:
    """Build an aggregate that returns the group's first row as a struct of ``order`` and ``columns``."""
    return F.min(struct(*order, *columns))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Keep the entire first row per key, treating nulls as equal. Quantities in later rows are dropped, not summed.

    Using an aggregate allows map-side deduplication before the shuffle, so even a key with billions of rows
    shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(first_row(value_cols, order).alias("_first"))
        .select(*keys, "_first.*")
        .select(*df.columns)
    )


def clean_inventory(lines: DataFrame) -> DataFrame:
    """Clean the values, then deduplicate by material, description and month.

    Cleaning runs first so that spellings such as ``ab-1`` and ``AB1`` count as duplicates.
    """
    return dedup_keep_first(clean_values(lines.select(*LOAD_ORDER, *INVENTORY_COLUMNS)))
