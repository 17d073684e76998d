"""Approximate profiling of very large datasets in a single scan, shuffling only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from stocktake.functions.columns import column
from stocktake.functions.text import normalize_code
from stocktake.operators.cleaning import parse_measures
from stocktake.operators.months import align_to_months
from stocktake.schema import INVENTORY_COLUMNS, MEASURES
from stocktake.settings import REPORT_MONTHS, Months

# 2**14 HyperLogLog registers: a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of percentiles is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# A sketch tracking n values has a count error of at most 3.5 / n of all rows. Spark caps n at one million.
TRACKED_VALUES_FACTOR = 15
MAX_TRACKED_VALUES = 1_000_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HLL sketch, hashing them first so empty strings are not skipped."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LOG_REGISTERS)


def approx_column_cardinality(
    df: DataFrame, columns: Sequence[str] = INVENTORY_COLUMNS
) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""
    summaries = (
        struct(
            lit(name).alias("colonna"),
            count(column(name)).alias("non_null"),
            hll_sketch_estimate(distinct_sketch(column(name))).alias("cardinalita"),
        )
        for name in columns
    )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def month_sketches(df: DataFrame) -> DataFrame:
    """Return each month's row count and an HLL sketch of its normalized codes (a few kilobytes per month)."""
    codes = df.select("mese_rif", normalize_code("code").alias("code"))
    return codes.groupBy("mese_rif").agg(
        count("*").alias("righe"), distinct_sketch(col("code")).alias("codes")
    )


def estimate_coverage_from_sketches(
    sketches: DataFrame, months: Months = REPORT_MONTHS
) -> DataFrame:
    """Estimate monthly and cumulative distinct code counts using only the output of ``month_sketches``."""
    # The unpartitioned window holds only one row per calendar month.
    cumulative_sketch = hll_union_agg("codes").over(Window.orderBy("mese_n"))
    return align_to_months(sketches, months).select(
        "mese",
        "mese_n",
        "righe",
        hll_sketch_estimate("codes").alias("codici_unici"),
        hll_sketch_estimate(cumulative_sketch).alias("codici_cumulati"),
    )


def approx_measure_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate monthly percentiles of each measure's numeric values, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        struct(
            lit(name).alias("colonna"),
            count(name).alias("n_values"),
            percentile_approx(name, probabilities, RANK_ACCURACY).alias("values"),
        )
        for name in MEASURES
    )
    monthly = (
        parse_measures(df).groupBy("mese_rif").agg(array(*sketches).alias("sketches"))
    )
    quantiles = monthly.select("mese_rif", inline("sketches")).select(
        "*", posexplode("values").alias("nth", "value")
    )
    return quantiles.select(
        "mese_rif",
        "colonna",
        get(lit(list(percentiles)), "nth").alias("pct"),
        "n_values",
        "value",
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("code", "description", "uom"),
    min_share: float = 0.0015,
) -> DataFrame:
    """Return the values whose estimated count is at least ``min_share`` of all rows.

    The sketch is sized so that no value above 4/3 of that share is missed and none below 2/3 of it is reported.
    Raises ``ValueError`` if ``min_share`` exceeds 1 or is too small for the maximum sketch size.
    """
    if not TRACKED_VALUES_FACTOR / MAX_TRACKED_VALUES <= min_share <= 1:
        raise ValueError(
            f"min_share must be from {TRACKED_VALUES_FACTOR / MAX_TRACKED_VALUES} to 1"
        )
    top_k = math.ceil(2 / min_share)
    max_tracked = round(TRACKED_VALUES_FACTOR / min_share)
    sketches = (
        struct(
            lit(name).alias("colonna"),
            call_function(
                "approx_top_k", column(name), lit(top_k), lit(max_tracked)
            ).alias("top"),
        )
        for name in columns
    )
    totals = df.agg(count("*").alias("total_rows"), array(*sketches).alias("sketches"))
    counts = totals.select("total_rows", inline("sketches")).select(
        "colonna", inline("top").alias("value", "conteggio"), "total_rows"
    )
    return counts.filter(
        col("value").isNotNull() & (col("conteggio") >= col("total_rows") * min_share)
    )
