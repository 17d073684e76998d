"""Monthly time series per material.

All functions take the output of ``prepare_kpi_rows`` and first aggregate it to one row per code and month.
Per-code windows and arrays are therefore bounded by the number of months, even for a skewed catch-all code.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from stocktake.functions.columns import typed_literal
from stocktake.functions.numbers import round_half_up
from stocktake.functions.text import month_name
from stocktake.operators.items import classify_stock_level, demand_and_stock_aggs
from stocktake.schema import ABSENT
from stocktake.settings import REPORT_MONTHS, Months, Thresholds

# Quantities below this are rounding errors from spreadsheet formulas.
QUANTITY_TOLERANCE = 0.001


def aggregate_by_code_and_month(kpi_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``code`` and ``mese_n``, excluding rows with a null code."""
    return (
        kpi_df.filter(col("code").isNotNull())
        .groupBy("code", "mese_n")
        .agg(*aggregates)
    )


def code_month_window() -> WindowSpec:
    """Return a per-code window ordered by month. Use only on the result of ``aggregate_by_code_and_month``."""
    return Window.partitionBy("code").orderBy("mese_n")


def latest_month(kpi_df: DataFrame) -> Column:
    """Return the maximum ``mese_n`` in the data as a scalar subquery."""
    return kpi_df.agg(F.max("mese_n")).scalar()


def compute_item_monthly_trend(kpi_df: DataFrame) -> DataFrame:
    """Compute monthly totals per code with previous-month, three-month moving average and cumulative demand.

    ``receipts`` is inferred as this month's book stock minus last month's physical count.
    """
    monthly = aggregate_by_code_and_month(
        kpi_df,
        F.sum("consumo").alias("consumo"),
        F.sum("stock").alias("stock_tot"),
        F.sum("real").alias("real_tot"),
    )
    prev_month_window = code_month_window().rangeBetween(-1, -1)
    return monthly.withColumns(
        {
            "consumo_prev": first("consumo").over(prev_month_window),
            "consumo_avg3": avg("consumo").over(
                code_month_window().rangeBetween(-2, 0)
            ),
            "consumo_cum": F.sum("consumo").over(code_month_window()),
            "receipts": round_half_up(
                col("stock_tot") - first("real_tot").over(prev_month_window), 6
            ),
        }
    )


def find_missing_months(kpi_df: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Find the months missing between each code's first and last month, with the stock before and after the gap."""
    monthly = aggregate_by_code_and_month(
        kpi_df, F.sum("real").alias("last_real"), F.sum("stock").alias("stock_tot")
    )
    month_pairs = monthly.select(
        "code",
        col("mese_n").alias("previous_n"),
        lead("mese_n").over(code_month_window()).alias("next_n"),
        "last_real",
        lead("stock_tot").over(code_month_window()).alias("next_stock"),
    )
    previous_n = col("previous_n")
    next_n = col("next_n")
    missing_months = F.filter(
        typed_literal([*months.values()], "array<bigint>"),
        lambda n: (n > previous_n) & (n < next_n),
    )
    gaps = month_pairs.filter(next_n - previous_n > 1).withColumn(
        "mese_n", explode(missing_months)
    )
    return gaps.select(
        "code",
        month_name("mese_n", months).alias("mese_rif"),
        "mese_n",
        *month_pairs.columns[1:]
    )


def find_dead_stock(kpi_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months in which a code was in stock and none was issued."""
    monthly = aggregate_by_code_and_month(
        kpi_df, F.sum("consumo").alias("issued"), F.sum("stock_avg").alias("held")
    )
    idle_months = monthly.filter(
        (col("issued") < QUANTITY_TOLERANCE) & (col("held") >= QUANTITY_TOLERANCE)
    )
    # Gaps and islands: month minus row number is constant within a run of consecutive idle months.
    runs = (
        idle_months.withColumn(
            "run", col("mese_n") - row_number().over(code_month_window())
        )
        .groupBy("code", "run")
        .agg(
            F.min("mese_n").alias("from_n"),
            F.max("mese_n").alias("to_n"),
            count("*").cast("int").alias("n_months"),
            max_by("held", "mese_n").alias("held"),
        )
    )
    dead_stock_runs = runs.filter(col("n_months") >= min_months).drop("run")
    return dead_stock_runs.withColumn("ongoing", col("to_n") == latest_month(kpi_df))


def forecast_smoothed_demand(kpi_df: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Forecast next month's demand per code by exponential smoothing, with the MAE of past forecasts."""
    monthly = aggregate_by_code_and_month(kpi_df, F.sum("consumo").alias("demand"))
    ordered_demand = sort_array(collect_list(struct("mese_n", "demand")))["demand"]
    series = monthly.groupBy("code").agg(ordered_demand.alias("series"))

    def update_state(state: Column, demand: Column) -> Column:
        residual = demand - state["level"]
        level = when(residual == 0, demand).otherwise(
            alpha * demand + (1 - alpha) * state["level"]
        )
        return struct(
            level.alias("level"), (state["error"] + F.abs(residual)).alias("error")
        )

    initial_state = struct(col("series")[0].alias("level"), lit(0.0).alias("error"))
    smoothed = series.select(
        "code",
        size("series").alias("n_months"),
        aggregate("series", initial_state, update_state).alias("end"),
    )
    mae = round_half_up(try_divide("end.error", col("n_months") - 1), 6)
    return smoothed.select(
        "code", "n_months", col("end.level").alias("forecast"), mae.alias("mae")
    )


def count_class_transitions(
    kpi_df: DataFrame,
    months: Months = REPORT_MONTHS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count month-over-month transitions between stock-level classes, including codes that appear or disappear."""
    classified = classify_stock_level(
        aggregate_by_code_and_month(kpi_df, *demand_and_stock_aggs()), thresholds
    )
    month, absent = col("mese_n"), lit(ABSENT)
    has_prev_month = lag(month).over(code_month_window()) == month - 1
    with_adjacent_months = classified.withColumns(
        {
            "before": when(
                has_prev_month, lag("classe").over(code_month_window())
            ).otherwise(absent),
            "stays": lead(month).over(code_month_window()).eqNullSafe(month + 1),
        }
    )

    def build_transition(
        mese_n: Column, from_class: Column, to_class: Column
    ) -> Column:
        return struct(
            mese_n.alias("mese_n"),
            from_class.alias("from_class"),
            to_class.alias("to_class"),
        )

    incoming = build_transition(month, col("before"), col("classe"))
    outgoing = build_transition(month + 1, col("classe"), absent)
    transitions = with_adjacent_months.select(
        inline(when(col("stays"), array(incoming)).otherwise(array(incoming, outgoing)))
    )
    counts = transitions.groupBy("mese_n", "from_class", "to_class").agg(
        count("*").alias("conteggio")
    )

    # If every code is absent on one side, that month has no rows and there is nothing to compare.
    month_window = Window.partitionBy("mese_n")
    has_from_rows, has_to_rows = (
        bool_or(col(side) != absent).over(month_window)
        for side in ("from_class", "to_class")
    )
    share = col("conteggio") / F.sum("conteggio").over(
        Window.partitionBy("mese_n", "from_class")
    )
    comparable_counts = counts.withColumn(
        "comparable", has_from_rows & has_to_rows
    ).filter("comparable")
    return comparable_counts.select(
        month_name("mese_n", months).alias("mese_rif"),
        "from_class",
        "to_class",
        "conteggio",
        share.alias("share"),
    )
