"""Inventory turnover and days inventory outstanding (DIO), by month and for the whole period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stocktake.functions.kpi import DAYS_PER_YEAR, MONTHS_PER_YEAR, days_outstanding
from stocktake.functions.numbers import ratio_or_zero, round_half_even
from stocktake.functions.text import normalize_month, normalize_uom
from stocktake.operators.cleaning import coerce_measures
from stocktake.operators.months import filter_known_months
from stocktake.schema import ALL
from stocktake.settings import REPORT_MONTHS, Months


def derive_measures(df: DataFrame) -> DataFrame:
    """Add ``stock_avg``, the mean of book and counted stock, and ``consumo``, the quantity issued."""
    return df.withColumns(
        {"stock_avg": (col("stock") + col("real")) / 2, "consumo": col("outgoing")}
    )


def prepare_kpi_rows(inventory: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Build the input for all KPIs: filter to ``months``, coerce measures to numbers and add derived measures."""
    return derive_measures(coerce_measures(filter_known_months(inventory, months)))


def monthly_totals(kpi_rows: DataFrame) -> DataFrame:
    """Aggregate the output of ``prepare_kpi_rows`` by month into ``righe``, ``consumo_tot`` and ``stock_tot``."""
    return kpi_rows.groupBy("mese_rif", "mese_n").agg(*_total_aggregates())


def annualize_turnover(monthly: DataFrame, periods: int = MONTHS_PER_YEAR) -> DataFrame:
    """Add ``turnover_annuo``, the annualized monthly turnover."""
    return monthly.withColumn("turnover_annuo", col("turnover_m") * periods)


def with_dio(monthly: DataFrame, days: float = DAYS_PER_YEAR) -> DataFrame:
    """Add ``dio``, the days inventory outstanding at the annualized turnover; null if there is no turnover."""
    return monthly.withColumn("dio", days_outstanding("turnover_annuo", days))


def compute_turnover_by_month(totals: DataFrame) -> DataFrame:
    """Compute monthly turnover and DIO from ``monthly_totals``.

    The established formula divides the month's total consumption by the mean stock per row, so the
    result scales with the row count. See ``compute_turnover_by_unit`` for a metric that does not.
    """
    monthly = totals.withColumn("stock_med", col("stock_tot") / col("righe"))
    monthly = monthly.withColumn(
        "turnover_m", ratio_or_zero("consumo_tot", "stock_med")
    )
    return with_dio(annualize_turnover(monthly)).select(
        "mese_rif",
        "mese_n",
        "consumo_tot",
        "stock_med",
        "turnover_m",
        "turnover_annuo",
        "dio",
        "righe",
    )


def period_turnover() -> Column:
    """Aggregate ``monthly_totals`` into the period's annualized turnover, counting only months that have rows."""
    turnover = ratio_or_zero(F.sum("consumo_tot"), F.sum("stock_tot") / F.sum("righe"))
    return zeroifnull(turnover * try_divide(lit(MONTHS_PER_YEAR), count("*")))


def mean_dio() -> Column:
    """Aggregate ``monthly_totals`` into the unweighted mean of monthly DIOs, not the DIO of ``period_turnover``."""
    turnover = ratio_or_zero("consumo_tot", col("stock_tot") / col("righe"))
    return avg(days_outstanding(turnover * MONTHS_PER_YEAR))


def compute_headline_kpis(totals: DataFrame) -> DataFrame:
    """Reduce ``monthly_totals`` to one row with period turnover and mean DIO. ``_shown`` columns are for display."""
    headline = totals.agg(
        count("*").cast("int").alias("n_months"),
        period_turnover().alias("turnover_periodo_annuo"),
        mean_dio().alias("dio_medio"),
    )
    return headline.withColumns(
        {
            "turnover_shown": round_half_even("turnover_periodo_annuo", 2),
            "dio_shown": round_half_even("dio_medio", 0),
        }
    )


def compute_turnover_by_unit(kpi_rows: DataFrame) -> DataFrame:
    """Compute turnover and DIO against total stock for each unit of measure, by month and over ``ALL`` months."""
    # There are few distinct raw unit values, so aggregate first and normalize the smaller result.
    partial_totals = (
        kpi_rows.groupBy("uom", "mese_rif")
        .agg(*_total_aggregates())
        .withColumn("uom", normalize_uom("uom"))
    )
    totals = (
        partial_totals.withColumn("mese_rif", explode(array("mese_rif", lit(ALL))))
        .groupBy("uom", "mese_rif")
        .agg(
            *(F.sum(name).alias(name) for name in ("righe", "consumo_tot", "stock_tot"))
        )
    )
    turnover = ratio_or_zero(col("consumo_tot") * MONTHS_PER_YEAR, "stock_tot")
    return with_dio(totals.withColumn("turnover_annuo", turnover))


def summarize_kpi_exclusions(
    inventory: DataFrame, months: Months = REPORT_MONTHS
) -> DataFrame:
    """Summarize rows by month and by the KPIs that include them: ``all``, ``monthly`` only (null code) or ``none``."""
    partial_totals = (
        coerce_measures(inventory)
        .groupBy("mese_rif", isnull("code").alias("no_code"))
        .agg(count("*").alias("righe"), F.sum("outgoing").alias("consumo_tot"))
    )
    month = coalesce(normalize_month("mese_rif"), lit(""))
    counted_in = (
        when(~month.isin(*months), "none")
        .when(col("no_code"), "monthly")
        .otherwise("all")
    )
    totals = partial_totals.groupBy(
        month.alias("mese"), counted_in.alias("counted_in")
    ).agg(F.sum("righe").alias("righe"), F.sum("consumo_tot").alias("consumo_tot"))
    total_rows = inventory.agg(count("*")).scalar()
    return totals.withColumn("row_share", col("righe") / total_rows)


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("righe"),
        F.sum("consumo").alias("consumo_tot"),
        F.sum("stock_avg").alias("stock_tot"),
    ]
