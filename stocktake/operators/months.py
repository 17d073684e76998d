"""Align rows with the reporting calendar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktake.functions.columns import create_literal_df
from stocktake.functions.text import month_name, month_ordinal
from stocktake.settings import REPORT_MONTHS, Months


def filter_known_months(df: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Filter to ``months``, ignoring case and padding, then set the canonical month name and add ``mese_n``."""
    filtered = df.withColumn("mese_n", month_ordinal("mese_rif", months)).filter(
        col("mese_n").isNotNull()
    )
    return filtered.withColumn("mese_rif", month_name("mese_n", months))


def align_to_months(per_month: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Return one row per calendar month, keyed by ``mese, mese_n``, with nulls if no ``mese_rif`` matches exactly."""
    calendar = create_literal_df(
        per_month.sparkSession, months.items(), "mese string, mese_n bigint"
    )
    filtered = per_month.filter(col("mese_rif").isin(*months)).withColumnRenamed(
        "mese_rif", "mese"
    )
    return calendar.join(filtered, "mese", "left")


def sort_by_month(df: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Sort rows in calendar order, with unknown months last."""
    return df.orderBy(month_ordinal("mese_rif", months).asc_nulls_last(), "mese_rif")
