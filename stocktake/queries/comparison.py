"""Queries that profile sheets and tables as entered, and compare raw sheets with their pre-cleaned versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stocktake.functions.text import normalize_month
from stocktake.operators import charts, compare, sheets
from stocktake.queries import inputs
from stocktake.sources.tables import read_synonyms


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, blank cells, duplicate rows and negative cells per sheet."""
    return sheets.compute_sheet_stats(*inputs.read_sheets_and_cells(spark, data_dir))


def compare_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw sheet's counts with those of the pre-cleaned sheet of the same name."""
    return compare.compare_file_stats(file_stats(spark, data_dir))


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the three before/after sheet comparison charts."""
    return charts.build_comparison_series(compare_file_stats(spark, data_dir))


def typed_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, duplicate rows and negative cells per month in the stored dataset."""
    month_col = coalesce(normalize_month("mese_rif"), lit(""))
    inventory_df = (
        inputs.stored_inventory(spark, data_dir)
        .withColumn("mese", month_col)
        .drop("row_id", "mese_rif")
    )
    return compare.compute_table_stats(inventory_df, "mese")


def rows_lost_in_precleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials whose row count differs between a raw sheet and its pre-cleaned version."""
    return sheets.find_preclean_count_mismatches(
        *inputs.read_sheets_and_cells(spark, data_dir), read_synonyms(spark, data_dir)
    )


def identical_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets with identical content: copies, unmodified files and old sheets resubmitted for a new month."""
    return sheets.find_duplicate_sheets(*inputs.read_sheets_and_cells(spark, data_dir))
