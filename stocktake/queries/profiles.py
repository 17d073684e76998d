"""Exact and sketch-based column profiling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from stocktake.operators import outliers, profile, sketches
from stocktake.queries import inputs
from stocktake.sources.published import Table
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.tables import read_months


def profile_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality, null rate, string lengths and numeric range of each raw column."""
    return profile.profile_text_columns(inputs.stock_lines(spark, data_dir))


def column_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored column's type, null rate and range (the data dictionary fields that need no shuffle)."""
    stored_df = inputs.stored_inventory(spark, data_dir)
    return profile.summarize_columns(stored_df, profile.get_data_columns(stored_df))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each stored column."""
    stored_df = inputs.stored_inventory(spark, data_dir)
    columns = profile.get_data_columns(stored_df)
    return profile.column_cardinality(
        profile.distinct_values(stored_df, columns), columns
    )


def column_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct values of each stored column, in type-specific value columns."""
    stored_df = inputs.stored_inventory(spark, data_dir)
    examples_df = profile.get_column_examples(
        profile.distinct_values(stored_df, profile.get_data_columns(stored_df))
    )
    text_only = when(isnull("number_value"), col("text_value"))
    return examples_df.withColumn("text_value", text_only).withColumnRenamed(
        "first", "first_row_id"
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each stored text column, showing its observed domain and hot keys."""
    return profile.get_top_values(
        inputs.stored_inventory(spark, data_dir),
        ["code", "description", "uom", "mese_rif"],
    )


def measure_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by month. A jump in the median suggests that a month was loaded incorrectly."""
    return outliers.profile_measures_by_month(
        inputs.stored_inventory(spark, data_dir), read_months(spark, data_dir)
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each material's stored quantities, such as values missing a decimal point."""
    return outliers.find_quantity_outliers(inputs.stored_inventory(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column."""
    return sketches.approx_column_cardinality(inputs.stock_lines(spark, data_dir))


def approx_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per month of raw data and use them to estimate monthly and cumulative distinct materials."""
    table = Table(spark, new_scratch_path(spark, "month-sketches"))
    table.write_months(
        sketches.month_sketches(inputs.stock_lines(spark, data_dir)), keep_others=True
    )
    return sketches.estimate_coverage_from_sketches(
        table.read(), read_months(spark, data_dir)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of each raw measure by month."""
    return sketches.approx_measure_quantiles(inputs.stock_lines(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent codes, descriptions and units in the raw rows."""
    return sketches.approx_frequent_values(inputs.stock_lines(spark, data_dir))
