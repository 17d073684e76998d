"""Queries that apply incoming rows to a copy of the stored dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocktake.operators import merge
from stocktake.operators.history import monthly_states
from stocktake.operators.series import latest_month
from stocktake.plans import maintenance
from stocktake.queries import inputs
from stocktake.schema import INVENTORY_COLUMNS
from stocktake.sources.scratch import new_scratch_path


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming months that are not yet stored and return the dataset. Appends twice to simulate a retry."""
    path = _create_working_copy(spark, data_dir, "origin", "stored")
    incoming_df = _delivery(spark, data_dir).withColumn("origin", lit("appended"))
    maintenance.append_new_months(incoming_df, path)
    return maintenance.append_new_months(incoming_df, path)


def reload_month(
    spark: SparkSession, data_dir: str, month: str = "LUGLIO"
) -> DataFrame:
    """Overwrite one month with its incoming rows and return the dataset."""
    path = _create_working_copy(spark, data_dir, "origin", "stored")
    return maintenance.reload_month(
        _delivery(spark, data_dir).withColumn("origin", lit("reloaded")), path, month
    )


def upsert_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rows and return the dataset with each row marked as kept, updated or inserted."""
    path = _create_working_copy(spark, data_dir, "action", merge.KEPT)
    return maintenance.upsert_inventory(_delivery(spark, data_dir), path)


def dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a full reload would add, remove or change in the stored dataset."""
    return merge.diff_dataset(
        inputs.stored_inventory(spark, data_dir),
        inputs.read_lines_for_cleaning(spark, data_dir),
    )


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store SCD Type 2 history of material descriptions and units for earlier months, then merge the latest month."""
    kpi_df = inputs.read_stored_kpi_rows(spark, data_dir)
    path = new_scratch_path(spark, "history")
    is_latest = col("mese_n") == latest_month(kpi_df)
    maintenance.store_history(monthly_states(kpi_df.filter(~is_latest)), path)
    return maintenance.merge_history_month(
        monthly_states(kpi_df.filter(is_latest)), path
    )


def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.clean_delivery(inputs.read_lines_for_cleaning(spark, data_dir))


def _create_working_copy(
    spark: SparkSession, data_dir: str, mark_column: str, mark: str
) -> str:
    path = new_scratch_path(spark, "dataset")
    stored_df = inputs.stored_inventory(spark, data_dir).select(
        *INVENTORY_COLUMNS, lit(mark).alias(mark_column)
    )
    maintenance.import_dataset(stored_df, path)
    return path
