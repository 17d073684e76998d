"""I/O for the cleaned dataset, written by the quality job and read by the KPI and dictionary jobs."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from stocktake.errors import InputError
from stocktake.functions.order import get_order_columns
from stocktake.functions.text import null_if_placeholder
from stocktake.sources.published import Table
from stocktake.sources.storage import Location, escape_glob


def write_dataset(
    inventory_df: DataFrame, path: str, stamp: str | None = None
) -> DataFrame:
    """Replace the stored dataset, partitioned by month, and return it as read back from storage."""
    table = Table(inventory_df.sparkSession, path)
    table.write_months(inventory_df, keep_others=False, stamp=stamp)
    return table.read()


def scan_dataset(
    spark: SparkSession, path: str, months: Collection[str] | None = None
) -> DataFrame:
    """Load a dataset for analysis, raising ``InputError`` if none exists.

    For a dataset written by ``write_dataset``, placeholder codes left by cleaning are replaced with null
    so that they do not count as materials, and partitions outside ``months`` are pruned.
    Any other Parquet path is read as is, with a ``row_id`` based on file order added if it has no ordering columns.
    """
    table = Table(spark, path)
    if table.current():
        table_df = table.read() if months is None else table.read_months(months)
        return (
            table_df.withColumn("code", null_if_placeholder("code"))
            if "code" in table_df.columns
            else table_df
        )
    location = Location(spark, path)
    if not location.exists() or location.names("edition-*"):
        raise InputError(f"No dataset at {path}; run the quality job first")
    try:
        parquet_df = spark.read.parquet(escape_glob(location.uri))
    except AnalysisException as error:
        raise InputError(f"No dataset at {path}: {error.getCondition()}") from error
    if get_order_columns(parquet_df):
        return parquet_df
    return parquet_df.withColumn(
        "row_id", struct("_metadata.file_path", "_metadata.row_index")
    )
