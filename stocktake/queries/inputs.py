"""Input readers and staging helpers shared by the queries."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from stocktake.operators.items import classify_items
from stocktake.operators.prefilter import bloom_prefilter
from stocktake.operators.turnover import prepare_kpi_rows
from stocktake.schema import LOAD_ORDER
from stocktake.sources.files import restore_files
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.storage import Location
from stocktake.sources.tables import ensure_min_partitions, read_months, read_table


def stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned source rows in the standard schema."""
    return read_table(spark, data_dir, "stock_lines")


def read_lines_for_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``stock_lines`` with enough partitions for queries that parse every value."""
    return ensure_min_partitions(stock_lines(spark, data_dir), *LOAD_ORDER)


def stored_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated dataset, including any manual edits."""
    return read_table(spark, data_dir, "stored_inventory")


def read_stored_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rows used to compute the KPIs."""
    return prepare_kpi_rows(
        stored_inventory(spark, data_dir), read_months(spark, data_dir)
    )


def read_stored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored materials with their averages and classifications."""
    return classify_items(read_stored_kpi_rows(spark, data_dir))


def read_sheets_and_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the metadata and cells of the sheets supplied as cell-level records."""
    return read_table(spark, data_dir, "sheets"), read_table(
        spark, data_dir, "sheet_cells"
    )


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest of workbooks to load, with their load order and month."""
    return read_table(spark, data_dir, "load_manifest")


def read_workbook_archive(
    spark: SparkSession, data_dir: str, *folders: str
) -> DataFrame:
    """Read the archived source files with their binary content, filtered to ``folders`` if given."""
    archive_df = read_table(spark, data_dir, "workbooks")
    if folders:
        archive_df = archive_df.filter(
            reduce(or_, (col("path").startswith(f"{folder}/") for folder in folders))
        )
    return ensure_min_partitions(archive_df, "path")


def create_empty_input_dir(spark: SparkSession) -> str:
    """Create a scratch directory with empty ``raw`` and ``clean`` folders and return its path."""
    root = new_scratch_path(spark, "delivery")
    for folder in ("raw", "clean"):
        Location(spark, f"{root}/{folder}").make_folder()
    return root


def restore_input_dir(spark: SparkSession, data_dir: str, *folders: str) -> str:
    """Restore the archived files under ``folders`` to a new scratch directory, preserving their original layout."""
    root = create_empty_input_dir(spark)
    restore_files(read_workbook_archive(spark, data_dir, *folders), root)
    return root


def restore_manifest_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the pre-cleaned workbooks in the manifest to a new scratch directory and return its path."""
    root = create_empty_input_dir(spark)
    paths_df = load_manifest(spark, data_dir).select(
        concat(lit("clean/"), "file").alias("path")
    )
    restore_files(
        bloom_prefilter(
            read_workbook_archive(spark, data_dir, "clean"), paths_df, "path"
        ),
        root,
    )
    return f"{root}/clean"
