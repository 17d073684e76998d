"""Queries that ingest source files and sheets and map their headers to the standard schema."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import deliveries, sheets
from stocktake.operators.headers import standardize_blocks
from stocktake.plans.export import export_sheets, load_exported_sheets
from stocktake.plans.quarantine import quarantine_workbooks
from stocktake.queries import inputs
from stocktake.sources import workbooks
from stocktake.sources.files import split_archive_paths
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.sheet import explode_block_cells, summarize_files
from stocktake.sources.tables import read_synonyms, read_table


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the archived workbooks with its header and type. Unreadable files are reported by path."""
    blocks_df = workbooks.scan_workbooks(inputs.read_workbook_archive(spark, data_dir))
    return explode_block_cells(workbooks.warn_on_unreadable_files(blocks_df), "path")


def scan_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List workbooks in the raw, clean and archive folders in name order, with file size and sheet dimensions."""
    folder_names = ("raw", "clean", "archive")
    input_dir = inputs.restore_input_dir(spark, data_dir, *folder_names)
    folders = {name: f"{input_dir}/{name}" for name in folder_names}
    return deliveries.list_folder_contents(
        workbooks.scan_folders(spark, folders, optional=folders, with_rows=False)
    )


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns per workbook in the manifest. Like a load, fails if any is missing or unreadable."""
    return summarize_files(_scan_manifest_blocks(spark, data_dir)).select(
        "src_idx", "file", "mese_rif", "righe", "colonne"
    )


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the manifest workbooks' uncleaned rows to the standard schema. Fails if a file is missing or unreadable."""
    return standardize_blocks(
        _scan_manifest_blocks(spark, data_dir), read_synonyms(spark, data_dir)
    )


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and clean folders with the manifest, flagging missing files and unlisted workbooks."""
    files_df = split_archive_paths(read_table(spark, data_dir, "workbooks"))
    return deliveries.check_manifest(files_df, inputs.load_manifest(spark, data_dir))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's validation status and failure reason, adding unusable files to a quarantine list."""
    archive_df = inputs.read_workbook_archive(spark, data_dir)
    output_dir = new_scratch_path(spark, "validation")
    return quarantine_workbooks(archive_df, output_dir, read_synonyms(spark, data_dir))[
        "file_status"
    ]


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source column for each standard column in each sheet."""
    return sheets.resolve_headers(
        *inputs.read_sheets_and_cells(spark, data_dir), read_synonyms(spark, data_dir)
    )


def integrate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the uncleaned rows of all sheets selected for loading to the standard schema."""
    sheets_df, cells_df = inputs.read_sheets_and_cells(spark, data_dir)
    return sheets.integrate_sheets(
        sheets.filter_sheets_to_load(sheets_df),
        cells_df,
        read_synonyms(spark, data_dir),
    )


def integrate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sheets selected for loading as CSV files, then read each back using its own header row."""
    sheets_df, cells_df = inputs.read_sheets_and_cells(spark, data_dir)
    export_dir = new_scratch_path(spark, "csv")
    manifest = export_sheets(
        sheets.filter_sheets_to_load(sheets_df), cells_df, export_dir
    )
    return load_exported_sheets(manifest, export_dir, read_synonyms(spark, data_dir))


def header_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header with its target column, match type and non-null value count."""
    return sheets.audit_header_mapping(
        *inputs.read_sheets_and_cells(spark, data_dir), read_synonyms(spark, data_dir)
    )


def sheet_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every sheet column to reveal numeric columns that contain unexpected text."""
    return sheets.infer_sheet_column_types(read_table(spark, data_dir, "sheet_cells"))


def _scan_manifest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.scan_manifest(
        inputs.load_manifest(spark, data_dir),
        inputs.restore_manifest_files(spark, data_dir),
    )
