"""Discover and decode input workbooks from a manifest, a folder or an archive table."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    left,
    length,
    lit,
    raise_error,
)

from stocktake.errors import UnusableFilesError
from stocktake.sources.files import file_uri, list_files
from stocktake.sources.scratch import new_persistent_path, materialize
from stocktake.sources.sheet import Sheet, decode_files
from stocktake.sources.xlsx import read_xlsx

log = logging.getLogger(__name__)

WORKBOOK_EXTENSION = ".xlsx"
# Maximum number of bad files named in an error message. The message also gives the path of the full report.
_MAX_EXAMPLES = 10


def is_workbook(col_name: str) -> Column:
    """Return whether the file name or path in a column has the workbook extension (case-sensitive)."""
    return col(col_name).endswith(WORKBOOK_EXTENSION)


def scan_workbooks(files: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode the workbooks in ``files`` into blocks. Requires a ``path`` column and either ``content`` or ``uri``."""
    source_col = "content" if "content" in files.columns else "uri"
    return _decode_workbooks(
        files.filter(is_workbook("path")).select("path", source_col), with_rows
    )


def list_workbooks(
    spark: SparkSession, folders: Mapping[str, str], optional: Collection[str] = ()
) -> DataFrame:
    """Filter ``list_files`` to workbooks and add ``file``, the file name without its extension."""
    files = list_files(spark, folders, optional).filter(is_workbook("name"))
    stem = left("name", length("name") - len(WORKBOOK_EXTENSION))
    return files.select("folder", "name", stem.alias("file"), "size_bytes", "uri")


def scan_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    optional: Collection[str] = (),
    with_rows: bool = True,
) -> DataFrame:
    """Decode every workbook returned by ``list_workbooks`` into blocks."""
    return _decode_workbooks(list_workbooks(spark, folders, optional), with_rows)


def scan_manifest(
    manifest: DataFrame, folder: str, reader: Callable[[BinaryIO], Sheet] = read_xlsx
) -> DataFrame:
    """Decode each ``file`` in the manifest into blocks that include the manifest's columns.

    Tasks open their files by name, so the folder is never listed and other files are never read.
    Raises ``UnusableFilesError`` if a listed file is missing or unreadable.
    """
    files = manifest.withColumn("uri", file_uri(manifest.sparkSession, folder, "file"))
    return require_readable_files(decode_files(files, reader), col("file"))


def require_readable_files(blocks: DataFrame, path_col: Column) -> DataFrame:
    """Materialize the blocks in a scratch table and raise ``UnusableFilesError`` if any file is unreadable."""
    decoded = materialize(blocks, "blocks")
    if error := write_error_report(decoded, path_col):
        raise error
    return decoded


def warn_on_unreadable_files(blocks: DataFrame) -> DataFrame:
    """Materialize the blocks in a scratch table and log a warning that reports unreadable files by ``path``."""
    decoded = materialize(blocks, "blocks")
    if error := write_error_report(decoded, col("path")):
        log.warning("%s", error)
    return decoded


def write_error_report(files: DataFrame, path_col: Column) -> UnusableFilesError | None:
    """Write any files with a ``problem`` to a persistent report table, separate from job output.

    Returns an error describing those files, or ``None`` if there are none.
    """
    failed_files = files.filter(isnotnull("problem")).select(
        path_col.alias("path"), "problem"
    )
    examples = [
        ": ".join(row) for row in failed_files.orderBy("path").take(_MAX_EXAMPLES)
    ]
    if not examples:
        return None
    report_path = new_persistent_path(files.sparkSession, "unusable-files")
    observation = Observation()
    failed_files.observe(observation, count("*").alias("files")).write.parquet(
        report_path
    )
    message = f"{observation.get['files']} file(s) cannot be loaded, among them: {'; '.join(examples)}"
    return UnusableFilesError(
        f"{message}. All are listed in {report_path}", report_path
    )


def add_period_columns(
    files: DataFrame, manifest: DataFrame, skip_unlisted: bool = False
) -> DataFrame:
    """Join the manifest on the exact ``file`` name to add the month and load position.

    A file missing from the manifest fails the query unless ``skip_unlisted`` is set.
    """
    if skip_unlisted:
        return files.join(manifest, "file")
    unlisted_error = raise_error(
        concat(lit("The manifest gives no month for "), "file")
    )
    return files.join(manifest, "file", "left").withColumn(
        "mese_rif", coalesce("mese_rif", unlisted_error)
    )


def _decode_workbooks(files: DataFrame, with_rows: bool) -> DataFrame:
    return decode_files(files, partial(read_xlsx, with_cells=with_rows), with_rows)
