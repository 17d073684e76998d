"""Pre-load validation of delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, isnotnull, lit, nullif, when

from stocktake.functions.columns import typed_literal
from stocktake.operators.compare import SIDES
from stocktake.operators.headers import match_headers, source_column
from stocktake.operators.ranking import with_position
from stocktake.schema import MEASURES
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.sheet import summarize_files
from stocktake.sources.workbooks import is_workbook, scan_workbooks

# Without these columns, a sheet would load with zero quantities or no material codes.
REQUIRED_TARGETS = ("code", *MEASURES)


def check_manifest(
    files: DataFrame, manifest: DataFrame, folders: Sequence[str] = SIDES
) -> DataFrame:
    """Mark each file as ``ok``, ``missing`` (not in a folder) or ``unlisted`` (a workbook not in the manifest).

    ``files`` must have ``folder``, ``name`` and ``modified_at``. File contents are not read.
    """
    expected = manifest.withColumn(
        "folder", explode(typed_literal(list(folders), "array<string>"))
    )
    actual = files.filter(col("folder").isin(*folders)).select(
        "folder", col("name").alias("file"), "modified_at"
    )
    is_listed = isnotnull("src_idx")
    is_present = isnotnull("modified_at")
    status = when(~is_listed, "unlisted").when(~is_present, "missing").otherwise("ok")
    joined = expected.join(actual, ["folder", "file"], "full").filter(
        is_listed | is_workbook("file")
    )
    return joined.select(
        "folder", "file", status.alias("status"), "src_idx", "mese_rif", "modified_at"
    )


def validate_workbooks(
    files: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Assign each file a ``status``: ``ignored``, ``unreadable``, ``empty``, ``unmapped`` or ``ok``.

    ``files`` must have ``path`` and either ``content`` or ``uri``. Invalid content never raises an error.
    """
    sheets = match_headers(
        summarize_files(scan_workbooks(files, with_rows=False)), synonyms
    )
    missing_targets = concat_ws(
        ",",
        *(when(source_column(target).isNull(), target) for target in REQUIRED_TARGETS)
    )
    checked = sheets.withColumn(
        "missing_targets", when(col("righe") > 0, nullif(missing_targets, lit("")))
    )
    status = (
        when(isnotnull("problem"), "unreadable")
        .when(col("righe") == 0, "empty")
        .when(isnotnull("missing_targets"), "unmapped")
        .otherwise("ok")
    )
    ignored = files.filter(~is_workbook("path")).select(
        "path", lit("ignored").alias("status")
    )
    results = checked.select("path", status.alias("status"), "righe", "missing_targets")
    return results.unionByName(ignored, allowMissingColumns=True)


def list_folder_contents(blocks: DataFrame) -> DataFrame:
    """List each file from ``scan_folders`` with its position by name within its folder and its sheet dimensions."""
    files = summarize_files(blocks).select(
        "folder", "name", "file", "size_bytes", "righe", "colonne"
    )
    ranked = with_position(files, ["name"], ["folder"])
    return ranked.select("folder", "file", "position", "size_bytes", "righe", "colonne")
