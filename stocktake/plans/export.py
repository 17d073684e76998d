"""Export cell-level sheet data to one CSV file per sheet, and load it back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from stocktake.operators.headers import cell_value, match_headers, source_columns
from stocktake.operators.prefilter import bloom_prefilter
from stocktake.operators.sheets import collect_row_cells, row_salt, sheet_rows
from stocktake.operators.skew import USED_SALTS, salted_join, collect_used_salts
from stocktake.schema import SHEET_COLUMNS
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.delimited import format_csv_line, scan_numbered_csv, write_lines
from stocktake.sources.files import file_uri
from stocktake.sources.scratch import materialize
from stocktake.sources.sheet import MISSING, write_files
from stocktake.sources.storage import Location
from stocktake.sources.workbooks import write_error_report


def export_sheets(sheets: DataFrame, cells: DataFrame, folder: str) -> DataFrame:
    """Write each sheet to ``folder/<sheet_id>.csv``, and return the manifest: ``sheet_id, file, mese_rif, colonne``.

    The first column holds the row numbers. Formatting a large sheet is distributed across all tasks, so the
    task that writes its file only has to copy preformatted lines.
    """
    cells = bloom_prefilter(cells, sheets, "sheet_id")
    layouts = cells.groupBy("sheet_id").agg(
        sort_array(collect_set("col_idx")).alias("columns"),
        collect_row_cells(col("row_idx") == 0).alias("cells"),
        collect_used_salts(row_salt()),
    )
    file_name = concat("sheet_id", lit(".csv"))
    headers = materialize(
        sheets.select("sheet_id", "mese_rif").join(layouts, "sheet_id", "left"),
        "layouts",
    )
    data_rows = salted_join(
        sheet_rows(cells), headers.drop("cells", "mese_rif"), ["sheet_id"], row_salt()
    )
    rows = data_rows.union(
        headers.withColumn("row_idx", lit(0)).select(*data_rows.columns)
    )

    row_label = when(col("row_idx") == 0, "row_idx").otherwise(
        col("row_idx").cast("string")
    )
    line = format_csv_line(
        concat(array(row_label), coalesce(transform("columns", cell_value), array()))
    )
    uri = file_uri(sheets.sparkSession, folder, file_name)
    Location(sheets.sparkSession, folder).make_folder()
    write_files(
        rows.select(uri.alias("uri"), "row_idx", line.alias("content")), write_lines
    )
    return headers.select(
        "sheet_id",
        file_name.alias("file"),
        "mese_rif",
        zeroifnull(array_size("columns")).alias("colonne"),
    )


def load_exported_sheets(
    manifest: DataFrame, folder: str, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Load the manifest's files, mapping each file's header to the standard schema.

    Raises ``UnusableFilesError`` unless every listed file exists and has exactly one record without a row number.
    """
    records = scan_numbered_csv(
        manifest.sparkSession, folder, manifest.agg(F.max("colonne")).first()[0] or 0
    )
    is_header = isnull("row_idx")
    file_headers = records.groupBy("file").agg(
        count_if(is_header).alias("headers"),
        F.max(when(is_header, col("fields"))).alias("names"),
        collect_used_salts(row_salt()),
    )
    problem = when(isnull("headers"), MISSING).when(
        col("headers") != 1, "unreadable (rows are not numbered)"
    )
    files = materialize(
        manifest.join(file_headers, "file", "left").withColumn("problem", problem),
        "csv-headers",
    )
    if error := write_error_report(files, col("file")):
        raise error

    header_cells = transform(
        "names", lambda name, index: struct(index.alias("col_idx"), name.alias("value"))
    )
    matched = match_headers(
        files.withColumn(
            "header", F.filter(header_cells, lambda cell: cell["value"].isNotNull())
        ),
        synonyms,
    )
    mapping = matched.select(
        "file", "sheet_id", "mese_rif", source_columns(), USED_SALTS
    )
    standard_cols = (
        get("fields", col("sources")[index]).alias(name)
        for index, name in enumerate(SHEET_COLUMNS)
    )
    rows = salted_join(records.filter(~is_header), mapping, ["file"], row_salt())
    return rows.select("sheet_id", "row_idx", *standard_cols, "mese_rif")
