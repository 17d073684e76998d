"""Operators for sheets in long format, one record per cell: ``sheet_id, row_idx, col_idx, kind, value``.

Row 0 is the header, and blank cells may be omitted. Sheet size is unbounded, so no aggregation here
collects more than one sheet row per group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    floor,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stocktake.functions.numbers import sum_if
from stocktake.functions.text import fold, normalize_code
from stocktake.operators.compare import CLEAN, RAW, compute_file_stats
from stocktake.operators.headers import (
    NO_MATCH,
    common_columns,
    match_headers,
    source_column,
    source_columns,
)
from stocktake.operators.prefilter import bloom_prefilter
from stocktake.operators.skew import (
    USED_SALTS,
    deterministic_salt,
    salted_join,
    collect_used_salts,
    with_group_aggregates,
)
from stocktake.settings import HEADER_SYNONYMS, Synonyms

# Consecutive rows share a salt, so only long sheets are split and have their header metadata replicated.
_ROWS_PER_SALT = 1024
# Number of independent 64-bit hashes in a sheet's fingerprint.
_FINGERPRINT_HASH_COUNT = 3


def row_salt() -> Column:
    """Return the salt for joining a sheet's cells or rows to the output of ``build_sheet_headers``."""
    return deterministic_salt(floor(col("row_idx") / _ROWS_PER_SALT))


def filter_header_cells(cells: DataFrame) -> DataFrame:
    """Return the cells of the header row."""
    return cells.filter(col("row_idx") == 0)


def filter_data_cells(cells: DataFrame) -> DataFrame:
    """Return the non-blank cells below the header."""
    return cells.filter((col("row_idx") > 0) & col("value").isNotNull())


def collect_row_cells(condition: Column) -> Column:
    """Aggregate the cells matching ``condition`` in column order. They must belong to a single sheet row."""
    return sort_array(collect_list(when(condition, struct("col_idx", "kind", "value"))))


def sheet_rows(cells: DataFrame) -> DataFrame:
    """Return ``sheet_id, row_idx, cells`` for each data row, including blank rows."""
    data_cells = cells.filter(col("row_idx") > 0)
    return data_cells.groupBy("sheet_id", "row_idx").agg(
        collect_row_cells(isnotnull("value")).alias("cells")
    )


def build_sheet_headers(
    sheets: DataFrame, cells: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Add ``header`` cells and ``matches`` to each sheet, ready for a join salted by ``row_salt``."""
    is_header_cell = (col("row_idx") == 0) & isnotnull("value")
    headers = cells.groupBy("sheet_id").agg(
        collect_row_cells(is_header_cell).alias("header"),
        collect_used_salts(row_salt()),
    )
    return match_headers(sheets.join(headers, "sheet_id", "left"), synonyms)


def filter_sheets_to_load(sheets: DataFrame) -> DataFrame:
    """Return the pre-cleaned sheets that have a reference month."""
    return sheets.filter((col("folder") == CLEAN) & col("mese_rif").isNotNull())


def resolve_headers(
    sheets: DataFrame, cells: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Return the source column and match kind for each sheet and target column."""
    return build_sheet_headers(sheets, filter_header_cells(cells), synonyms).select(
        "sheet_id", inline("matches")
    )


def integrate_sheets(
    sheets: DataFrame, cells: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Map all data rows of ``sheets`` to the common schema and add their sheet's month. Values are not cleaned."""
    cells = bloom_prefilter(cells, sheets, "sheet_id")
    mapping = build_sheet_headers(sheets, cells, synonyms).select(
        "sheet_id", "mese_rif", source_columns(), USED_SALTS
    )
    rows = salted_join(sheet_rows(cells), mapping, ["sheet_id"], row_salt())
    return rows.select("sheet_id", "row_idx", *common_columns(), "mese_rif")


def audit_header_mapping(
    sheets: DataFrame, cells: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Count sheets, columns and non-blank cells per header-to-target mapping, including unmatched headers."""
    columns = build_sheet_headers(sheets, filter_header_cells(cells), synonyms).select(
        "sheet_id", "matches", inline("header")
    )
    non_null_counts = filter_data_cells(cells).groupBy("sheet_id", "col_idx").count()
    column_matches = F.filter(
        "matches", lambda match: match["col_idx"] == col("col_idx")
    )
    mappings = columns.withColumn("use", explode_outer(column_matches)).join(
        non_null_counts, ["sheet_id", "col_idx"], "left"
    )
    return mappings.groupBy(
        fold("value").alias("header_norm"),
        coalesce("use.target", lit(NO_MATCH)).alias("target"),
        coalesce("use.match_kind", lit(NO_MATCH)).alias("match_kind"),
    ).agg(
        count_distinct("sheet_id").alias("n_sheets"),
        count("*").alias("n_columns"),
        zeroifnull(F.sum("count")).alias("filled_cells"),
    )


def infer_sheet_column_types(cells: DataFrame) -> DataFrame:
    """Infer the type of each sheet column. A single text value makes an otherwise numeric column ``string``."""
    is_data_row = col("row_idx") > 0
    value = col("value")
    value_counts = cells.groupBy(
        "sheet_id", "col_idx", "kind", when(is_data_row, value).alias("value")
    ).count()

    def count_cells_if(condition: Column) -> Column:
        return sum_if(value.isNotNull() & condition, "count")

    kind = col("kind")
    column_stats = value_counts.groupBy("sheet_id", "col_idx").agg(
        count(value).alias("cardinalita"),
        count_cells_if(lit(True)).alias("filled"),
        count_cells_if(kind == "number").alias("numbers"),
        count_cells_if((kind == "number") & value.rlike(r"\A-?[0-9]+\z")).alias(
            "integers"
        ),
        count_cells_if(kind == "boolean").alias("booleans"),
        count_cells_if(kind == "datetime").alias("datetimes"),
    )
    sheet_row_counts = (
        cells.filter(is_data_row)
        .groupBy("sheet_id")
        .agg(count_distinct("row_idx").alias("righe"))
    )
    headers = filter_header_cells(cells).select(
        "sheet_id", "col_idx", value.alias("header")
    )
    row_count = zeroifnull("righe")
    non_null_count = col("filled")
    inferred_type = (
        when(row_count == 0, "string")
        .when(col("integers") == row_count, "integer")
        .when(col("numbers") == non_null_count, "float")
        .when(col("booleans") == row_count, "boolean")
        .when(col("datetimes") == non_null_count, "datetime")
        .otherwise("string")
    )
    profile = column_stats.join(headers, ["sheet_id", "col_idx"], "left").join(
        sheet_row_counts, "sheet_id", "left"
    )
    return profile.select(
        "sheet_id",
        "col_idx",
        "header",
        inferred_type.alias("tipo"),
        (row_count - non_null_count).alias("null_n"),
        "numbers",
        "cardinalita",
    )


def compute_sheet_stats(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``compute_file_stats`` output for each sheet, with its ``folder`` and ``file``."""
    column_counts = cells.groupBy("sheet_id").agg(
        count_distinct("col_idx").alias("colonne")
    )
    files = sheets.select("sheet_id", "folder", "file").join(
        column_counts, "sheet_id", "left"
    )
    return compute_file_stats(files, sheet_rows(cells), ["sheet_id"])


def find_preclean_count_mismatches(
    sheets: DataFrame, cells: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Find codes whose row count differs between a pre-cleaned sheet and the raw sheet of the same name."""
    headers = build_sheet_headers(
        sheets.filter(col("folder").isin(RAW, CLEAN)), cells, synonyms
    )
    code_columns = headers.select(
        "sheet_id", "folder", "file", source_column("code").alias("col_idx"), USED_SALTS
    )
    # Each window partition holds only the raw and pre-cleaned sheets for one file name.
    paired = code_columns.withColumn(
        "sides", count("col_idx").over(Window.partitionBy("file"))
    ).filter("sides = 2")
    codes = salted_join(
        filter_data_cells(cells), paired, ["sheet_id", "col_idx"], row_salt()
    )
    counts = codes.groupBy("file", normalize_code("value").alias("code")).agg(
        count_if(col("folder") == RAW).alias("righe_raw"),
        count_if(col("folder") == CLEAN).alias("righe_clean"),
    )
    raw_count = col("righe_raw")
    clean_count = col("righe_clean")
    status = (
        when(clean_count == 0, "lost")
        .when(raw_count == 0, "added")
        .when(clean_count < raw_count, "fewer")
        .otherwise("more")
    )
    return counts.filter((col("code") != "") & (raw_count != clean_count)).withColumn(
        "status", status
    )


def find_duplicate_sheets(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Find sheets with data whose non-blank cells equal another sheet's, with the size of each duplicate group.

    Sheets are compared by cell count and a 192-bit fingerprint. The fingerprint is an order-independent XOR
    of cell hashes, so each task computes a partial aggregate and no cells are shuffled.
    """
    cell_columns = ("row_idx", "col_idx", "kind", "value")
    hashes = (
        bit_xor(xxhash64(lit(seed), *cell_columns))
        for seed in range(_FINGERPRINT_HASH_COUNT)
    )
    fingerprints = (
        cells.filter(col("value").isNotNull())
        .groupBy("sheet_id")
        .agg(
            array(count("*"), *hashes).alias("fingerprint"),
            F.max("row_idx").alias("last_row"),
        )
    )
    duplicates = with_group_aggregates(
        sheets.join(fingerprints.filter(col("last_row") > 0), "sheet_id"),
        ["fingerprint"],
        [
            F.min("sheet_id").alias("first_sheet_id"),
            count("*").alias("copies"),
            count_distinct("mese_rif").alias("n_months"),
        ],
        deterministic_salt("sheet_id"),
        having=col("copies") > 1,
    )
    return duplicates.select(
        "sheet_id", "folder", "file", "mese_rif", "first_sheet_id", "copies", "n_months"
    )
