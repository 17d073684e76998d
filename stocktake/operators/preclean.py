"""Automate the pre-cleaning that is otherwise done manually before a sheet is loaded.

Removes padding and non-data rows without guessing at ambiguous values. Headers, code formatting, negatives
and unparseable quantities are left for the quality job to measure and clean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    exists,
    size,
    struct,
    transform,
    when,
)

from stocktake.functions.numbers import repair_number, sum_if
from stocktake.functions.text import normalize_uom, strip
from stocktake.operators.headers import (
    cell_value,
    match_headers,
    source_column,
    source_columns,
)
from stocktake.schema import MEASURES
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.sheet import explode_block_rows
from stocktake.sources.xlsx import MISSING_TEXTS

DATA, BLANK, TOTAL = "data", "blank", "total"
_TOTAL_LABEL_PATTERN = (
    r"(?i)\A(?:sub|grand )?total[eis]?(?: generale| complessivo)?:?\z"
)


def preclean_rows(blocks: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS) -> DataFrame:
    """Pre-clean and deduplicate rows per file ``name``, returning ``row_idx, cells, role, copies, repairs, doubts``.

    Strings are trimmed, and quantities stored as text are converted to numbers when unambiguous. ``doubts`` counts
    those that contain a digit but remain text. ``role`` classifies each row as data, blank or total; a total row
    has a label such as *Totale* and no code.
    """
    mapped = match_headers(blocks, synonyms).select(
        "name",
        "rows",
        *(source_column(name).alias(f"{name}_at") for name in ("code", "uom")),
        source_columns(MEASURES),
    )
    rows = explode_block_rows(mapped, "name", "code_at", "uom_at", "sources")
    unit = normalize_uom(cell_value(col("uom_at")))

    def parse_cell(cell: Column) -> Column:
        is_text_quantity = (cell["kind"] == "string") & array_contains(
            "sources", cell["col_idx"]
        )
        number = when(is_text_quantity, repair_number(cell["value"], unit))
        has_digit = when(is_text_quantity & cell["value"].rlike(r"\d"), True)
        return (
            cell.withField("value", strip(cell["value"]))
            .withField("number", number)
            .withField("figure", has_digit)
        )

    def apply_repair(cell: Column) -> Column:
        kind = when(cell["number"].isNotNull(), "number").otherwise(cell["kind"])
        value = coalesce(cell["number"], cell["value"])
        return struct(
            cell["col_idx"].alias("col_idx"), kind.alias("kind"), value.alias("value")
        )

    non_missing_cells = F.filter(
        transform("cells", parse_cell), lambda cell: ~cell["value"].isin(*MISSING_TEXTS)
    )
    cleaned = rows.withColumn("inspected", non_missing_cells).withColumn(
        "cells", transform("inspected", apply_repair)
    )
    repair_count = size(array_compact("inspected.number"))
    distinct_rows = cleaned.groupBy("name", "code_at", "cells").agg(
        F.min("row_idx").alias("row_idx"),
        count("*").alias("copies"),
        F.sum(repair_count).alias("repairs"),
        F.sum(size(array_compact("inspected.figure")) - repair_count).alias("doubts"),
    )
    is_total = cell_value(col("code_at")).isNull() & exists(
        "cells", lambda cell: cell["value"].rlike(_TOTAL_LABEL_PATTERN)
    )
    role = when(size("cells") == 0, BLANK).when(is_total, TOTAL).otherwise(DATA)
    return distinct_rows.withColumn("role", role).drop("code_at")


def summarize_preclean(rows: DataFrame) -> DataFrame:
    """Summarize the output of ``preclean_rows`` per file ``name``. The four row outcome counts sum to ``righe_raw``."""
    role, copies = col("role"), col("copies")
    return rows.groupBy("name").agg(
        F.sum(copies).alias("righe_raw"),
        sum_if(role == BLANK, copies).alias("blank_rows"),
        sum_if(role == TOTAL, copies).alias("total_rows"),
        sum_if(role == DATA, copies - 1).alias("repeated_rows"),
        count_if(role == DATA).alias("righe_clean"),
        F.sum("repairs").alias("repaired_numbers"),
        F.sum("doubts").alias("doubtful_numbers"),
    )
