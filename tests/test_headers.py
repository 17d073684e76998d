"""Test the mapping of source headers to standard columns."""

import pytest

from stocktake.operators.headers import standardize_columns, union_snapshots
from stocktake.operators.sheets import resolve_headers
from stocktake.schema import SHEET_COLUMNS
from stocktake.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows
from tests.workbooks import ITALIAN_HEADER

# Source headers and the expected column indexes for code, description, uom, stock, real and outgoing.
HEADER_LAYOUTS = {
    "italian": (ITALIAN_HEADER, [0, 1, 2, 3, 4, 5]),
    "sparse": (["CODE", "Note", "total_stock"], [0, None, None, 2, None, None]),
    "substrings go by column order": (
        ["Numero", "Barcode", "Codice articolo", "Giacenza reale"],
        [1, None, 0, 3, 3, None],
    ),
    "common names are not all known": (list(SHEET_COLUMNS), [0, 1, 2, None, 4, None]),
    "exact matches go by priority": (
        ["item_code", "codice", "Documento", "uom", "um"],
        [1, None, 4, None, None, None],
    ),
    "a new spelling takes over": (
        ["Code", "CODE\xa0", "Code"],
        [1, None, None, None, None, None],
    ),
    "a verbatim repeat does not": (
        ["Giacenza", None, "Giacenza"],
        [None, None, None, 0, None, None],
    ),
    "the first spelling keeps the place": (
        ["Giacenza kg", "Giacenza reale", "GIACENZA KG"],
        [None, None, None, 2, 1, None],
    ),
    "no cells": ([], [None] * 6),
}


@pytest.fixture(scope="module")
def resolved(spark):
    sheets = [
        (sheet_id, "clean", name, None) for sheet_id, name in enumerate(HEADER_LAYOUTS)
    ]
    cells = [
        (sheet[0], 0, col_idx, "string", header)
        for sheet in sheets
        for col_idx, header in enumerate(HEADER_LAYOUTS[sheet[2]][0])
    ]
    matches_df = resolve_headers(
        spark.createDataFrame(sheets, SCHEMAS["sheets"]),
        spark.createDataFrame(cells, SCHEMAS["sheet_cells"]),
    )
    return {
        (list(HEADER_LAYOUTS)[row.sheet_id], row.target): row.col_idx
        for row in matches_df.collect()
    }


@pytest.mark.parametrize("layout", HEADER_LAYOUTS)
def test_headers_resolve_to_expected_columns(resolved, layout):
    assert [resolved[layout, target] for target in SHEET_COLUMNS] == HEADER_LAYOUTS[
        layout
    ][1]


def test_standardize_columns_matches_wide_table_by_column_name(spark):
    source_df = spark.createDataFrame(
        [("x", 1.5, "A1")], ["Note", "Q.tà giacenza", "Articolo"]
    )
    standardized_df = standardize_columns(
        source_df, {"code": ["articolo"], "stock": ["giacenza"]}
    )
    assert standardized_df.columns == list(SHEET_COLUMNS)
    assert collect_sorted_rows(standardized_df) == [
        ("A1", None, None, "1.5", None, None)
    ]


def test_union_snapshots_indexes_sources_in_input_order(spark):
    may_df = spark.createDataFrame([(1, "A1", 3)], ["row_idx", "Codice", "Reale"])
    april_df = spark.createDataFrame(
        [(4, "B2", 1)], ["actual_quantity", "item_code", "row_idx"]
    )
    union_df = union_snapshots([("MAGGIO", may_df), ("APRILE", april_df)])
    assert collect_sorted_rows(
        union_df, "src_idx", "row_idx", "code", "real", "mese_rif"
    ) == [
        (0, 1, "A1", "3", "MAGGIO"),
        (1, 1, "B2", "4", "APRILE"),
    ]
