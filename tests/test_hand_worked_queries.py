"""Test queries on a small synthetic dataset against manually computed results."""

import math

import pytest
from pyspark.sql.functions import lit

from stocktake.plans.dictionary import run_dictionary
from stocktake.plans.gaps import run_gap_filling
from stocktake.queries import (
    cleaning,
    comparison,
    ingest,
    inputs,
    kpis,
    maintenance,
    materials,
    profiles,
)
from stocktake.sources.dataset import scan_dataset, write_dataset
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.odd_tables import write_tables

UNDER = "SOTTO-SCORTA"
OPTIMAL = "SCORTA OTTIMALE"
OVER = "OVERSTOCK"
ABSENT = "ASSENTE"

# A is fast-moving with no February row: demand 50, stock 15. B is dead stock: demand 0, stock 30. C: demand 10, stock 17.
STORED_ROWS = [
    (1, "GENNAIO", "A", "old", "KG", 20.0, 0.0, 40.0),
    (2, "aprile ", "A", "new", "KG", 30.0, 10.0, 60.0),
    (3, "GENNAIO", "B", "idle", "PZ", 30.0, 30.0, 0.0),
    (4, "FEBBRAIO", "B", "idle", "PZ", 40.0, 40.0, None),
    (5, "APRILE", "B", "idle", "PZ", 20.0, 20.0, math.nan),
    (6, "FEBBRAIO", "C", None, "KG", 22.0, 12.0, 10.0),
    (7, "FEBBRAIO", "C", None, "KG", 22.0, 12.0, 10.0),
    (8, "MARZO", "a", "old", "KG", -1.0, 0.0, 0.0),
]
STOCK_LINES = [
    (1, 1, "a", "old", "kg", "20", "?", "40", "GENNAIO"),
    (1, 2, "B", "idle", "KG", "30", "25", None, "GENNAIO"),
    (1, 3, "--", "idle", "KG", None, "1", "2", "GENNAIO"),
    (1, 4, None, " OLD", "KG", "5", "-1", None, "GENNAIO"),
]
GRIDS = {
    (1, "raw", "s", None): [
        ["Codice", "Reale"],
        ["a-1", 1],
        ["A1", "n.d."],
        ["B", 2],
        ["D", 3],
    ],
    (2, "clean", "s", "GENNAIO"): [
        ["Codice", "Reale"],
        ["A1", 1],
        ["C", None],
        ["D", 3],
    ],
    (3, "clean", "resent", "APRILE"): [["Codice", "Reale"], ["A1", 1], ["C"], ["D", 3]],
    (4, "raw", "whole", None): [["n"], [-7]],
}

EXPECTED = {
    materials.abc_classes: [(1, "A", 100, 100 / 120, "A"), (2, "C", 20, 1, "B")],
    materials.dead_stock: [("B", 1, 3, 3, 20, True)],
    materials.missing_months: [("A", "FEBBRAIO", 2, 1, 3, 0, 30)],
    materials.demand_smoothing: [("A", 2, 46, 20), ("B", 3, 0, 0), ("C", 1, 20, None)],
    materials.replenishment_list: [("A", "new", "KG", "APRILE", 50, 10, 75, 65)],
    materials.top_overstock: [
        (1, "B", 0, 30, 30, 30 / 32),
        (2, "C", 10, 17, 2, 2 / 32),
    ],
    materials.class_transitions: [
        *(
            ("FEBBRAIO", *transition, 1, 1)
            for transition in [(UNDER, ABSENT), (OVER, OVER), (ABSENT, OVER)]
        ),
        ("APRILE", ABSENT, UNDER, 1, 1),
        ("APRILE", OVER, OVER, 1, 0.5),
        ("APRILE", OVER, ABSENT, 1, 0.5),
    ],
    materials.item_monthly_trend: [
        ("A", 1, 40, 20, 0, None, 40, 40, None),
        ("A", 3, 60, 30, 10, None, 50, 100, None),
        ("B", 1, 0, 30, 30, None, 0, 0, None),
        ("B", 2, 0, 40, 40, 0, 0, 0, 10),
        ("B", 3, 0, 20, 20, 0, 0, 0, -20),
        ("C", 2, 20, 44, 24, None, 20, 20, None),
    ],
    cleaning.rule_violations: [
        *(
            ("code", 8, 1, 8),
            ("description", 8, 2, 6),
            ("uom", 8, 3, 3),
            ("stock", 8, 1, 8),
        ),
        *(("real", 8, 0, None), ("outgoing", 8, 2, 4), ("mese_rif", 8, 2, 2)),
    ],
    # The stock-to-demand ratio is 0.3 for A and 1.7 for C; B is always overstocked.
    kpis.threshold_sensitivity: [
        *((25, target, 0, 1, 2, 1) for target in (100, 150)),
        *((25, target, 0, 2, 1, 2) for target in (200, 300)),
        *(
            (safety, target, 1, 0, 2, 0)
            for safety in (50, 75, 100)
            for target in (100, 150)
        ),
        *(
            (safety, target, 1, 1, 1, 1)
            for safety in (50, 75, 100)
            for target in (200, 300)
        ),
    ],
    # The three manually added columns are null in every row.
    comparison.typed_table_stats: [
        ("GENNAIO", 2, 6, 0, 0),
        ("FEBBRAIO", 3, 12, 1, 0),
        ("MARZO", 1, 3, 0, 1),
        ("APRILE", 2, 7, 0, 0),
    ],
    profiles.column_cardinality: [
        *(
            ("code", 4),
            ("description", 3),
            ("uom", 2),
            ("stock", 5),
            ("real", 6),
            ("outgoing", 4),
            ("mese_rif", 5),
        ),
        *(("packs", 0), ("checked", 0), ("counted_at", 0)),
    ],
    maintenance.dataset_diff: [
        ("B", "idle", "GENNAIO", "changed", "uom,real", 0, 0),
        ("", "idle", "GENNAIO", "added", None, None, 2),
        (None, " OLD", "GENNAIO", "added", None, None, 0),
        ("A", "new", "APRILE", "removed", None, 60, None),
        ("B", "idle", "FEBBRAIO", "removed", None, None, None),
        ("B", "idle", "APRILE", "removed", None, None, None),
        ("C", None, "FEBBRAIO", "removed", None, 10, None),
        ("a", "old", "MARZO", "removed", None, 0, None),
    ],
    cleaning.fill_inventory_gaps: [
        (1, 1, "real", None, None, True),
        (1, 2, "outgoing", None, 5, True),
        (1, 3, "code", "B", None, False),
        (1, 3, "stock", None, 3, False),
        (1, 4, "code", "A", None, True),
        (1, 4, "outgoing", None, None, True),
    ],
    comparison.identical_sheets: [
        (2, "clean", "s", "GENNAIO", 2, 2, 2),
        (3, "clean", "resent", "APRILE", 2, 2, 2),
    ],
    comparison.rows_lost_in_precleaning: [
        ("s", "A1", 2, 1, "fewer"),
        ("s", "B", 1, 0, "lost"),
        ("s", "C", 0, 1, "added"),
    ],
    ingest.sheet_column_types: [
        (1, 0, "Codice", "string", 0, 0, 4),
        (1, 1, "Reale", "string", 0, 3, 4),
        *((sheet_id, 0, "Codice", "string", 0, 0, 3) for sheet_id in (2, 3)),
        *((sheet_id, 1, "Reale", "float", 1, 2, 2) for sheet_id in (2, 3)),
        (4, 0, "n", "integer", 0, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    kind_by_type = {str: "string", int: "number", type(None): "blank"}
    cells = [
        (
            sheet[0],
            row_idx,
            col_idx,
            kind_by_type[type(value)],
            None if value is None else str(value),
        )
        for sheet, grid in GRIDS.items()
        for row_idx, row in enumerate(grid)
        for col_idx, value in enumerate(row)
    ]
    tables = {
        "stored_inventory": STORED_ROWS,
        "stock_lines": STOCK_LINES + STOCK_LINES[2:],
        "sheets": list(GRIDS),
        "sheet_cells": cells,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), EXPECTED[query])


def test_gap_filling_overwrites_dataset_with_imputed_values(spark, data_dir, tmp_path):
    write_dataset(inputs.stored_inventory(spark, data_dir), str(tmp_path / "dataset"))
    run_gap_filling(inputs.stock_lines(spark, data_dir), str(tmp_path))
    filled_df = scan_dataset(spark, str(tmp_path / "dataset")).select(
        "row_idx", "code", "real", "outgoing"
    )
    assert collect_sorted_rows(filled_df) == [
        (1, "A", 0, 40),
        (2, "B", 25, 5),
        (4, "A", 0, 0),
    ]


def test_dictionary_supports_published_dataset_without_code_column(spark, tmp_path):
    write_dataset(
        spark.range(2).select(lit("APRILE").alias("mese_rif"), "id"),
        str(tmp_path / "dataset"),
    )
    (dictionary_df,) = run_dictionary(
        spark, str(tmp_path / "dataset"), str(tmp_path / "out")
    ).values()
    assert collect_sorted_rows(dictionary_df, "colonna", "cardinalita") == [
        ("id", 2),
        ("mese_rif", 1),
    ]
