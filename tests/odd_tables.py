"""Generate a small edge-case dataset for the tests. All values, including the corrupt files, are synthetic.

The workbooks and the cell-level sheet tables hold the same grids, so the two input formats can be cross-checked.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from stocktake.settings import HEADER_SYNONYMS, REPORT_MONTHS
from stocktake.sources.tables import SCHEMAS
from tests.workbooks import ITALIAN_HEADER, to_typed_cell, workbook

STORED_SCHEMA = (
    "row_id bigint, mese_rif string, code string, description string, uom string, "
    "stock double, real double, outgoing double, packs int, checked boolean, counted_at timestamp_ntz"
)
ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}

CODES = [
    "AB1",
    " ab-1 ",
    "ab1",
    "b.2",
    "B2",
    "C3",
    "C3è",
    "straße",
    "STRASSE",
    "---",
    "",
    "n.a.n",
    "n.a.",
    "(null)",
    None,
]
DESCRIPTIONS = [
    "Resina",
    "resina ",
    "RESINA",
    "Caffè",
    "Caffe\u0300",
    "🧪 in fusto",
    "～ fusto",
    'a,"b"\r\nc\\',
    " ",
    "",
    None,
    "vite zincata testa piana",
    "Vite zincata, testa piana M6",
    "piana testa zincata vite",
    "lotto " * 4000,
]
UNITS = [
    "KG",
    "KG",
    "kg",
    " pz\t",
    "PZ\xa0",
    "\u3000LT",
    "Pagina",
    "pages",
    "nan",
    "",
    " ",
    "m³",
    None,
]
QUANTITIES = [
    "0",
    "-0",
    "1",
    "2",
    "4",
    "10",
    "25",
    "2.5",
    "-3",
    " 7\t",
    "+8",
    ".5",
    "5.",
    "1e2",
    "1\n",
    "1e999",
    "1,5",
    "12,50",
    "1d",
    "0x1p3",
    "1_000",
    "NaN",
    "inf",
    "\xa01",
    "١",
    "n.d.",
    "",
    None,
]
MONTHS = [
    "GENNAIO",
    "GENNAIO",
    "gennaio",
    "FEBBRAIO",
    "MARZO",
    "APRILE",
    " Aprile\xa0",
    "LUGLIO",
    "AGOSTO",
    "a/b=c",
    "",
]
HEADER_LAYOUTS = [
    ITALIAN_HEADER,
    [
        "item_code",
        "description",
        "unit_of_measure",
        "stock_level",
        "actual_quantity",
        "to_download",
        "Checked",
    ],
    [
        " CODICE ",
        "Descrizione\xa0",
        "Documento",
        "GIACENZA",
        "Reale\t",
        "Scaricare",
        2025,
    ],
    ["Code", None, "CODE", "Giacenza reale", "Code"],
    ["code", "description", "uom", "stock", "real", "outgoing"],
    ["Articolo", "Nome"],
]
SHEET_NAMES = [
    "gen",
    "feb (copia 2)",
    "apr+1",
    "mag%20bis",
    "giu 100% ok",
    "quantità.v2",
    "[lug]",
    "ago*",
    "set",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "stock_lines": _generate_stock_lines(rng),
        "stored_inventory": _generate_stored_inventory(rng),
        **_generate_deliveries(rng),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet. Omitted input tables are empty, and omitted settings tables use the defaults."""
    default_settings = {
        "report_months": list(reversed(REPORT_MONTHS.items())),
        "header_synonyms": [
            (name, target, n)
            for target, names in HEADER_SYNONYMS.items()
            for n, name in enumerate(names, 1)
        ],
        "column_catalogue": [
            ("code", "Material.", None, "Tidy."),
            ("packs", "Packs.", "packs", None),
            ("gone", "", "", ""),
        ],
    }
    for name, ddl in {**SCHEMAS, "stored_inventory": STORED_SCHEMA}.items():
        schema = pa.schema(
            (field, ARROW_TYPES.get(dtype, dtype))
            for field, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row))
            for row in (default_settings | tables).get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_timestamp(rng: Random) -> datetime:
    return datetime(2025, 3, 29) + timedelta(minutes=30 * rng.randrange(200))


def _generate_stock_lines(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = [
        (
            src_idx,
            row_idx,
            choice(CODES),
            choice(DESCRIPTIONS[:4] * 9 + DESCRIPTIONS),
            choice(UNITS),
        )
        + (
            *rng.choices(QUANTITIES, k=3),
            choice(MONTHS),
            choice([None, *[_generate_timestamp(rng)] * 9]),
        )
        for src_idx in (-5, 0, 3, 2**40, 2**62)
        for row_idx in range(1, 121)
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_stored_inventory(rng: Random) -> list[tuple]:
    choice = rng.choice
    months = [
        "GENNAIO",
        "febbraio",
        "APRILE",
        "APRILE\t",
        "MAGGIO",
        "LUGLIO",
        "MARZO",
        "LUG",
        "",
        None,
    ]

    def generate_quantities(scenario_idx: int) -> tuple:
        qty = float(rng.randint(1, 9))
        random_quantities = tuple(
            rng.choices(
                [0.0, -0.0, 1.0, 2.5, 3.0, 4.0, -4.0, 900.0, math.nan, None], k=3
            )
        )
        # No movement, at safety stock, at target stock, understocked, at the low rotation threshold; otherwise random.
        scenarios = [
            (qty, qty, 0.0),
            (qty, 0.0, qty),
            (2 * qty, qty, qty),
            (qty, 0.0, 9 * qty),
            (5.5, 4.5, 1.0),
        ]
        return (
            scenarios[scenario_idx]
            if scenario_idx < len(scenarios)
            else random_quantities
        )

    rows = []
    for index, code in enumerate([*CODES, *(f"M{number}" for number in range(25))]):
        item_descriptions = [f"articolo {index}"] * 12 + [f"ARTICOLO {index + 1} "]
        for month in rng.choices(months, k=rng.randint(1, 16)):
            description = choice(DESCRIPTIONS if index < 8 else item_descriptions)
            extra_values = (
                choice([None, -1, 0, 7]),
                choice([None, True, False]),
                choice([None, _generate_timestamp(rng)]),
            )
            rows.append(
                (
                    month,
                    code,
                    description,
                    choice(UNITS),
                    *generate_quantities(index % 8),
                    *extra_values,
                )
            )
    rows += rng.choices(rows, k=20)
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_grid(rng: Random, header: list) -> list[list]:
    choice = rng.choice
    numbers = [0, 1, 4, 2.5, -3, None]
    # Exclude "" and "nan" because workbook cells with these values are read as blank.
    text_pools = [
        [text for text in pool if text not in ("", "nan")]
        for pool in (CODES, DESCRIPTIONS, UNITS)
    ]
    pools = [
        *text_pools,
        numbers,
        [*numbers, "1,5", "7"],
        [1, 2, -2],
        choice([[True, False], [_generate_timestamp(rng), None]]),
    ]
    rows = [
        [choice(pool) for pool in pools[: len(header)]]
        for _ in range(rng.randint(3, 12))
    ]
    rows += [*rng.choices(rows, k=2), *[[None] * len(header)] * 2]
    rng.shuffle(rows)
    return [header, *rows]


def _generate_deliveries(rng: Random) -> dict[str, list[tuple]]:
    grids = {
        ("raw", "only raw"): _generate_grid(rng, ITALIAN_HEADER),
        ("clean", "empty"): [],
        ("clean", "header only"): [ITALIAN_HEADER],
    }
    for index, name in enumerate(SHEET_NAMES):
        raw_grid = grids["raw", name] = _generate_grid(
            rng, HEADER_LAYOUTS[index % len(HEADER_LAYOUTS)]
        )
        grids["clean", name] = (
            raw_grid
            if index == 1
            else raw_grid[:-3] + _generate_grid(rng, raw_grid[0])[1:3]
        )
    grids["clean", "sent again"] = grids["clean/old", "gen"] = grids["clean", "gen"]

    tables = {"sheets": [], "sheet_cells": [], "load_manifest": [], "workbooks": []}
    for sheet_id, ((folder, name), grid) in zip(
        rng.sample(range(100), len(grids)), grids.items()
    ):
        month = rng.choice(MONTHS) if folder == "clean" and name != "set" else None
        tables["sheets"].append((sheet_id, folder, name, month))
        tables["workbooks"].append(
            (f"{folder}/{name}.xlsx", _generate_timestamp(rng), workbook(grid))
        )
        if month is not None:
            tables["load_manifest"].append((sheet_id, f"{name}.xlsx", month))
        tables["sheet_cells"] += [
            (sheet_id, row_idx, col_idx, *to_typed_cell(value))
            for row_idx, row in enumerate(grid)
            for col_idx, value in enumerate(row)
            if value is not None or 0 in (row_idx, col_idx) or rng.random() < 0.5
        ]
    valid_workbook = workbook([ITALIAN_HEADER, ["X", "x", "KG", 1, 1, 0]])
    unexpected_files = {
        "clean/gen.XLSX": valid_workbook,
        "raw/notes.txt": b"call the supplier",
        "inbox/cut.xlsx": valid_workbook[:300],
        "inbox/nothing.xlsx": b"",
    }
    tables["workbooks"] += [
        (path, _generate_timestamp(rng), content)
        for path, content in unexpected_files.items()
    ]
    rng.shuffle(tables["sheet_cells"])
    return tables
