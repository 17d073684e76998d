"""Per-warehouse settings: report calendar, header synonyms, classification thresholds and column metadata."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class ColumnNote(NamedTuple):
    """A column's description, unit and validation rules, as text for the data dictionary."""

    descrizione: str | None
    unita: str | None
    regole: str | None


Months = Mapping[str, int]
Synonyms = Mapping[str, Sequence[str]]
Catalogue = Mapping[str, ColumnNote]

# Reporting months mapped to their ordinals. March is excluded.
REPORT_MONTHS: Months = {
    "GENNAIO": 1,
    "FEBBRAIO": 2,
    "APRILE": 3,
    "MAGGIO": 4,
    "GIUGNO": 5,
    "LUGLIO": 6,
    "AGOSTO": 7,
}

# Accepted source headers for each canonical column, in priority order.
HEADER_SYNONYMS: Synonyms = {
    "code": ("code", "codice", "item_code"),
    "description": ("description", "descrizione"),
    "uom": ("um", "uom", "unit_of_measure", "unit measure", "unit_measure"),
    "stock": (
        "giacenza",
        "stock_quantity",
        "stock_level",
        "total_quantity",
        "total_stock",
    ),
    "real": ("reale", "real", "real_stock", "actual_quantity"),
    "outgoing": (
        "scaricare",
        "to_download",
        "withdrawal_quantity",
        "ship_outgoing",
        "stock_scarico",
    ),
}

COLUMN_CATALOGUE: Catalogue = {
    "code": ColumnNote("Material code.", None, "One or more of A-Z and 0-9."),
    "description": ColumnNote(
        "Name of the material as typed in the sheet.", None, "Never null."
    ),
    "uom": ColumnNote("Unit of the row's quantities.", None, "KG."),
    "stock": ColumnNote(
        "Book stock at the end of the month.", "see uom", "At least 0."
    ),
    "real": ColumnNote("Stock found by the physical count.", "see uom", "At least 0."),
    "outgoing": ColumnNote(
        "Quantity that left the warehouse.", "see uom", "At least 0."
    ),
    "mese_rif": ColumnNote(
        "Month of the sheet.", None, "A month of the report calendar."
    ),
}


@dataclass(frozen=True)
class Thresholds:
    """Classification thresholds: stock in months of mean demand, turnover in turns per month."""

    safety: float = 0.5
    target: float = 1.5
    low_rotation: float = 0.2
    high_rotation: float = 1.0


@dataclass(frozen=True)
class Settings:
    """Configuration for the batch jobs."""

    months: Months = field(default_factory=lambda: REPORT_MONTHS)
    synonyms: Synonyms = field(default_factory=lambda: HEADER_SYNONYMS)
    catalogue: Catalogue = field(default_factory=lambda: COLUMN_CATALOGUE)
    thresholds: Thresholds = Thresholds()
