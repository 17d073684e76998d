"""Per-file reader for workbook ingestion: parses the cells of the first worksheet of an XLSX file."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from pickle import dumps, loads
from string import digits
from typing import BinaryIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

from stocktake.sources.sheet import Sheet, SheetRow, UnreadableSheetError

# Strings that are treated as missing values.
MISSING_TEXTS = frozenset(
    {
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)

# Worksheet size limits and built-in date and time formats, as defined by the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
_DATE_NUM_FMT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERAL_PATTERN = r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]'


def read_xlsx(stream: BinaryIO, with_cells: bool = True) -> Sheet:
    """Read the first worksheet, from A1 to the last non-empty row and column.

    If ``with_cells`` is false, rows are returned empty, so they can be counted without buffering their cells.
    """
    content = BytesIO(stream.read())
    try:
        with ZipFile(content) as package:
            return _Workbook(package).first_tab(with_cells)
    except MemoryError:
        raise
    except Exception as error:
        # The file is already in memory, so any other error is caused by invalid content rather than I/O.
        raise UnreadableSheetError(f"{type(error).__name__}: {error}") from error


class _Workbook:
    """Parser for the first worksheet of an XLSX package, resolving shared strings, styles and the date system."""

    def __init__(self, package: ZipFile):
        self._package = package
        workbook_part = self._links("")["officeDocument"]
        workbook = fromstring(package.read(workbook_part))
        rels = self._links(workbook_part)
        ns = self._ns = workbook.tag.removesuffix("workbook")
        sheet = workbook.find(f"{ns}sheets/{ns}sheet")
        self._tab_part = rels[
            next(rel_id for name, rel_id in sheet.items() if name.endswith("}id"))
        ]
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iter(f"{ns}workbookPr")
        )
        self._date_styles = (
            self._find_date_styles(rels["styles"]) if "styles" in rels else set()
        )
        shared_strings = (
            self._stream(rels["sharedStrings"], "si") if "sharedStrings" in rels else ()
        )
        self._strings = [self._text(item) for item in shared_strings]

    def first_tab(self, with_cells: bool) -> Sheet:
        # Emit no rows until the whole sheet has parsed successfully. Buffered rows are pickled to save memory.
        header, width, height, buffer = [], 0, 0, {}
        for row_idx, cells in self._filled_rows():
            width, height = max(width, cells[-1][0] + 1), max(height, row_idx)
            if row_idx == 0:
                header = [cell for cell in cells if cell[2]]
            elif with_cells:
                buffer[row_idx] = dumps(
                    [
                        cell
                        for cell in cells
                        if cell[1] != "error" and cell[2] not in MISSING_TEXTS
                    ]
                )
        rows = (
            (row_idx, loads(buffer[row_idx]) if row_idx in buffer else [])
            for row_idx in range(1, height + 1)
        )
        return Sheet(header, width, rows)

    def _filled_rows(self) -> Iterator[SheetRow]:
        """Yield the non-empty cells by row, including error cells.

        A row or cell without an address is placed directly after the previous one.
        """
        row_idx, col_indexes = -1, _ColumnIndexCache()
        for row in self._stream(self._tab_part, "row"):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            col_idx = -1
            cells = {}
            for cell in row:
                address = cell.get("r")
                col_idx = (
                    col_indexes[address.rstrip(digits)] if address else col_idx + 1
                )
                if content := self._content(cell):
                    cells[col_idx] = (col_idx, *content)
            if cells:
                if not (
                    0 <= row_idx < MAX_ROWS
                    and 0 <= min(cells) <= max(cells) < MAX_COLUMNS
                ):
                    raise ValueError("a cell lies outside the grid")
                yield row_idx, sorted(cells.values())

    def _content(self, cell: Element) -> tuple[str, str] | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            inline = cell.find(f"{self._ns}is")
            return None if inline is None else ("string", self._text(inline))
        if cell_type == "str" and raw_value is not None:
            return "string", _unescape(raw_value)
        if not raw_value:
            return None
        if cell_type == "s":
            return "string", self._strings[int(raw_value)]
        if cell_type == "b":
            return "boolean", "true" if raw_value in ("1", "true") else "false"
        if cell_type == "d":
            return "datetime", _format_timestamp(datetime.fromisoformat(raw_value))
        if cell_type == "e":
            return "error", raw_value
        return (
            self._date(float(raw_value))
            if cell.get("s", "0") in self._date_styles
            else ("number", raw_value)
        )

    def _date(self, serial: float) -> tuple[str, str]:
        # The 1900 date system includes the nonexistent 29 February 1900, so earlier serials need a later epoch.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
        )
        try:
            return "datetime", _format_timestamp(epoch + timedelta(days=serial))
        except OverflowError:
            return "error", "#VALUE!"

    def _text(self, item: Element) -> str:
        """Extract the text of a plain or rich text element, ignoring phonetic hints."""
        runs = [item, *item.findall(f"{self._ns}r")]
        return _unescape("".join(run.findtext(f"{self._ns}t", "") for run in runs))

    def _find_date_styles(self, part: str) -> set[str]:
        styles = fromstring(self._package.read(part))
        ns = self._ns
        is_date = dict.fromkeys(_DATE_NUM_FMT_IDS, True)
        for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
            placeholders = re.sub(
                _FORMAT_LITERAL_PATTERN, "", custom_format.get("formatCode", "").lower()
            )
            is_date[int(custom_format.get("numFmtId"))] = bool(
                re.search("[dmyhs]", placeholders)
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind(f"{ns}cellXfs/{ns}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in fromstring(
            self._package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[rel.get("Type").rpartition("/")[2]] = target
        return rels

    def _stream(self, part: str, local_name: str) -> Iterator[Element]:
        tag = self._ns + local_name
        with self._package.open(part) as xml:
            for _, element in iterparse(xml):
                if element.tag == tag:
                    yield element
                    element.clear()


class _ColumnIndexCache(dict):
    """Memoized mapping from column letters to zero-based indexes: ``A`` is 0 and ``AA`` is 26."""

    def __missing__(self, letters: str) -> int:
        self[letters] = (
            (self[letters[:-1]] + 1) * 26 + ord(letters[-1].upper()) - ord("A")
            if letters
            else -1
        )
        return self[letters]


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)).isoformat(
        " ", "seconds"
    )


def _unescape(text: str) -> str:
    """Decode ``_x000D_``-style escapes, used for characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
