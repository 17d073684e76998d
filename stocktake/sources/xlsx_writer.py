"""Per-file workbook writer: streams a single worksheet of plain values into an XLSX package."""

import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

# Static parts of a single-sheet package. Cell style 1 is the date-time format.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Inventario" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font/></fonts><fills><fill><patternFill/></fill></fills>'
        "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}
# Characters that XML forbids or would normalize, and underscores that would be misread as an escape sequence.
_ESCAPE_PATTERN = r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"


def write_xlsx(stream: BinaryIO, rows: Iterator[list[dict]]) -> None:
    """Write ``rows`` as consecutive worksheet rows. Each cell is a dict of ``col_idx``, ``kind`` and ``value``."""
    with ZipFile(stream, "w", ZIP_DEFLATED) as package:
        for name, xml in _STATIC_PARTS.items():
            package.writestr(name, xml)
        with package.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            for row_number, cells in enumerate(rows, 1):
                xml = "".join(_build_cell_xml(row_number, **cell) for cell in cells)
                sheet.write(f'<row r="{row_number}">{xml}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")


def _build_cell_xml(row_number: int, col_idx: int, kind: str, value: str) -> str:
    return (
        f'<c r="{_get_column_letters(col_idx)}{row_number}"{_content(kind, value)}</c>'
    )


def _content(kind: str, value: str) -> str:
    if kind == "number":
        return f"><v>{escape(value)}</v>"
    if kind == "boolean":
        return f' t="b"><v>{int(value == "true")}</v>'
    if kind == "datetime":
        days = (datetime.fromisoformat(value) - datetime(1899, 12, 30)) / timedelta(
            days=1
        )
        # The 1900 date system includes the nonexistent 29 February 1900, so earlier serials are one lower.
        return f' s="1"><v>{days - 1 if 2 <= days < 61 else days}</v>'
    text = re.sub(
        _ESCAPE_PATTERN, lambda match: f"_x{ord(match[0]):04X}_", escape(value)
    )
    return f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is>'


def _get_column_letters(col_idx: int) -> str:
    quotient, remainder = divmod(col_idx, 26)
    return (_get_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
