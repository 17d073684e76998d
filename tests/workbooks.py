"""Helpers that build XLSX test files independently of the library's own writer."""

from collections.abc import Sequence
from datetime import datetime
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format with literals resembling date tokens.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="0.0&quot; days&quot;;[Red]\\m0"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
ITALIAN_HEADER = ["Codice", "Descrizione", "UM", "Giacenza", "Reale", "Da scaricare"]


def package(sheet_data: str, shared: str = "", properties: str = "") -> bytes:
    """Build an XLSX archive whose first sheet is stored as ``sheet2.xml``, with a notes sheet as ``sheet1.xml``."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = '<sheets><sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets>'
    notes_xml = "<row><c><v>1</v></c></row>"
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}">{STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{notes_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(grid: Sequence[Sequence]) -> bytes:
    """Build a workbook from a grid of Python values, using a mix of XLSX cell encodings."""
    shared_strings = []

    def encode_cell(value: object, variant: int, is_bottom_right: bool) -> str:
        if value is None:
            return ' t="e"><v>#REF!</v>' if is_bottom_right else ' s="3">'
        if isinstance(value, bool):
            return f' t="b"><v>{int(value)}</v>'
        if isinstance(value, datetime):
            return f' s="{1 + variant % 2}"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v>'
        if not isinstance(value, str):
            return (
                f' s="3"><f>0+{value}</f><v>{value}</v>'
                if variant == 0
                else f"><v>{value}</v>"
            )
        text = escape(value, {"\r": "&#13;"})
        if variant == 0:
            return f' t="str"><f>T(Z9)</f><v>{text}</v>'
        if variant == 1:
            return f' t="inlineStr"><is><r><t></t></r><r><t>{text}</t></r></is>'
        shared_strings.append(f"<si><t>{text}</t></si>")
        return f' t="s"><v>{len(shared_strings) - 1}</v>'

    rows = []
    for row_num, values in enumerate(grid, 1):
        bottom_right_idx = len(values) - 1 if 1 < row_num == len(grid) else None
        cells = (
            f'<c r="{chr(65 + col_idx)}{row_num}"{encode_cell(v, (row_num + col_idx) % 3, col_idx == bottom_right_idx)}</c>'
            for col_idx, v in enumerate(values)
        )
        rows.append(f'<row r="{row_num}">{"".join(cells)}</row>')
    return package("".join(rows), "".join(shared_strings))


def to_typed_cell(value: object) -> tuple[str, str | None]:
    """Return the ``kind`` and ``value`` the parser should produce for a Python cell value."""
    if value is None:
        return "blank", None
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    return {str: "string", datetime: "datetime"}.get(type(value), "number"), str(value)


def write_files(directory: Path, files: dict[str, Sequence[Sequence] | bytes]) -> str:
    """Write files to ``directory`` and return its path. Grids are encoded as XLSX; bytes are written as is."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else workbook(content)
        )
    return str(directory)
