"""Test the single-file readers and writers. The corrupt files are synthetic."""

from io import BytesIO
from zipfile import ZipFile

import pytest

from stocktake.sources.delimited import read_csv
from stocktake.sources.sheet import UnreadableSheetError
from stocktake.sources.xlsx import read_xlsx
from stocktake.sources.xlsx_writer import write_xlsx
from tests.workbooks import ITALIAN_HEADER, package, workbook


def decode(content: bytes, reader=read_xlsx) -> tuple:
    sheet = reader(BytesIO(content))
    return sheet.header, sheet.width, list(sheet.rows)


def decode_cell_a2(xml: str, **parts) -> list:
    return decode(package(f'<row r="2"><c r="A2" {xml}</c></row>', **parts))[2][0][1]


@pytest.mark.parametrize(
    ("xml", "kind", "value"),
    [
        ("><v>1.50E-11</v>", "number", "1.50E-11"),
        ('s="3"><f>1+1</f><v>2</v>', "number", "2"),
        ('s="1"><v>45901</v>', "datetime", "2025-09-01 00:00:00"),
        ('s="2"><v>45901.999999</v>', "datetime", "2025-09-02 00:00:00"),
        ('s="1"><v>1</v>', "datetime", "1900-01-01 00:00:00"),
        ('t="d"><v>2025-03-01T10:00:00.6Z</v>', "datetime", "2025-03-01 10:00:01"),
        ('t="b"><v>0</v>', "boolean", "false"),
        ('t="str"><v> N/A</v>', "string", " N/A"),
        (
            't="inlineStr"><is><r><t>a </t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>',
            "string",
            "a b",
        ),
        (
            't="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is>',
            "string",
            "a\rb_x000D_",
        ),
    ],
)
def test_parses_cell_types_and_values(xml, kind, value):
    assert decode_cell_a2(xml) == [(0, kind, value)]


@pytest.mark.parametrize(
    "xml",
    ['t="e"><v>#DIV/0!</v>', 't="str"><v>n/a</v>', 't="str"><v/>', 's="1"><v>1e12</v>'],
)
def test_errors_and_null_markers_are_blank_but_extend_grid(xml):
    assert decode_cell_a2(xml) == []


def test_supports_1904_date_system():
    assert decode_cell_a2(
        's="1"><v>1</v>', properties='<workbookPr date1904="1"/>'
    ) == [(0, "datetime", "1904-01-02 00:00:00")]


def test_grid_starts_at_a1_and_ignores_format_only_cells():
    rows_xml = (
        '<row r="3"><c r="AB3"><v>7</v></c></row><row r="9"><c r="ZZ9" s="3"/></row>'
    )
    assert decode(package(rows_xml)) == ([], 28, [(1, []), (2, [(27, "number", "7")])])


def test_row_and_cell_references_are_optional():
    rows_xml = "<row><c><v>1</v></c></row><row><c/><c><v>2</v></c></row>"
    assert decode(package(rows_xml)) == (
        [(0, "number", "1")],
        2,
        [(1, [(1, "number", "2")])],
    )


def test_corrupt_workbooks_raise_unreadable_sheet_error():
    non_xlsx_zip = BytesIO()
    with ZipFile(non_xlsx_zip, "w") as archive:
        archive.writestr("content.xml", "<office/>")
    malformed_sheets = [
        "<row>",
        '<row><c t="s"><v>9</v></c></row>',
        '<row r="9999999999"><c><v>1</v></c></row>',
    ]
    for content in [
        b"",
        b"owner lock",
        workbook([ITALIAN_HEADER])[:-30],
        non_xlsx_zip.getvalue(),
        *map(package, malformed_sheets),
    ]:
        with pytest.raises(UnreadableSheetError):
            decode(content)


def test_xlsx_round_trip_preserves_cells():
    texts = [" <a> & b\r\n", "bell\x07", "_x0041_", "🧪"]
    timestamps = ["2025-12-31 23:59:59", "1900-02-01 00:00:00", "1899-12-30 08:30:00"]
    rows = [
        [(index * 13, "string", text) for index, text in enumerate(texts)],
        [(0, "number", "-1.5e-11"), (2, "boolean", "true")],
        [(index, "datetime", timestamp) for index, timestamp in enumerate(timestamps)],
    ]
    stream = BytesIO()
    write_xlsx(
        stream,
        (
            [dict(zip(("col_idx", "kind", "value"), cell)) for cell in row]
            for row in rows
        ),
    )
    assert decode(stream.getvalue()) == (rows[0], 40, list(enumerate(rows))[1:])


def test_csv_preserves_text_and_counts_blank_lines():
    content = '\ufeffa,,c\r\n" x,""y""\r\nz",,NA\r\n\r\n'.encode()
    header = [(0, "string", "a"), (2, "string", "c")]
    assert decode(content, read_csv) == (
        header,
        3,
        [(1, [(0, "string", ' x,"y"\r\nz'), (2, "string", "NA")]), (2, [])],
    )


@pytest.mark.parametrize("content", [b'n,a\n1,"open', b"n,a\n1,\xff"])
def test_corrupt_csv_raises_unreadable_sheet_error(content):
    with pytest.raises(UnreadableSheetError):
        decode(content, read_csv)
