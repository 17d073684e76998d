"""Test that ingestion never drops, misparses or needlessly reads a file. The corrupt files are synthetic."""

import logging
import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from stocktake.errors import UnusableFilesError
from stocktake.operators.sheets import integrate_sheets
from stocktake.plans.export import export_sheets, load_exported_sheets
from stocktake.plans.quality import run_quality
from stocktake.queries import ingest, inputs
from stocktake.sources import files
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.tables import SCHEMAS
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.odd_tables import write_tables
from tests.workbooks import ITALIAN_HEADER, write_files, workbook

BAD_NAMES = [f"{n:02}.xlsx" for n in range(25)]


def assert_report_persisted(spark, report_path: str, expected_paths: list[str]) -> None:
    scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    assert scratch_dir.removeprefix("file:") not in report_path
    assert (
        sorted(pq.read_table(report_path.removeprefix("file:"))["path"].to_pylist())
        == expected_paths
    )


def test_failed_load_reports_all_bad_files_outside_output_dir(spark, tmp_path):
    manifest_df = spark.createDataFrame(
        [(n, name, "GENNAIO") for n, name in enumerate(BAD_NAMES)],
        SCHEMAS["load_manifest"],
    )
    with pytest.raises(UnusableFilesError, match="25 file") as exc_info:
        run_quality(
            write_files(tmp_path / "clean", dict.fromkeys(BAD_NAMES[:12], b"?")),
            manifest_df,
            str(tmp_path / "out"),
        )
    assert (
        exc_info.value.report in str(exc_info.value) and not (tmp_path / "out").exists()
    )
    assert_report_persisted(spark, exc_info.value.report, BAD_NAMES)


def test_scan_reports_all_bad_files(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, {"workbooks": [(name, None, b"?") for name in BAD_NAMES]}
    )
    with caplog.at_level(logging.WARNING, "stocktake"):
        ingest.scan_workbooks(spark, data_dir)
    assert_report_persisted(
        spark, re.search(r"listed in (\S+)", caplog.text)[1], BAD_NAMES
    )


def test_standardize_columns_raises_on_missing_or_corrupt_manifest_files(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        {
            "workbooks": [
                ("clean/good.xlsx", None, workbook([ITALIAN_HEADER, ["A"]])),
                ("clean/bad.xlsx", None, b"?"),
            ],
            "load_manifest": [
                (n, f"{name}.xlsx", "GENNAIO")
                for n, name in enumerate(["good", "bad", "gone"])
            ],
        },
    )
    with pytest.raises(
        UnusableFilesError, match="bad.xlsx: unreadable.*gone.xlsx: missing"
    ):
        ingest.standardize_columns(spark, data_dir)


def test_restores_only_files_required_by_job(spark, sample_dir):
    def list_restored_files(folder: str) -> set[str]:
        root = Path(folder.removeprefix("file:"))
        return {
            str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
        }

    manifest_paths = {
        f"clean/{name}"
        for (name,) in collect_sorted_rows(
            inputs.load_manifest(spark, sample_dir), "file"
        )
    }
    assert (
        list_restored_files(
            inputs.restore_manifest_files(spark, sample_dir).removesuffix("/clean")
        )
        == manifest_paths
    )
    assert {
        path.split("/")[0]
        for path in list_restored_files(
            inputs.restore_input_dir(spark, sample_dir, "raw")
        )
    } == {"raw"}


@pytest.mark.parametrize("remote", [False, True])
def test_paginated_listing_includes_hidden_and_empty_files_but_not_directories(
    spark, tmp_path, monkeypatch, remote
):
    monkeypatch.setattr(files, "_NAMES_PER_PAGE", 2)
    contents = {
        ".a": b"1",
        "_b": b"22",
        "c 100%.xlsx": b"333",
        "empty": b"",
        "è": b"4444",
    }
    folder = write_files(tmp_path / "in", contents)
    write_files(tmp_path / "in" / "old", {"deeper.xlsx": b"?"})
    if remote:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.deliveries.link./in", f"file://{folder}"
        )
        folder = "viewfs://deliveries/in"
    listing_df = files.list_files(
        spark, {"in": folder, "absent": str(tmp_path / "absent")}, optional=["absent"]
    )
    assert collect_sorted_rows(listing_df, "name", "size_bytes") == [
        (name, len(content)) for name, content in contents.items()
    ]


def test_sample_workbook_cells_match_source_xml(spark, sample_dir):
    cells = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(ingest.scan_workbooks(spark, sample_dir))
    }
    january, march, may = (
        f"raw/giacenze_000000_{month}.xlsx" for month in ("gen", "mar", "mag")
    )
    # The first worksheet is sheet2.xml. In sheet1.xml, A2 is -1.
    assert cells[january, 1, 0][1:] == ("string", "RS600001")
    assert cells[january, 1, 3] == ("total_quantity", "number", "265")
    assert cells[january, 2, 3] == ("total_quantity", "blank", None)
    # A shared string with two rich text runs, the first one bold.
    assert cells[january, 3, 1] == (
        "Material description",
        "string",
        "Pigmento marrone Kaokao R25771, mastello",
    )
    # Serial dates: 45810 with built-in format 14, and 45810.59722222222 with dd/mm/yyyy\ hh:mm.
    assert cells[may, 1, 3][1:] == ("datetime", "2025-06-02 00:00:00")
    assert cells[may, 3, 3][1:] == ("datetime", "2025-06-02 14:20:00")
    # The m, s and d in the format 0.00" mis.";[Red]\-0.00 must not be treated as date tokens.
    assert cells[march, 1, 3][1:] == ("number", "355")


def test_exported_sheets_round_trip_arbitrary_text_with_native_reader(spark, tmp_path):
    rng = Random(1)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "🧪",
        "a",
        "1",
        "null",
    ]
    texts = [
        *fragments,
        "x" * 2_000_000,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(1500)),
    ]
    grid = [
        ("Codice", "a,\r\nb", "Descrizione"),
        *((text, None, text) for text in texts),
        (None, None, None),
    ]
    cells = [
        (1, row_idx, 2 * n, "string", value)
        for row_idx, row in enumerate(grid)
        for n, value in enumerate(row)
    ]
    input_dfs = (
        spark.createDataFrame(
            [(1, "clean", "a", "GENNAIO"), (2, "clean", "no cells", "GENNAIO")],
            SCHEMAS["sheets"],
        ),
        spark.createDataFrame(cells, SCHEMAS["sheet_cells"]),
    )
    manifest_df = export_sheets(*input_dfs, str(tmp_path))
    loaded_df = load_exported_sheets(manifest_df, str(tmp_path))
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        integrate_sheets(*input_dfs)
    )
    assert not re.search("Python|Arrow", get_physical_plan(loaded_df))

    (tmp_path / "1.csv").write_text("row_idx,Codice\nfirst,A\n")
    with pytest.raises(UnusableFilesError, match="1.csv: unreadable.*3.csv: missing"):
        load_exported_sheets(manifest_df.replace("2.csv", "3.csv"), str(tmp_path))
