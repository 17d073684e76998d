"""Test the CLI end to end, from raw workbooks to published tables."""

import pytest

from stocktake.cli import main
from stocktake.queries.catalog import all_queries
from stocktake.sources.published import read_result
from tests.comparing import collect_sorted_rows
from tests.workbooks import ITALIAN_HEADER, write_files

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: str, **options: object) -> int:
    return main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_pipeline_computes_kpis_from_raw_workbooks_with_monthly_append(spark, tmp_path):
    sheet = [
        ITALIAN_HEADER,
        ["a-1", "Alpha", "kg", "10,0", 4, 6],
        [None, "Totale", None, 10, 4, 6],
    ]
    raw_dir = write_files(tmp_path / "raw", {"gen, v2.xlsx": sheet, "feb.xlsx": sheet})
    clean_dir = tmp_path / "clean"
    manifest_path = tmp_path / "manifest.csv"
    output_dir = tmp_path / "out"
    manifest_path.write_text('src_idx,file,mese_rif\n1,"gen, v2.xlsx",GENNAIO\n')

    assert run("preclean", raw=raw_dir, clean=clean_dir, output=output_dir) == 0
    assert run("validate", folder=clean_dir, output=output_dir) == 0
    assert collect_sorted_rows(
        read_result(spark, str(output_dir), "file_status"), "status"
    ) == [("ok",), ("ok",)]
    assert (
        run("quality", clean=clean_dir, manifest=manifest_path, output=output_dir) == 0
    )
    manifest_path.write_text("src_idx,file,mese_rif\n2,feb.xlsx,febbraio\n")
    assert (
        run(
            "append",
            clean=clean_dir,
            manifest=manifest_path,
            dataset=output_dir / "dataset",
        )
        == 0
    )
    assert (
        run("--target=1.1", "kpi", dataset=output_dir / "dataset", output=output_dir)
        == 0
    )

    assert collect_sorted_rows(
        read_result(spark, str(output_dir), "turnover"), "mese_rif", "turnover_m"
    ) == [("FEBBRAIO", 6 / 7), ("GENNAIO", 6 / 7)]
    assert collect_sorted_rows(
        read_result(spark, str(output_dir), "over_understock")
    ) == [(1, "OVERSTOCK", 1, 100)]


def test_missing_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert run("dictionary", dataset=tmp_path / "absent", output=tmp_path) == 1
    assert "No dataset" in capsys.readouterr().err
    assert run("validate", folder=tmp_path / "absent", output=tmp_path) == 1
    assert "No folder" in capsys.readouterr().err
    assert run("stream-kpis", folder=tmp_path / "absent", output=tmp_path) == 1
    assert "absent" in capsys.readouterr().err


def test_queries_can_be_listed_published_and_shown(odd_dir, tmp_path, capsys):
    assert run("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        run(
            "query",
            name="rotation_distribution",
            data=odd_dir,
            output=tmp_path,
            file_format="csv",
        )
        == 0
    )
    assert run("show", table=tmp_path / "rotation_distribution") == 0
    assert "BASSA" in capsys.readouterr().out
