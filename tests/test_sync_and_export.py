"""Tests for incremental workbook sync and report export. The corrupt workbook is synthetic."""

import csv

import pytest

from stocktake.errors import InputError, UnusableFilesError
from stocktake.operators.cleaning import clean_inventory
from stocktake.operators.headers import standardize_blocks
from stocktake.plans import sync
from stocktake.plans.refresh import run_refresh
from stocktake.plans.reports import run_export
from stocktake.queries import jobs
from stocktake.sources.published import Table
from stocktake.sources.tables import SCHEMAS
from stocktake.sources.workbooks import scan_manifest
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.workbooks import ITALIAN_HEADER, write_files

INITIAL_MANIFEST = [
    (1, "a.xlsx", "GENNAIO"),
    (2, "b.xlsx", "GENNAIO"),
    (3, "c.xlsx", "APRILE"),
    (4, "d.xlsx", "MAGGIO"),
    (5, "e.xlsx", "GIUGNO"),
]
UPDATED_MANIFEST = [
    (7, "b.xlsx", "GENNAIO"),
    *INITIAL_MANIFEST[3:],
    (6, "f.xlsx", "LUGLIO"),
]


def sheet(outgoing: float) -> list[list]:
    return [ITALIAN_HEADER, ["A1", ' "Più",\r\nmeno ', "KG", 9, 1, outgoing]]


@pytest.fixture
def manifest(spark):
    return lambda entries: spark.createDataFrame(entries, SCHEMAS["load_manifest"])


@pytest.fixture
def synced(tmp_path, manifest) -> tuple[str, str]:
    """Run an initial sync, stage the workbooks for the next one, and return the input and dataset paths."""
    input_dir = write_files(
        tmp_path / "clean",
        {name: sheet(src_idx) for src_idx, name, _ in INITIAL_MANIFEST},
    )
    sync.run_sync(input_dir, manifest(INITIAL_MANIFEST), str(tmp_path / "dataset"))
    return write_files(
        tmp_path / "clean", {"d.xlsx": sheet(40), "f.xlsx": sheet(6)}
    ), str(tmp_path / "dataset")


def assert_equals_full_load(manifest, input_dir: str, dataset_path: str) -> None:
    expected_df = clean_inventory(
        standardize_blocks(scan_manifest(manifest, input_dir))
    )
    assert collect_sorted_rows(
        Table(manifest.sparkSession, dataset_path).read()
    ) == collect_sorted_rows(expected_df)


def test_sync_scans_only_changed_files_and_rewrites_only_affected_partitions(
    spark, synced, manifest, monkeypatch
):
    (input_dir, dataset_path), scanned_files = synced, []

    def scan_manifest_spy(manifest_df, scan_dir):
        scanned_files.extend(collect_sorted_rows(manifest_df, "file"))
        return scan_manifest(manifest_df, scan_dir)

    monkeypatch.setattr(sync, "scan_manifest", scan_manifest_spy)
    actions = [
        action
        for _, action in collect_sorted_rows(
            sync.run_sync(input_dir, manifest(UPDATED_MANIFEST), dataset_path)
        )
    ]
    assert actions == [
        "withdrawn",
        "unchanged",
        "withdrawn",
        "replaced",
        "unchanged",
        "added",
    ]
    table = Table(spark, dataset_path)
    assert collect_sorted_rows(table.read(), "src_idx", "outgoing") == [
        (4, 40),
        (5, 5),
        (6, 6),
        (7, 2),
    ]
    assert table.parts()["GIUGNO"].startswith("edition-00000001/")

    version = table.current()
    assert set(
        collect_sorted_rows(
            sync.run_sync(input_dir, manifest(UPDATED_MANIFEST), dataset_path), "action"
        )
    ) == {("unchanged",)}
    assert table.current() == version and scanned_files == [("d.xlsx",), ("f.xlsx",)]


def test_sync_rejects_invalid_files_before_writing_and_recovers_on_rerun(
    spark, tmp_path, synced, manifest, monkeypatch
):
    input_dir, dataset_path = synced
    write_files(tmp_path / "clean", {"a.xlsx": b"?"})
    paths_before = sorted((tmp_path / "dataset").rglob("*"))
    with pytest.raises(
        UnusableFilesError, match="a.xlsx: unreadable.*gone.xlsx: missing"
    ):
        sync.run_sync(
            input_dir,
            manifest([*INITIAL_MANIFEST, (9, "gone.xlsx", "APRILE")]),
            dataset_path,
        )
    assert sorted((tmp_path / "dataset").rglob("*")) == paths_before

    def fail_cleaning(_df):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(sync, "clean_inventory", fail_cleaning)
        sync.run_sync(input_dir, manifest(UPDATED_MANIFEST), dataset_path)
    sync.run_sync(input_dir, manifest(UPDATED_MANIFEST), dataset_path)
    assert_equals_full_load(manifest(UPDATED_MANIFEST), input_dir, dataset_path)


def test_export_writes_plain_files_and_overwrites_previous_export(
    spark, tmp_path, manifest
):
    input_dir = write_files(
        tmp_path / "clean", {"a.xlsx": sheet(0.1), "B, c.xlsx": sheet(0)}
    )
    results_dir = str(tmp_path / "out")
    export_dir = tmp_path / "export"
    with pytest.raises(InputError, match="No table"):
        run_export(spark, results_dir, str(export_dir))
    run_refresh(
        input_dir,
        input_dir,
        manifest([(1, "B, c.xlsx", "APRILE"), (2, "a.xlsx", "GENNAIO")]),
        results_dir,
        "first",
    )
    write_files(export_dir, {"DIO.csv": b"last month's"})
    names = run_export(spark, results_dir, str(export_dir))
    assert (
        sorted(path.name for path in export_dir.iterdir()) == sorted(names)
        and len(names) == 7
    )

    def read_csv_records(name: str) -> list[dict]:
        with (export_dir / name).open(encoding="utf-8", newline="") as file:
            return list(csv.DictReader(file))

    assert (
        export_dir / "DIO.csv"
    ).read_text() == f"mese_rif,DIO\nGENNAIO,{365 / (0.1 / 5 * 12)}\nAPRILE,\n"
    assert (export_dir / "QA_summary.csv").read_text() == (
        tmp_path / "out" / "quality" / "QA_summary.csv"
    ).read_text()
    assert [
        record["file"] for record in read_csv_records("confronto_pre_post.csv")
    ] == ["B, c", "a"]
    assert read_csv_records("Data_Dictionary.csv")[1]["esempi"] == sheet(0)[1][1]


def test_exported_metrics_match_job_output(spark, odd_dir):
    report_rows = collect_sorted_rows(jobs.export_reports(spark, odd_dir))
    kpi_files = (
        "turnover.csv",
        "DIO.csv",
        "over_understock.csv",
        "rotazione_classi.csv",
    )
    exported_kpis = [
        (name.removesuffix(".csv"), label, measure.lower(), value)
        for name, _, label, measure, value in report_rows
        if name in kpi_files
    ]
    assert_rows_equal(
        jobs.kpi_job(spark, odd_dir).filter("result <> 'headline'"), exported_kpis
    )
    assert [
        (position, label)
        for name, position, label, measure, _ in report_rows
        if measure == "null_pct"
    ][:2] == [(1, "code"), (2, "description")]
