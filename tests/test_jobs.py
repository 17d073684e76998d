"""Test batch job outputs and error handling. The corrupt workbooks are synthetic test data."""

import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, isnotnull, lit

from stocktake.errors import InputError
from stocktake.plans import kpi, quality
from stocktake.plans.comparison import run_comparison
from stocktake.plans.dictionary import run_dictionary
from stocktake.plans.preclean import run_preclean
from stocktake.plans.quarantine import quarantine_lines, quarantine_workbooks
from stocktake.plans.refresh import JOB_TABLES, run_refresh
from stocktake.queries import inputs, jobs
from stocktake.sources.published import Table, read_result
from stocktake.sources.sheet import explode_block_cells
from stocktake.sources.tables import SCHEMAS
from stocktake.sources.workbooks import scan_folders, add_period_columns
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.workbooks import ITALIAN_HEADER, write_files

SHEETS = {
    "gen.xlsx": [
        ITALIAN_HEADER,
        ["a-1", "Alpha", "kg", 10, 4, 6],
        ["A1", "Alpha", "KG", 99, 9, 90],
        [None, "Beta", None, -1, "n.d.", 2],
    ],
    "_feb: [1].xlsx": [["item_code", "to_download"], ["A1", 3]],
}


@pytest.fixture
def manifest(spark):
    return spark.createDataFrame(
        [(1, "gen.xlsx", "GENNAIO"), (2, "_feb: [1].xlsx", "FEBBRAIO")],
        SCHEMAS["load_manifest"],
    )


@pytest.fixture
def clean_dir(tmp_path):
    return write_files(tmp_path / "clean 100%", SHEETS)


def test_quality_job_is_idempotent(spark, tmp_path, clean_dir, manifest):
    output_dir = tmp_path / "out [a]"
    first_run = {
        name: collect_sorted_rows(df)
        for name, df in quality.run_quality(
            clean_dir, manifest, str(output_dir)
        ).items()
    }
    quality.run_quality(clean_dir, manifest, str(output_dir))
    assert {
        name: collect_sorted_rows(read_result(spark, str(output_dir), name))
        for name in quality.TABLES
    } == first_run

    assert first_run["files_read"] == [
        (1, "gen.xlsx", "GENNAIO", 3),
        (2, "_feb: [1].xlsx", "FEBBRAIO", 1),
    ]
    assert first_run["row_count"] == [(3,)]
    assert ("GENNAIO", 1, 2, 1) in first_run["month_coverage"]
    assert first_run["nulls_per_column"][:3] == [
        (1, "code", 1, 1),
        (2, "description", 1, 1),
        (3, "uom", 2, 0),
    ]
    assert [row[1:] for row in first_run["preview"]] == first_run["dataset"]
    lines = output_dir.joinpath("QA_summary.csv").read_text().splitlines()
    assert len(lines) == 17
    assert lines[:2] == ["metric,before,after,delta", "dups,,0,0"]
    assert [lines[8], lines[9], lines[16]] == ["rows,,3,3", "dups,0,,0", "rows,4,,-4"]


def test_quality_job_reports_invalid_files_and_writes_nothing(tmp_path, manifest):
    with pytest.raises(
        InputError, match=r"2 file.*_feb: \[1\].xlsx: missing; gen.xlsx: unreadable"
    ):
        quality.run_quality(
            write_files(tmp_path / "clean", {"gen.xlsx": b""}),
            manifest,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_large_sheet_is_split_into_blocks_without_row_loss(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"long.xlsx": [["n", "half"], *([n, n // 2] for n in range(9000))]}
    )
    blocks_df = scan_folders(spark, {"clean": input_dir})
    assert blocks_df.count() > 5
    assert collect_sorted_rows(
        explode_block_cells(blocks_df).filter("header = 'n'"), "row_idx", "value"
    ) == [(n + 1, str(n)) for n in range(9000)]


def test_file_missing_from_manifest_is_skipped_or_raises(spark, manifest):
    files_df = spark.createDataFrame(zip(["gen.xlsx", "GEN.xlsx"]), "file string")
    assert collect_sorted_rows(
        add_period_columns(files_df, manifest, skip_unlisted=True)
    ) == [("gen.xlsx", 1, "GENNAIO")]
    with pytest.raises(PySparkException, match="no month for GEN.xlsx"):
        add_period_columns(files_df, manifest).collect()


@pytest.mark.parametrize("job", [kpi.run_kpis, run_dictionary])
def test_downstream_jobs_fail_without_dataset(spark, tmp_path, job):
    spark.range(3).write.parquet(str(tmp_path / "unfinished" / "edition-00000001"))
    (tmp_path / "bare").mkdir()
    for name in ("absent", "bare", "unfinished"):
        with pytest.raises(InputError, match="No dataset"):
            job(spark, str(tmp_path / name), str(tmp_path / "out"))


def test_kpi_job_defaults_missing_measure_to_zero_and_orders_months(spark, tmp_path):
    rows = [("A", 8.0, 2.0, month) for month in ("AGOSTO", "GENNAIO", "APRILE")]
    spark.createDataFrame(
        rows, ["code", "stock", "outgoing", "mese_rif"]
    ).write.parquet(str(tmp_path / "dataset"))
    published = kpi.run_kpis(spark, str(tmp_path / "dataset"), str(tmp_path / "out"))
    assert tuple(published) == kpi.TABLES
    assert published["turnover"].collect() == [
        ("GENNAIO", 0.5, 6),
        ("APRILE", 0.5, 6),
        ("AGOSTO", 0.5, 6),
    ]
    assert collect_sorted_rows(
        published["charts"].filter("chart = 'dio'"), "position", "label"
    ) == [(1, "GENNAIO"), (2, "APRILE"), (3, "AGOSTO")]


def test_dictionary_profiles_arbitrary_schema(spark, tmp_path):
    long_text = "Resina poliestere per stampi"
    rows = [
        (
            3,
            f"{long_text} 1",
            2**60 + 1,
            None,
            date(2025, 1, 2),
            [1],
            None,
            7,
            "aprile",
            "pz",
            math.nan,
        ),
        (
            1,
            f"{long_text} 2",
            2**60,
            Decimal("1.50"),
            None,
            [1],
            True,
            7,
            "GENNAIO ",
            "KG",
            -0.0,
        ),
        (2, None, None, None, None, None, False, None, "FEBBRAIO", "PZ", 0.0),
    ]
    schema = (
        "row_id long, `a.b` string, serial long, price decimal(5, 2), day date, tags array<int>, "
        "checked boolean, packs int, mese_rif string, uom string, stock double"
    )
    dataset_df = spark.createDataFrame(rows, schema).withColumn(
        "value", lit(None).cast("double")
    )
    dataset_df.write.parquet(str(tmp_path / "dataset"))
    (dictionary_df,) = run_dictionary(
        spark, str(tmp_path / "dataset"), str(tmp_path / "out")
    ).values()
    assert dictionary_df.select(
        "colonna", "tipo", "cardinalita", "null_pct", "esempi", "min", "max"
    ).collect() == [
        ("uom", "string", 3, 0, "KG, PZ, pz", None, None),
        ("stock", "float", 1, 33.33, "0.0", 0, 0),
        ("mese_rif", "string", 3, 0, "GENNAIO , FEBBRAIO, aprile", None, None),
        ("a.b", "string", 2, 33.33, f"{long_text[:25]}, {long_text[:25]}", None, None),
        ("serial", "integer", 2, 33.33, f"{2**60}, {2**60 + 1}", 2.0**60, 2.0**60),
        ("price", "float", 1, 66.67, "1.50", 1.5, 1.5),
        ("day", "datetime", 1, 66.67, "2025-01-02 00:00:00", None, None),
        ("tags", "string", 1, 33.33, "[1]", None, None),
        ("checked", "boolean", 2, 33.33, "true, false", 0, 1),
        ("packs", "integer", 1, 33.33, "7", 7, 7),
        ("value", "float", 0, 100, "", None, None),
    ]
    domains_df = dictionary_df.select(
        "colonna", "valori_top10", "valori_ordine"
    ).dropna(thresh=2)
    assert collect_sorted_rows(domains_df) == [
        ("mese_rif", None, "FEBBRAIO, APRILE"),
        ("uom", "PZ, KG", None),
    ]


def test_dictionary_examples_use_file_order_without_order_column(spark, tmp_path):
    spark.createDataFrame(zip("zyzxwvu"), "code string").coalesce(1).write.parquet(
        str(tmp_path / "dataset")
    )
    (dictionary_df,) = run_dictionary(
        spark, str(tmp_path / "dataset"), str(tmp_path / "out")
    ).values()
    assert collect_sorted_rows(dictionary_df, "colonna", "esempi") == [
        ("code", "z, y, x, w, v")
    ]


def test_comparison_accepts_empty_raw_dir_and_rejects_missing_clean_dir(
    spark, tmp_path, clean_dir
):
    published = run_comparison(
        spark, write_files(tmp_path / "raw", {}), clean_dir, str(tmp_path / "out")
    )
    assert collect_sorted_rows(published["comparison"]) == [
        ("_feb: [1]", 0, 0, 0, 0, 1, 0, 0, 0),
        ("gen", 0, 0, 0, 0, 3, 2, 0, 1),
    ]
    assert ("nulli", 2, "gen", "valori_nulli_clean", 2) in collect_sorted_rows(
        published["charts"]
    )
    with pytest.raises(InputError, match="No folder"):
        run_comparison(
            spark, clean_dir, str(tmp_path / "absent"), str(tmp_path / "out")
        )


def test_comparison_fails_on_empty_file(spark, tmp_path, clean_dir):
    with pytest.raises(InputError, match="raw/gen.xlsx: unreadable"):
        run_comparison(
            spark,
            write_files(tmp_path / "raw", {"gen.xlsx": b""}),
            clean_dir,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_refresh_reruns_only_failed_job(spark, tmp_path, clean_dir, manifest):
    raw_dir = write_files(tmp_path / "raw", {"gen.xlsx": b"cut off"})
    output_dir = str(tmp_path / "out")
    refresh = partial(run_refresh, raw_dir, clean_dir, manifest)
    with pytest.raises(InputError):
        refresh(output_dir, "monday")
    write_files(tmp_path / "raw", SHEETS)
    assert refresh(output_dir, "monday") == ["comparison"]
    assert refresh(output_dir, "monday") == []
    assert (
        Table(spark, f"{output_dir}/quality/dataset").current().name
        == "edition-00000001"
    )

    tables = [
        (f"{output_dir}/{job}", table)
        for job, names in JOB_TABLES.items()
        for table in names
    ]
    resumed_results = [
        collect_sorted_rows(read_result(spark, *table)) for table in tables
    ]
    assert refresh(output_dir, "tuesday") == list(JOB_TABLES)
    for table, rows in zip(tables, resumed_results):
        assert_rows_equal(read_result(spark, *table), rows)


def test_refresh_skips_remaining_jobs_after_failed_load(tmp_path, clean_dir, manifest):
    with pytest.raises(InputError, match="missing"):
        run_refresh(
            clean_dir,
            write_files(tmp_path / "bare", {}),
            manifest,
            str(tmp_path / "out"),
            "monday",
        )
    assert not (tmp_path / "out").exists()


def test_preclean_normalizes_workbooks_without_data_loss(spark, tmp_path):
    counted_at = datetime(2025, 2, 1, 8, 30)
    raw_rows = [
        [*ITALIAN_HEADER, "Nota"],
        [" a-1 ", "Alpha\xa0", "KG", "1.234,5", "12 kg", -3, "1,5"],
        [None, " ", None, None, None, None, None],
        ["a-1", "Alpha", "KG", "1234.5", 12, -3, "1,5"],
        ["T9", "Totale", "PZ", "7 kg", True, 2.5, counted_at],
        [None, "Totale", None, 2469, None, None, None],
    ]
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "gen.xlsx": raw_rows,
            "bad.xlsx": b"?",
            "done.xlsx": raw_rows,
            "void.xlsx": [],
        },
    )
    clean_dir = write_files(tmp_path / "clean", {"done.xlsx": [ITALIAN_HEADER]})
    manually_cleaned_bytes = (tmp_path / "clean" / "done.xlsx").read_bytes()

    report_df = run_preclean(spark, raw_dir, clean_dir).withColumn(
        "problem", isnotnull("problem")
    )
    assert collect_sorted_rows(report_df) == [
        ("bad.xlsx", True, 0, 0, 0, 0, 0, 0, 0),
        ("gen.xlsx", False, 5, 1, 1, 1, 2, 3, 1),
        ("void.xlsx", False, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert sorted(path.name for path in (tmp_path / "clean").iterdir()) == [
        "done.xlsx",
        "gen.xlsx",
        "void.xlsx",
    ]
    assert (tmp_path / "clean" / "done.xlsx").read_bytes() == manually_cleaned_bytes
    cells = collect_sorted_rows(
        explode_block_cells(scan_folders(spark, {"clean": clean_dir})),
        "row_idx",
        "col_idx",
        "kind",
        "value",
    )
    assert [value for *_, value in cells] == [
        *("a-1", "Alpha", "KG", "1234.5", "12", "-3", "1,5"),
        *("T9", "Totale", "PZ", "7 kg", "true", "2.5", str(counted_at)),
    ]
    assert [kind for _, _, kind, _ in cells[3:7]] == [
        "number",
        "number",
        "number",
        "string",
    ]
    assert collect_sorted_rows(run_preclean(spark, raw_dir, clean_dir), "file") == [
        ("bad.xlsx",)
    ]


def test_comparison_matches_preclean_report(spark, tmp_path, odd_dir):
    raw_dir = f"{inputs.restore_input_dir(spark, odd_dir, 'raw')}/raw"
    clean_dir = str(tmp_path / "clean")
    report_df = run_preclean(spark, raw_dir, clean_dir)
    comparison_df = run_comparison(spark, raw_dir, clean_dir, str(tmp_path / "out"))[
        "comparison"
    ]
    counts_df = comparison_df.select(
        concat("file", lit(".xlsx")), "righe_raw", "righe_clean", "duplicati_clean"
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        report_df.select("file", "righe_raw", "righe_clean", lit(0))
    )
    assert collect_sorted_rows(
        jobs.preclean_workbooks(spark, odd_dir)
    ) == collect_sorted_rows(report_df)


def test_each_distinct_line_is_either_accepted_or_quarantined(
    spark, tmp_path, sample_dir
):
    lines_df = inputs.stock_lines(spark, sample_dir)
    quarantine_lines(lines_df, str(tmp_path))
    accepted_df, quarantined_df = quarantine_lines(lines_df, str(tmp_path)).values()
    assert not accepted_df.isEmpty()
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("broken"))
    ) == collect_sorted_rows(lines_df.drop("entered_at").distinct())


def test_invalid_workbooks_are_quarantined(spark, tmp_path, odd_dir):
    quarantined_df = quarantine_workbooks(
        inputs.read_workbook_archive(spark, odd_dir), str(tmp_path)
    )["quarantined_files"]
    assert collect_sorted_rows(quarantined_df.select("status").distinct()) == [
        ("empty",),
        ("unmapped",),
        ("unreadable",),
    ]
