"""Tests for published tables, table maintenance, and the checkpoint directory."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, concat, lit, raise_error, when

from stocktake.errors import InputError
from stocktake.operators.history import build_history, monthly_states
from stocktake.plans import maintenance
from stocktake.queries import inputs
from stocktake.sources import tables
from stocktake.sources.dataset import scan_dataset, write_dataset
from stocktake.sources.files import file_uri
from stocktake.sources.published import MAX_RETAINED_VERSIONS, Table, sink_result_tables
from stocktake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
)
from stocktake.sources.sheet import write_files
from tests.comparing import collect_sorted_rows

SCHEMA = "code string, description string, stock double, mese_rif string"
STORED_ROWS = [
    ("A", "x", 1.0, "GIUGNO"),
    ("A", "x", 2.0, "LUGLIO"),
    ("A", "x", 3.0, "LUGLIO"),
    ("B", None, 4.0, None),
]
INCOMING_ROWS = [("A", "x", 5.0, "LUGLIO"), ("C", "y", 6.0, "AGOSTO")]
WRITE_CASES = {
    "append": (maintenance.append_new_months, [1, 2, 3, 4, 6]),
    "reload": (
        lambda incoming_df, path: maintenance.reload_month(incoming_df, path, "luglio"),
        [1, 4, 5],
    ),
    "upsert": (maintenance.upsert_inventory, [1, 4, 5, 6]),
}


def inject_failure(df):
    """Make the ``stock`` column raise when evaluated, simulating a cluster failure mid-job."""
    return df.withColumn(
        "stock",
        when(col("stock") < 0, col("stock")).otherwise(raise_error("cluster lost")),
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_result_tables_round_trip(spark, tmp_path, file_format):
    rows = [(1, ' a,"b"\nc\\ ', 0.1), (2, "", None), (3, None, -1e300)]
    result_df = spark.createDataFrame(rows, "id int, text string, value double")
    published_df = sink_result_tables(
        {"result": result_df}, str(tmp_path), formats={"result": file_format}
    )["result"]
    assert (published_df.dtypes, collect_sorted_rows(published_df)) == (
        result_df.dtypes,
        rows,
    )


def test_partitioning_preserves_arbitrary_month_values(spark, tmp_path):
    months = [None, "", " ", "luglio", "LUGLIO", "2025", "a/b=c", "è" * 300]
    df = spark.createDataFrame([("A", "x", 1.0, month) for month in months], SCHEMA)
    assert collect_sorted_rows(write_dataset(df, str(tmp_path))) == collect_sorted_rows(
        df
    )
    assert len(Table(spark, str(tmp_path)).parts()) == len(
        {month and month.upper().strip() for month in months}
    )


def test_month_filter_prunes_partitions(spark, tmp_path):
    rows = [("A", "x", 1.0, month) for month in ("MARZO", "APRILE", " aprile")]
    write_dataset(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    april_df = scan_dataset(spark, str(tmp_path), ["APRILE"])
    assert april_df.count() == 2
    assert all("=APRILE/" in file for file in april_df.inputFiles())


def test_placeholder_codes_load_as_null_without_merging_rows(spark, tmp_path):
    write_dataset(
        spark.createDataFrame(
            [(code, "x", 1.0, "GIUGNO") for code in ("", "NA", "NULL", "N")], SCHEMA
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(scan_dataset(spark, str(tmp_path)), "code") == [
        (None,),
        (None,),
        (None,),
        ("N",),
    ]


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("left here by someone else")
    Table(spark, str(tmp_path)).replace(spark.range(1))
    table = Table(spark, str(tmp_path))
    for row_count in range(2, 8):
        table.replace(spark.range(row_count))
    assert table.read().count() == 7
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == [
        "edition-00000001",
        *(f"edition-0000000{n}" for n in range(8 - MAX_RETAINED_VERSIONS, 8)),
        "notes.txt",
    ]
    assert [Path(version_dir).name for version_dir in table.superseded()] == names[:-2]


@pytest.mark.parametrize("change", WRITE_CASES)
def test_maintenance_is_atomic_idempotent_and_preserves_other_partitions(
    spark, tmp_path, change
):
    apply_change, expected_stocks = WRITE_CASES[change]
    path = str(tmp_path)
    incoming_df = spark.createDataFrame(INCOMING_ROWS, SCHEMA)
    before_df = maintenance.import_dataset(
        spark.createDataFrame(STORED_ROWS, SCHEMA), path
    )

    with pytest.raises(Exception, match="cluster lost"):
        apply_change(inject_failure(incoming_df), path)
    assert collect_sorted_rows(Table(spark, path).read()) == collect_sorted_rows(
        before_df
    )

    for _ in range(2):
        assert [
            stock
            for (stock,) in collect_sorted_rows(
                apply_change(incoming_df, path), "stock"
            )
        ] == expected_stocks
    assert Table(spark, path).parts()["GIUGNO"].startswith("edition-00000001/")


def test_reload_preserves_month_missing_from_input(spark, tmp_path):
    before_df = maintenance.import_dataset(
        spark.createDataFrame(STORED_ROWS, SCHEMA), str(tmp_path)
    )
    after_df = maintenance.reload_month(
        spark.createDataFrame(INCOMING_ROWS, SCHEMA), str(tmp_path), "GIUGNO"
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)


def test_maintenance_requires_existing_table(spark, tmp_path):
    with pytest.raises(InputError, match="No table"):
        maintenance.append_new_months(
            spark.createDataFrame(INCOMING_ROWS, SCHEMA), str(tmp_path)
        )


def test_incremental_history_matches_full_build(spark, tmp_path, odd_dir):
    states_df = materialize(
        monthly_states(inputs.read_stored_kpi_rows(spark, odd_dir)), "states"
    )
    history_df = maintenance.store_history(
        states_df.filter("mese_n = 1"), str(tmp_path)
    )
    for month in (2, 3, 3, 4, 5, 6):
        history_df = maintenance.merge_history_month(
            states_df.filter(col("mese_n") == month), str(tmp_path)
        )
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        build_history(states_df)
    )


def test_history_merge_handles_late_and_restated_months(spark, tmp_path):
    def make_states(*rows: tuple):
        schema = (
            "code string, mese_n bigint, state struct<description: string, uom: string>"
        )
        return spark.createDataFrame(
            [(code, month, (description, "KG")) for code, month, description in rows],
            schema,
        )

    path = str(tmp_path)
    history_cols = ("code", "valid_from", "valid_to", "description")
    maintenance.store_history(
        make_states(("A", 1, "x"), ("A", 3, "x"), ("B", 3, "b")), path
    )
    backfilled_df = maintenance.merge_history_month(make_states(("A", 2, "y")), path)
    assert collect_sorted_rows(backfilled_df, *history_cols) == [
        ("A", 1, 2, "x"),
        ("A", 2, 3, "y"),
        ("A", 3, None, "x"),
        ("B", 3, None, "b"),
    ]
    restated_df = maintenance.merge_history_month(make_states(("A", 3, "y")), path)
    assert collect_sorted_rows(restated_df, *history_cols) == [
        ("A", 1, 2, "x"),
        ("A", 2, None, "y"),
        ("B", 3, None, "b"),
    ]


@pytest.mark.parametrize("change", WRITE_CASES)
def test_new_row_ids_continue_from_stored_max_in_load_order(spark, tmp_path, change):
    stored_df = spark.createDataFrame(
        [(40, "A", "x", 1.0, "GIUGNO")], f"row_id bigint, {SCHEMA}"
    )
    rows = [(2, 1, "B", "x", 3.0, "LUGLIO"), (1, 9, "C", "x", 2.0, "LUGLIO")]
    maintenance.import_dataset(stored_df, str(tmp_path))
    updated_df = WRITE_CASES[change][0](
        spark.createDataFrame(rows, f"src_idx bigint, row_idx bigint, {SCHEMA}"),
        str(tmp_path),
    )
    assert collect_sorted_rows(updated_df, "row_id", "code") == [
        (40, "A"),
        (41, "C"),
        (42, "B"),
    ]


def test_append_supports_dataset_ordered_by_file_position(spark, tmp_path):
    spark.createDataFrame(STORED_ROWS, SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "plain")
    )
    maintenance.import_dataset(
        scan_dataset(spark, str(tmp_path / "plain")), str(tmp_path / "dataset")
    )
    appended_df = maintenance.append_new_months(
        spark.createDataFrame(INCOMING_ROWS, SCHEMA), str(tmp_path / "dataset")
    )
    assert collect_sorted_rows(appended_df, "row_id", "stock") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 6),
    ]


def test_task_failure_mid_write_publishes_no_partial_files(spark, tmp_path):
    def write_and_fail_first_attempt(stream, lines):
        for line in lines:
            stream.write(line.encode())
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    uri = file_uri(spark, str(tmp_path), concat(col("id") % 2, lit(".txt")))
    df = spark.range(6).withColumns(
        {"uri": uri, "row_idx": -col("id"), "content": col("id").cast("string")}
    )
    write_files(df, write_and_fail_first_attempt)
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "0.txt": "420",
        "1.txt": "531",
    }


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(9), "numbers").inputFiles()
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert (
        get_checkpoint_dir(make_fake_session("local[2]", {}))
        == f"file:{tempfile.gettempdir()}"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    "second_entry", ["1,b.xlsx,APRILE", "2,a.xlsx,APRILE", "2,b.xlsx,"]
)
def test_rejects_duplicate_or_incomplete_manifest_entries(
    spark, tmp_path, second_entry
):
    (tmp_path / "manifest.csv").write_text(
        f"src_idx,file,mese_rif\n1,a.xlsx,GENNAIO\n{second_entry}\n"
    )
    with pytest.raises(InputError, match="Each entry"):
        tables.read_manifest(spark, str(tmp_path / "manifest.csv"))


def test_rejects_oversized_settings_table_instead_of_truncating(spark, tmp_path):
    months_df = spark.range(tables.MAX_SETTINGS_ROWS + 1).selectExpr(
        "string(id) AS mese_rif", "id AS mese_n"
    )
    months_df.write.parquet(tables.table_path(str(tmp_path), "report_months"))
    with pytest.raises(InputError, match="too many"):
        tables.read_months(spark, str(tmp_path))
