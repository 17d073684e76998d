"""Streaming tests for late data, restarts, and mid-batch failures. The corrupt workbook is synthetic."""

import os
import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from stocktake.operators.headers import standardize_blocks
from stocktake.sources.published import Table
from stocktake.sources.tables import SCHEMAS
from stocktake.sources.workbooks import scan_manifest
from stocktake.streaming.alerts import read_stock_alerts, start_stock_alerts
from stocktake.streaming.changelog import ChangeLog
from stocktake.streaming.daily_quality import read_daily_quality, start_daily_quality
from stocktake.streaming.ingest import (
    read_ingested_lines,
    read_quarantined_files,
    start_workbook_ingest,
)
from stocktake.streaming.inventory import read_clean_inventory, start_clean_inventory
from stocktake.streaming.monthly_kpis import read_monthly_kpis, start_monthly_kpis
from stocktake.streaming.runner import ROCKSDB_STATE_STORE_CONF, read_parquet_stream
from tests.comparing import collect_sorted_rows
from tests.workbooks import write_files


def make_stock_line(
    row_idx: int, code: str | None, quantity: str, day: int | None = 1
) -> tuple:
    return (
        1,
        row_idx,
        code,
        None,
        "kg",
        quantity,
        quantity,
        quantity,
        "GENNAIO",
        day and datetime(2025, 2, day),
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Append rows to the input directory and run the query from its checkpoint until all input is processed."""

    def run(
        start_query, rows: list[tuple], schema: str = SCHEMAS["stock_lines"]
    ) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        start_query(
            read_parquet_stream(spark, str(tmp_path / "inbox"), schema), output
        ).awaitTermination()

    return run


@pytest.fixture
def deliver_and_stop(deliver, monkeypatch):
    """Like ``deliver``, but fail the query right after a table write, before Spark commits the micro-batch."""

    def run(method_name: str, *deliver_args) -> None:
        original_write = getattr(Table, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Table, method_name, write_then_fail)
            deliver(*deliver_args)

    return run


def test_late_row_replaces_stored_row_only_if_earlier_in_load_order(
    spark, output, deliver, deliver_and_stop
):
    deliver(
        start_clean_inventory,
        [make_stock_line(5, "a", "50"), make_stock_line(6, None, "60")],
    )
    assert collect_sorted_rows(
        read_clean_inventory(spark, output), "row_idx", "stock"
    ) == [(5, 50), (6, 60)]
    deliver_and_stop(
        "append",
        start_clean_inventory,
        [
            make_stock_line(2, "A", "20"),
            make_stock_line(7, None, "70"),
            make_stock_line(6, None, "60"),
        ],
    )
    deliver(start_clean_inventory, [make_stock_line(3, "a.", "30")])
    assert collect_sorted_rows(
        read_clean_inventory(spark, output), "row_idx", "stock"
    ) == [(2, 20), (6, 60)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_replaced_row_is_fully_retracted_from_monthly_kpis(
    spark, output, deliver, deliver_and_stop, write
):
    deliver(
        start_monthly_kpis,
        [make_stock_line(5, "A", "1e300"), make_stock_line(6, "B", "0.1")],
    )
    assert collect_sorted_rows(
        read_monthly_kpis(spark, output), "righe", "consumo_tot"
    ) == [(2, 1e300)]
    deliver_and_stop(
        write,
        start_monthly_kpis,
        [make_stock_line(2, "a", "5e-324"), make_stock_line(6, "B", "0.1")],
    )
    deliver(
        start_monthly_kpis, [make_stock_line(3, "A", "7"), make_stock_line(9, "C", "0")]
    )
    assert collect_sorted_rows(
        read_monthly_kpis(spark, output), "righe", "consumo_tot", "stock_med"
    ) == [(3, 0.1, 0.1 / 3)]


def test_changelog_lookup_runs_only_for_keys_replaced_more_than_once(
    spark, output, deliver, monkeypatch
):
    deliver(
        start_monthly_kpis,
        [
            make_stock_line(9, "A", "1"),
            make_stock_line(8, "B", "20"),
            make_stock_line(7, None, "300"),
        ],
    )
    with monkeypatch.context() as patch:
        patch.delattr(ChangeLog, "before_last_batch")
        deliver(
            start_monthly_kpis,
            [
                make_stock_line(5, "A", "2"),
                make_stock_line(8, "B", "20"),
                make_stock_line(99, "B", "50"),
            ],
        )
    assert collect_sorted_rows(
        Table(spark, f"{output}/displacing_rows").read(), "code"
    ) == [("A",)]
    deliver(
        start_monthly_kpis,
        [
            make_stock_line(4, "A", "3"),
            make_stock_line(2, None, "400"),
            make_stock_line(3, None, "500"),
        ],
    )
    assert collect_sorted_rows(
        read_monthly_kpis(spark, output), "righe", "consumo_tot"
    ) == [(3, 423)]


def test_stream_limits_batch_size_and_uses_rocksdb_without_leaking_conf(
    spark, tmp_path, output
):
    input_dir = str(tmp_path / "inbox")
    backlog_df = spark.createDataFrame(
        [make_stock_line(n, "A", "1") for n in range(8)], SCHEMAS["stock_lines"]
    )
    backlog_df.coalesce(2).write.parquet(input_dir)
    query = start_daily_quality(
        read_parquet_stream(spark, input_dir, SCHEMAS["stock_lines"], batch_bytes=1),
        output,
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_daily_quality_includes_late_rows_and_ignores_redelivered_rows(
    spark, output, deliver, deliver_and_stop
):
    deliver(
        start_daily_quality,
        [make_stock_line(1, "A", "-1"), make_stock_line(2, "B", "1", day=28)],
    )
    deliver_and_stop(
        "replace",
        start_daily_quality,
        [
            make_stock_line(1, "A", "-1"),
            make_stock_line(3, "C", "?"),
            make_stock_line(4, "D", "?", day=None),
        ],
    )
    deliver(start_daily_quality, [make_stock_line(3, "C", "?")])
    daily_metrics = collect_sorted_rows(
        read_daily_quality(spark, output),
        "entry_day",
        "righe",
        "null_stock",
        "neg_stock",
    )
    assert daily_metrics == [(date(2025, 2, 1), 2, 1, 1), (date(2025, 2, 28), 1, 0, 0)]


def test_late_rows_retract_and_backdate_alerts(spark, output, deliver):
    schema = "code string, mese_rif string, stock double, outgoing double"
    deliver(
        start_stock_alerts,
        [("A", "APRILE", 100.0, 1.0), ("B", "APRILE", 0.0, 10.0)],
        schema,
    )
    alert_cols = ("code", "mese_n", "classe", "previous_class")
    assert collect_sorted_rows(read_stock_alerts(spark, output), *alert_cols) == [
        ("A", 3, "OVERSTOCK", None),
        ("B", 3, "SOTTO-SCORTA", None),
    ]
    deliver(
        start_stock_alerts,
        [("A", "gennaio", 100.0, 1.0), ("B", "APRILE", 20.0, 0.0)],
        schema,
    )
    assert collect_sorted_rows(read_stock_alerts(spark, output), *alert_cols) == [
        ("A", 1, "OVERSTOCK", None)
    ]


def test_changelog_compaction_keeps_latest_row_per_key(spark, output):
    changelog = ChangeLog(spark, output, ["id"], max_parts=2)
    for batch_id in range(5):
        changelog.record(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert collect_sorted_rows(changelog.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert collect_sorted_rows(changelog.before_last_batch(changelog.last_batch())) == [
        (4, 3)
    ]
    assert len(Table(spark, output).parts()) == 2


def test_manifest_workbooks_are_ingested_once_regardless_of_file_age(
    spark, tmp_path, output
):
    names = [
        "first: [1].xlsx",
        "old 100%.xlsx",
        "bad.xlsx",
        "void.xlsx",
        "_hidden.xlsx",
        "never.xlsx",
        ".never.xlsx",
    ]
    manifest_df = spark.createDataFrame(
        [(n, name, "GENNAIO") for n, name in enumerate(names)], SCHEMAS["load_manifest"]
    )
    sheet = [["Codice"], ["A"], ["A"]]
    input_dir = write_files(
        tmp_path / "clean",
        {"first: [1].xlsx": sheet, "unlisted.xlsx": sheet, "bad.xlsx": b"?"},
    )
    start_workbook_ingest(input_dir, manifest_df, output).awaitTermination()

    write_files(
        tmp_path / "clean",
        {"old 100%.xlsx": sheet, "void.xlsx": b"", "_hidden.xlsx": sheet},
    )
    os.utime(tmp_path / "clean" / "old 100%.xlsx", (1e9, 1e9))
    for _ in range(2):
        start_workbook_ingest(input_dir, manifest_df, output).awaitTermination()

    ingested_rows = collect_sorted_rows(
        read_ingested_lines(spark, output), "src_idx", "row_idx"
    )
    assert ingested_rows == [(0, 1), (0, 2), (1, 1), (1, 2), (4, 1), (4, 2)]
    assert collect_sorted_rows(read_quarantined_files(spark, output), "file") == [
        ("bad.xlsx",),
        ("void.xlsx",),
    ]


def test_streaming_ingest_matches_batch_load(spark, tmp_path, output):
    names = ["a.xlsx", "_k=v.xlsx", "_b.xlsx", "c.xlsx._COPYING_"]
    manifest_df = spark.createDataFrame(
        [(n, name, "GENNAIO") for n, name in enumerate(names)], SCHEMAS["load_manifest"]
    )
    input_dir = write_files(
        tmp_path / "clean", {name: [["Codice"], [name]] for name in names[:2]}
    )
    write_files(
        tmp_path / "clean" / "rev=1",
        {name: [["Codice"], [f"late {name}"]] for name in names},
    )
    query = start_workbook_ingest(
        input_dir, manifest_df, output, interval="200 milliseconds"
    )

    def wait_for_rows(min_rows: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not query.lastProgress
            or read_ingested_lines(spark, output).count() < min_rows
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        wait_for_rows(2)
        for name in names[2:]:
            (tmp_path / "clean" / "rev=1" / name).rename(tmp_path / "clean" / name)
        wait_for_rows(4)
    finally:
        query.stop()
    assert collect_sorted_rows(
        read_ingested_lines(spark, output)
    ) == collect_sorted_rows(standardize_blocks(scan_manifest(manifest_df, input_dir)))


def test_failure_between_data_and_ingest_log_writes_creates_no_duplicates(
    spark, tmp_path, output, deliver_and_stop
):
    manifest_df = spark.createDataFrame(
        [(1, "a.xlsx", "GENNAIO")], SCHEMAS["load_manifest"]
    )
    input_dir = write_files(tmp_path / "clean", {"a.xlsx": [["Codice"], ["A"]]})
    deliver_and_stop(
        "append", lambda *_: start_workbook_ingest(input_dir, manifest_df, output), []
    )
    start_workbook_ingest(input_dir, manifest_df, output).awaitTermination()
    assert collect_sorted_rows(read_ingested_lines(spark, output), "code") == [("A",)]
