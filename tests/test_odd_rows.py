"""Test null keys, hot keys, duplicate rows and empty input against manually computed results.

All rows are synthetic test data.
"""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from stocktake.operators import prefilter
from stocktake.operators.audit import find_dropped_duplicates
from stocktake.plans.gaps import DATASET, GAPS, run_gap_filling
from stocktake.plans.maintenance import import_dataset, upsert_inventory
from tests.comparing import assert_rows_equal, collect_sorted_rows

LINE_SCHEMA = "row_idx bigint, code string, description string, stock string, real string, outgoing string"
INVENTORY_SCHEMA = "code string, description string, mese_rif string, stock double"


def create_lines_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of stock lines for a single sheet and month."""
    return spark.createDataFrame(rows, LINE_SCHEMA).selectExpr(
        "1L AS src_idx", "*", "'KG' AS uom", "'GIUGNO' AS mese_rif"
    )


def run_upsert(
    spark: SparkSession,
    path: str,
    existing_rows: list[tuple],
    incoming_rows: list[tuple],
) -> DataFrame:
    import_dataset(
        spark.createDataFrame(existing_rows, INVENTORY_SCHEMA).withColumn(
            "action", lit("earlier")
        ),
        path,
    )
    return upsert_inventory(
        spark.createDataFrame(incoming_rows, INVENTORY_SCHEMA), path
    )


def test_gap_filling_with_null_strings_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, None, "bolt", "5", "2", "3"),
        (2, "A", "bolt", "9", None, "4"),
        (3, "B", "nut", "1", "1", "0"),
        (4, "--", " NUT", "x", "1", "1"),
        (5, "C", None, "2", "2", "0"),
        (6, None, None, "3", "3", "0"),
        (None, "D", "", None, None, "-1"),
    ]
    published = run_gap_filling(create_lines_df(spark, rows * 2), str(tmp_path))
    assert_rows_equal(
        published[GAPS].drop("src_idx"),
        [
            (1, "code", "A", None, True),
            (2, "real", None, 5, False),
            (4, "code", "B", None, True),
            (4, "stock", None, 2, True),
            (6, "code", None, None, True),
            (None, "stock", None, None, True),
            (None, "real", None, None, True),
        ],
    )
    assert_rows_equal(
        published[DATASET].drop("src_idx", "uom", "mese_rif"),
        [
            (1, "A", "bolt", 5, 2, 3),
            (3, "B", "nut", 1, 1, 0),
            (4, "B", " NUT", 2, 1, 1),
            (5, "C", None, 2, 2, 0),
            (6, None, None, 3, 3, 0),
            (None, "D", "", 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "gaps"),
    [
        ([], 0),
        ([(1, "A", "bolt", "5", "2", "3")], 0),
        ([(1, None, None, None, None, None)], 4),
    ],
)
def test_gap_filling_when_no_row_or_every_row_has_a_gap(spark, tmp_path, rows, gaps):
    published = run_gap_filling(create_lines_df(spark, rows), str(tmp_path))
    assert (published[DATASET].count(), published[GAPS].count()) == (len(rows), gaps)


@pytest.mark.parametrize("copies", [0, 2, 2000])
def test_dropped_duplicates_with_null_keys_and_duplicate_row_indexes(spark, copies):
    null_key_rows = [
        (1, None, None, "1", "1", "0"),
        (1, None, None, "7", "1", "0"),
        (2, "nan", None, "1", "1", None),
        (3, None, None, "4", "1", "0"),
        (3, None, None, "5", "1", "0"),
    ]
    keyed_rows = [
        (None, "a-1", "bolt", "2", "2", "0"),
        (4, "A1", "bolt", "2", "2", "0"),
        (5, "", None, "1", "1", "0"),
    ]
    dropped_df = find_dropped_duplicates(
        create_lines_df(spark, null_key_rows * copies + keyed_rows if copies else [])
    )
    expected = [
        (2, None, 1, 1, False, True),
        (3, None, 4, 1, True, False),
        (3, None, 5, 1, True, False),
        (4, "A1", 2, None, False, True),
    ]
    assert_rows_equal(
        dropped_df.select(
            "row_idx", "code", "stock", "kept_row_idx", "conflicting", "respelled"
        ),
        expected if copies else [],
    )


def test_dropped_duplicates_of_hot_key_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = [
        (n, None if n < 6000 else f"C{n // 2}", "bolt", "1", "1", "0")
        for n in range(10_000)
    ]
    dropped_df = find_dropped_duplicates(create_lines_df(spark, rows))
    expected = [(n, 0) for n in range(1, 6000)] + [
        (n + 1, n) for n in range(6000, 10_000, 2)
    ]
    assert collect_sorted_rows(dropped_df, "row_idx", "kept_row_idx") == expected
    assert (
        max(
            row_count
            for _, row_count in dropped_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 1500
    )


@pytest.mark.parametrize(
    ("copies", "broadcast_bytes"), [(2, 1 << 20), (1500, 1 << 20), (1500, 0)]
)
def test_upsert_with_null_keys_and_duplicate_rows(
    spark, tmp_path, monkeypatch, copies, broadcast_bytes
):
    monkeypatch.setattr(prefilter, "BROADCAST_BYTES", broadcast_bytes)
    replaced_rows = [(None, None, None, 1.0), ("A", "bolt", "GIUGNO", 2.0)] * copies + [
        ("B", None, "GIUGNO", 3.0)
    ]
    rows_by_action = {
        "earlier": [("A", "bolt", "MAGGIO", 4.0)],
        "kept": [("A", None, "GIUGNO", None)] * copies + [("", "", None, 5.0)],
        "updated": [
            (None, None, None, None),
            ("B", None, "GIUGNO", 3.0),
            *[("A", "bolt", "GIUGNO", 6.0)] * 2,
        ],
        "inserted": [
            (None, "A", "GIUGNO", 7.0),
            ("A", "bolt", "LUGLIO", 8.0),
            *[("A", "", "GIUGNO", 9.0)] * 2,
        ],
    }
    existing_rows = replaced_rows + rows_by_action["earlier"] + rows_by_action["kept"]
    incoming_rows = rows_by_action["updated"] + rows_by_action["inserted"]
    expected = [
        (*row, action) for action, rows in rows_by_action.items() for row in rows
    ]
    assert_rows_equal(
        run_upsert(spark, str(tmp_path), existing_rows, incoming_rows), expected
    )


def test_upsert_with_empty_source_or_target(spark, tmp_path):
    row = ("A", "bolt", "GIUGNO", 1.0)
    assert_rows_equal(
        run_upsert(spark, str(tmp_path / "new"), [], [row]), [(*row, "inserted")]
    )
    assert_rows_equal(
        run_upsert(spark, str(tmp_path / "idle"), [row], []), [(*row, "earlier")]
    )
