"""Test physical plan properties that only affect performance at volumes far larger than the test data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from stocktake.operators.profile import data_dictionary
from stocktake.plans.maintenance import import_dataset, upsert_inventory
from stocktake.queries import (
    cleaning,
    comparison,
    ingest,
    kpis,
    maintenance,
    materials,
    profiles,
)
from stocktake.schema import KEY_COLUMNS
from stocktake.streaming.changelog import ChangeLog
from tests.comparing import get_physical_plan, collect_sorted_rows


def count_shuffles(plan: str) -> int:
    """Count the shuffles required by the query, excluding explicit repartitioning of small inputs."""
    return plan.count("ENSURE_REQUIREMENTS")


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during the test, including scratch tables."""
    plans = []

    def capture_write(df: DataFrame) -> DataFrameWriter:
        plans.append(get_physical_plan(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_write))
    return plans


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (cleaning.clean_inventory, 1),
        (cleaning.dropped_duplicates, 1),
        (cleaning.rule_violations, 1),
        (cleaning.quality_metrics, 2),
        (kpis.turnover_by_month, 1),
        (kpis.item_stock_levels, 1),
        (kpis.raw_to_monthly_kpis, 2),
        (maintenance.dataset_diff, 1),
        (materials.material_master, 2),
        (materials.item_monthly_trend, 2),
        (comparison.typed_table_stats, 2),
        (profiles.approx_frequent_values, 1),
    ],
)
def test_core_queries_limit_shuffles_and_avoid_python_udfs_and_joins(
    spark, odd_dir, query, most
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert 0 < count_shuffles(plan) <= most
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (kpis.turnover_by_month, {"mese_rif", "stock", "real", "outgoing"}),
        (cleaning.month_coverage, {"mese_rif", "code"}),
        (ingest.manifest_check, {"path", "modified_at", "src_idx", "file", "mese_rif"}),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, query, columns):
    assert get_scanned_columns(get_physical_plan(query(spark, odd_dir))) == columns


def test_deduplication_and_top_n_queries_reduce_rows_before_shuffle(spark, odd_dir):
    assert "partial_min" in get_physical_plan(cleaning.clean_inventory(spark, odd_dir))
    for query in (profiles.top_values, profiles.column_examples):
        assert re.search(
            "WindowGroupLimit.*Partial", get_physical_plan(query(spark, odd_dir))
        )
    for query in (cleaning.preview_rows, materials.top_overstock):
        assert "TakeOrderedAndProject" in get_physical_plan(query(spark, odd_dir))


def test_dictionary_scans_twice_regardless_of_column_count(spark, tmp_path):
    wide_df = spark.range(50).selectExpr(
        "id AS row_id", *(f"id % {n} AS c{n}" for n in range(2, 30))
    )
    wide_df.write.parquet(str(tmp_path / "t"))
    dictionary_df = data_dictionary(spark.read.parquet(str(tmp_path / "t")))
    dictionary_df.collect()
    assert get_physical_plan(dictionary_df).count("FileScan") == 2


def test_change_log_lookup_pushes_down_key_filter_to_parquet(spark, tmp_path):
    change_log = ChangeLog(spark, str(tmp_path), ["id"])
    for batch_id in range(2):
        change_log.record(spark.range(3), batch_id)
    previous_df = change_log.before_last_batch(spark.range(3)).filter(
        col("id").isin(1, 2)
    )
    assert "PushedFilters: [In(id, [1,2])]" in get_physical_plan(previous_df)


def test_gap_filling_infers_codes_once_and_reads_complete_rows_twice(
    spark, odd_dir, written_plans
):
    cleaning.fill_inventory_gaps(spark, odd_dir)
    assert sum("wording" in plan for plan in written_plans) == 1
    partition_filters = re.findall(
        r"FileScan.*/kept-rows-.*PartitionFilters: \[(.*?)\]", "\n".join(written_plans)
    )
    assert (
        sum(
            not condition or "NOT has_gap" in condition
            for condition in partition_filters
        )
        == 2
    )


def test_deduplication_audit_scans_once(spark, odd_dir):
    dropped_df = cleaning.dropped_duplicates(spark, odd_dir)
    dropped_df.collect()
    assert get_physical_plan(dropped_df).count("FileScan") == 1


def test_upsert_scans_source_once_and_merges_with_one_shuffle_and_sort(
    spark, odd_dir, written_plans
):
    maintenance.upsert_inventory(spark, odd_dir)
    assert len(re.findall("FileScan.*/delivery-", "\n".join(written_plans))) == 1
    assert (count_shuffles(written_plans[-1]), written_plans[-1].count("Sort [")) == (
        1,
        1,
    )
    assert "Sort [month_label" in written_plans[-1]


def test_merge_spreads_exact_duplicates_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    duplicates_df = spark.range(20_000).select(
        *(lit("X").alias(name) for name in KEY_COLUMNS)
    )
    import_dataset(duplicates_df, str(tmp_path))
    merged_df = upsert_inventory(
        duplicates_df.limit(1).withColumn("code", lit("Y")), str(tmp_path)
    )
    rows_per_file = Counter(
        path for (path,) in collect_sorted_rows(merged_df, "_metadata.file_path")
    )
    assert (
        rows_per_file.total() == 20_001
        and len(rows_per_file) > 90
        and max(rows_per_file.values()) < 800
    )


@pytest.mark.parametrize(
    "query", [materials.replenishment_list, cleaning.qa_summary_paired]
)
def test_query_scans_once_without_joins(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_cells_of_excluded_sheets_are_filtered_before_row_shuffle(
    spark, odd_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(sheet_id#\w+, row_idx",
        get_physical_plan(ingest.integrate_sheets(spark, odd_dir)),
    )[1]
    assert "BroadcastHashJoin" in pre_shuffle_plan.split("FileScan")[0]
