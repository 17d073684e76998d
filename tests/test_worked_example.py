"""Test cleaning through classification on ten synthetic rows with hand-calculated expected values."""

import pytest
from pyspark.sql.functions import col, lit, rand, sqrt

from stocktake.operators import items, quality, turnover
from stocktake.operators.audit import recoverable_quantities
from stocktake.operators.cleaning import clean_inventory, coerce_measures
from stocktake.operators.months import sort_by_month
from stocktake.settings import Thresholds
from tests.comparing import assert_rows_equal, collect_sorted_rows

STOCK_LINES = [
    (0, 0, " ab-1 ", "Alpha", "kg", "100", "0", "100", "GENNAIO"),
    (0, 1, "AB1", "Alpha", "KG", "999", "9", "990", "GENNAIO"),
    (0, 2, "b.2", "Beta", "Pagina", "20", "10", "10", "GENNAIO"),
    (0, 3, "C3", "Gamma", None, "55", "45", "10", "GENNAIO"),
    (0, 4, "D4", "Delta", " pz ", "-5", "abc", "8", "GENNAIO"),
    (1, 0, None, "Orphan", "PAGES", "10", None, "10", "FEBBRAIO"),
    (1, 1, None, "Orphan", "KG", "70", "0", "70", "FEBBRAIO"),
    (1, 2, "E5", "Epsilon", " ", "15", "5", "10", "FEBBRAIO"),
    (2, 0, "F6", "Zeta", "KG", "30", "30", "-2", "APRILE"),
    (2, 1, "G7", "Eta", "KG", None, "0", "1,5", "APRILE"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        STOCK_LINES,
        "src_idx row_idx code description uom stock real outgoing mese_rif".split(),
    )


@pytest.fixture(scope="module")
def inventory(spark, lines):
    return spark.createDataFrame(clean_inventory(lines).toArrow())


def test_cleaning_keeps_first_row_per_normalized_key(inventory):
    assert collect_sorted_rows(inventory.drop("description", "mese_rif")) == [
        (0, 0, "AB1", "KG", 100, 0, 100),
        (0, 2, "B2", "KG", 20, 10, 10),
        (0, 3, "C3", "KG", 55, 45, 10),
        (0, 4, "D4", "PZ", 0, 0, 8),
        (1, 0, None, "KG", 10, 0, 10),
        (1, 2, "E5", "KG", 15, 5, 10),
        (2, 0, "F6", "KG", 30, 30, 0),
        (2, 1, "G7", "KG", 0, 0, 0),
    ]


def test_cleaning_is_idempotent_and_order_independent(lines, inventory):
    assert collect_sorted_rows(clean_inventory(inventory)) == collect_sorted_rows(
        inventory
    )
    assert collect_sorted_rows(
        clean_inventory(lines.union(lines).orderBy(rand(1)).repartition(7))
    ) == collect_sorted_rows(inventory)


def test_metrics_count_duplicates_on_raw_codes(lines, inventory):
    assert collect_sorted_rows(quality.compare_table_quality(lines, inventory)) == [
        ("dups", 1, 0, -1),
        ("neg_outgoing", 1, 0, -1),
        ("neg_real", 0, 0, 0),
        ("neg_stock", 1, 0, -1),
        ("null_outgoing", 1, 0, -1),
        ("null_real", 2, 0, -2),
        ("null_stock", 1, 0, -1),
        ("rows", 10, 8, -2),
    ]


def test_metrics_skip_missing_columns(lines):
    metrics_df = quality.compute_quality_metrics(
        lines.select("code", "stock"), "before"
    )
    assert collect_sorted_rows(metrics_df, "metric", "value") == [
        ("neg_stock", 1),
        ("null_stock", 1),
        ("rows", 10),
    ]


def test_decimal_comma_is_recoverable_but_non_numeric_text_is_not(lines):
    zeroed_df = recoverable_quantities(lines.union(lines)).filter("n_zeroed > 0")
    assert collect_sorted_rows(zeroed_df) == [
        ("APRILE", "outgoing", 1, 1, 0, 1.5),
        ("GENNAIO", "real", 1, 0, 55, 0),
    ]


def test_coverage_shows_missing_months_as_null(inventory):
    coverage_df = quality.month_coverage(inventory)
    assert collect_sorted_rows(coverage_df.dropna()) == [
        ("APRILE", 3, 2, 2),
        ("FEBBRAIO", 2, 2, 1),
        ("GENNAIO", 1, 4, 4),
    ]
    assert coverage_df.count() == 7


def test_months_sort_in_calendar_order(spark):
    months_df = spark.createDataFrame(
        zip(["AGOSTO", "MARZO", "GENNAIO", "APRILE"]), "mese_rif string"
    )
    assert [row.mese_rif for row in sort_by_month(months_df).collect()] == [
        "GENNAIO",
        "APRILE",
        "AGOSTO",
        "MARZO",
    ]


def test_coerces_string_and_missing_measures_without_clamping(lines):
    coerced_df = coerce_measures(lines.filter("code = 'D4'").drop("outgoing"))
    assert collect_sorted_rows(coerced_df, "stock", "real", "outgoing") == [(-5, 0, 0)]


def test_turnover_and_dio(inventory):
    totals_df = turnover.monthly_totals(turnover.prepare_kpi_rows(inventory))
    january_turnover = 12 * 128 / 28.75
    assert_rows_equal(
        turnover.compute_turnover_by_month(totals_df).select(
            "mese_n", "consumo_tot", "stock_med", "turnover_annuo", "dio"
        ),
        [
            (1, 128, 28.75, january_turnover, 365 / january_turnover),
            (2, 20, 7.5, 32, 11.40625),
            (3, 0, 15, 0, None),
        ],
    )
    assert_rows_equal(
        turnover.compute_headline_kpis(totals_df),
        [(3, 29.6, (365 / january_turnover + 11.40625) / 2, 29.6, 9)],
    )


def test_classification_at_threshold_boundaries(inventory):
    assert collect_sorted_rows(
        items.classify_items(turnover.prepare_kpi_rows(inventory)),
        "code",
        "classe",
        "classe_rot",
    ) == [
        ("AB1", "SCORTA OTTIMALE", "ALTA"),
        ("B2", "SCORTA OTTIMALE", "MEDIA"),
        ("C3", "OVERSTOCK", "BASSA"),
        ("D4", "SOTTO-SCORTA", "NULLA"),
        ("E5", "SCORTA OTTIMALE", "MEDIA"),
        ("F6", "OVERSTOCK", "NULLA"),
        ("G7", "SCORTA OTTIMALE", "NULLA"),
    ]


def test_custom_thresholds_change_classification(inventory):
    classified_df = items.classify_items(
        turnover.prepare_kpi_rows(inventory), Thresholds(safety=0.6, high_rotation=2)
    )
    assert collect_sorted_rows(
        classified_df.filter("code = 'AB1'"), "safety", "classe", "classe_rot"
    ) == [(60, "SOTTO-SCORTA", "MEDIA")]


def test_empty_classes_are_omitted_from_stock_levels_but_included_in_rotation(spark):
    counts_df = spark.createDataFrame(
        [
            ("SCORTA OTTIMALE", "ALTA", 52),
            ("SCORTA OTTIMALE", "MEDIA", 16),
            ("OVERSTOCK", "NULLA", 9),
        ],
        "classe string, classe_rot string, conteggio bigint",
    )
    assert collect_sorted_rows(items.stock_level_distribution(counts_df)) == [
        (1, "SCORTA OTTIMALE", 68, 88.31),
        (2, "OVERSTOCK", 9, 11.69),
    ]
    assert collect_sorted_rows(items.rotation_distribution(counts_df)) == [
        (1, "ALTA", 52, 67.53),
        (2, "MEDIA", 16, 20.78),
        (3, "BASSA", 0, 0),
        (4, "NULLA", 9, 11.69),
    ]


def test_sold_out_item_stays_at_safety_stock_threshold_across_partitions(spark):
    quantity = sqrt("id") * 0.1
    df = spark.range(1, 20_000, numPartitions=9).select(
        (col("id") % 50).cast("string").alias("code"),
        lit("GENNAIO").alias("mese_rif"),
        quantity.alias("stock"),
        quantity.alias("outgoing"),
    )
    assert collect_sorted_rows(
        items.classify_items(turnover.prepare_kpi_rows(df)).select("classe").distinct()
    ) == [("SCORTA OTTIMALE",)]
