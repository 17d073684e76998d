"""Queries for turnover, days inventory outstanding (DIO) and material classification."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.functions.text import null_if_placeholder
from stocktake.operators import charts, items, turnover
from stocktake.operators.cleaning import clean_inventory
from stocktake.queries import ingest, inputs
from stocktake.schema import MEASURES
from stocktake.sources.tables import read_months

_MEANS = ("domanda_media", "giacenza_media")


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level KPI inputs, for tracing a metric back to its source rows."""
    kpi_df = inputs.read_stored_kpi_rows(spark, data_dir)
    return kpi_df.select(
        "row_id", "code", "mese_rif", "mese_n", *MEASURES, "stock_avg", "consumo"
    )


def turnover_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and annualised turnover and DIO for the stored dataset."""
    totals_df = turnover.monthly_totals(inputs.read_stored_kpi_rows(spark, data_dir))
    return turnover.compute_turnover_by_month(totals_df).drop("righe")


def raw_to_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows and compute monthly turnover and DIO."""
    kpi_df = turnover.prepare_kpi_rows(
        clean_inventory(inputs.read_lines_for_cleaning(spark, data_dir)),
        read_months(spark, data_dir),
    )
    return turnover.compute_turnover_by_month(turnover.monthly_totals(kpi_df))


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised turnover and mean DIO for the whole period."""
    return turnover.compute_headline_kpis(
        turnover.monthly_totals(inputs.read_stored_kpi_rows(spark, data_dir))
    )


def turnover_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover and DIO from total stock per unit of measure, to avoid summing incompatible units."""
    return turnover.compute_turnover_by_unit(
        inputs.read_stored_kpi_rows(spark, data_dir)
    )


def kpi_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows and consumption excluded from the KPIs because of a non-reporting month or a null code."""
    return turnover.summarize_kpi_exclusions(
        inputs.stored_inventory(spark, data_dir), read_months(spark, data_dir)
    )


def item_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's mean demand, mean stock, safety stock, target stock and stock-level class."""
    return inputs.read_stored_items(spark, data_dir).select(
        "code", *_MEANS, "safety", "target", "classe"
    )


def item_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's monthly rotation rate and rotation class."""
    return inputs.read_stored_items(spark, data_dir).select(
        "code", *_MEANS, "tasso_mensile", "classe_rot"
    )


def sheets_to_item_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate and clean the sheets, then classify each material by stock level and rotation."""
    lines_df = ingest.integrate_sheets(spark, data_dir).withColumnRenamed(
        "sheet_id", "src_idx"
    )
    inventory_df = clean_inventory(lines_df).withColumn(
        "code", null_if_placeholder("code")
    )
    classified_df = items.classify_items(
        turnover.prepare_kpi_rows(inventory_df, read_months(spark, data_dir))
    )
    return classified_df.select("code", "righe", *_MEANS, "classe", "classe_rot")


def stock_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count materials by stock-level class: understock, optimal and overstock."""
    return items.stock_level_distribution(
        items.class_counts(inputs.read_stored_items(spark, data_dir))
    )


def rotation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count materials by rotation class: high, medium, low and none."""
    return items.rotation_distribution(
        items.class_counts(inputs.read_stored_items(spark, data_dir))
    )


def class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stock-level and rotation classes, with subtotals, to quantify slow-moving overstock."""
    return items.class_matrix(
        items.class_counts(inputs.read_stored_items(spark, data_dir))
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count materials by stock-level class for 16 combinations of safety and target factors."""
    return items.threshold_sensitivity(inputs.read_stored_items(spark, data_dir))


def kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data series for the four KPI charts."""
    kpi_df = inputs.read_stored_kpi_rows(spark, data_dir)
    monthly_df = turnover.compute_turnover_by_month(turnover.monthly_totals(kpi_df))
    return charts.build_kpi_series(
        monthly_df, items.class_counts(items.classify_items(kpi_df))
    )
