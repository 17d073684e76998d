"""Queries that clean the source rows and audit the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.functions.numbers import clamp_non_negative
from stocktake.functions.text import (
    month_ordinal,
    normalize_code,
    normalize_month,
    normalize_uom,
)
from stocktake.operators import audit, cleaning, quality, rules
from stocktake.operators.months import sort_by_month
from stocktake.plans import gaps, quarantine
from stocktake.queries import inputs
from stocktake.schema import LOAD_ORDER, MEASURES
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.tables import read_months


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize values and deduplicate, keeping the first row per material, description and month."""
    return cleaning.clean_inventory(inputs.read_lines_for_cleaning(spark, data_dir))


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every source row, keeping duplicates and leaving unknown quantities null instead of 0."""
    return inputs.read_lines_for_cleaning(spark, data_dir).select(
        *LOAD_ORDER,
        normalize_code("code").alias("code"),
        "description",
        normalize_uom("uom").alias("uom"),
        *(clamp_non_negative(name).alias(name) for name in MEASURES),
        normalize_month("mese_rif").alias("mese_rif"),
        month_ordinal("mese_rif", read_months(spark, data_dir)).alias("mese_n"),
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dataset without the duplicate keys reintroduced by manual edits."""
    return cleaning.dedup_keep_first(
        inputs.stored_inventory(spark, data_dir), order=["row_id"]
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows per month, in calendar order."""
    counts_df = quality.count_rows(inputs.stock_lines(spark, data_dir), ["mese_rif"])
    return sort_by_month(counts_df, read_months(spark, data_dir))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality metrics for the stored dataset to measure issues introduced by manual edits."""
    return quality.compute_quality_metrics(
        inputs.stored_inventory(spark, data_dir), "stored"
    )


def qa_summary_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quality metric before and after cleaning, with its delta."""
    return quality.build_paired_summary(
        quality.compute_cleaning_metrics(
            inputs.read_lines_for_cleaning(spark, data_dir)
        )
    )


def fill_inventory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset with missing codes and quantities imputed, and return a log of all missing values."""
    return gaps.run_gap_filling(
        inputs.read_lines_for_cleaning(spark, data_dir), new_scratch_path(spark, "gaps")
    )[gaps.GAPS]


def quality_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per sheet to trace data quality issues to their source."""
    return quality.compute_quality_by_sheet(
        inputs.read_lines_for_cleaning(spark, data_dir)
    )


def nulls_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning."""
    lines_df = inputs.read_lines_for_cleaning(spark, data_dir)
    return quality.nulls_per_column(lines_df, cleaning.clean_inventory(lines_df))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 rows of the cleaned dataset."""
    return quality.preview_rows(clean_inventory(spark, data_dir))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, flagging those that conflict with the retained row."""
    return audit.find_dropped_duplicates(
        inputs.read_lines_for_cleaning(spark, data_dir)
    )


def cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values changed by cleaning, grouped by month, column and reason."""
    return audit.count_cleaning_changes(inputs.read_lines_for_cleaning(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patterns of unparseable quantity strings, which cleaning replaces with 0."""
    return audit.find_unparseable_values(inputs.stock_lines(spark, data_dir))


def recoverable_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock and consumption lost in cleaning due to formatting such as decimal commas and unit suffixes."""
    return audit.recoverable_quantities(inputs.read_lines_for_cleaning(spark, data_dir))


def code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized codes that multiple raw spellings map to."""
    return audit.find_code_collisions(inputs.stock_lines(spark, data_dir))


def duplicate_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly consumption and turnover under the keep-first, keep-last and keep-all dedup policies."""
    return audit.compare_dedup_policies(
        inputs.read_lines_for_cleaning(spark, data_dir), read_months(spark, data_dir)
    )


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where book stock minus counted stock differs from the quantity issued."""
    return audit.find_balance_mismatches(inputs.stock_lines(spark, data_dir))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source rows against the column rules, and return the quarantined rows with their failure reasons."""
    lines_df = inputs.stock_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "quarantine")
    return quarantine.quarantine_lines(
        lines_df, output_dir, read_months(spark, data_dir)
    )["quarantined_lines"]


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and distinct codes for every calendar month."""
    return quality.month_coverage(
        inputs.stored_inventory(spark, data_dir), read_months(spark, data_dir)
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each column rule in the stored dataset."""
    stored_df = inputs.stored_inventory(spark, data_dir)
    return rules.count_rule_violations(
        stored_df, rules.build_column_rules(stored_df, read_months(spark, data_dir))
    )
