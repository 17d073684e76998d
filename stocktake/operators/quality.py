"""Quality metrics of a load, before and after cleaning. All counts are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from stocktake.operators.cleaning import (
    clean_values,
    dedup_keep_first,
    first_row,
    parse_measures,
)
from stocktake.operators.months import align_to_months
from stocktake.operators.profile import summarize_columns
from stocktake.operators.ranking import get_top_k_rows
from stocktake.schema import INVENTORY_COLUMNS, KEY_COLUMNS, LOAD_ORDER, MEASURES
from stocktake.settings import REPORT_MONTHS, Months

PREVIEW_ROWS = 15


def count_rows(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count as ``righe``, overall or per group."""
    return df.groupBy(*group_by).agg(count("*").alias("righe"))


def measure_null_counts(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return ``null_<measure>`` aggregates that count missing or unparseable values in parsed measures."""
    return [count_if(isnull(name)).alias(f"null_{name}") for name in measures]


def measure_negative_counts(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return ``neg_<measure>`` aggregates that count negative values in parsed measures."""
    return [count_if(col(name) < 0).alias(f"neg_{name}") for name in measures]


def compute_quality_counts(
    df: DataFrame, group_by: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows``, ``dups`` and each measure's null and negative counts, overall or per group, in one scan.

    ``dups`` counts the rows beyond the first for each key, without normalizing keys. Metrics whose columns
    are missing from ``df`` are omitted. The ``summed`` columns are totaled in the same pass.
    """
    group_columns = list(
        dict.fromkeys([*group_by, *(KEY_COLUMNS if _has_key_columns(df) else ())])
    )
    counts_by_key = (
        parse_measures(df)
        .groupBy(*group_columns)
        .agg(*_key_metrics(df), *(F.sum(name).alias(name) for name in summed))
    )
    metrics = counts_by_key.columns[len(group_columns) :]
    return counts_by_key.groupBy(*group_by).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )


def compute_quality_metrics(df: DataFrame, stage: str) -> DataFrame:
    """Unpivot the table-level ``compute_quality_counts`` into rows of ``stage, metric, value``."""
    return (
        compute_quality_counts(df)
        .withColumn("stage", lit(stage))
        .unpivot("stage", None, "metric", "value")
    )


def compute_cleaning_metrics(lines: DataFrame) -> DataFrame:
    """Return ``compute_quality_metrics`` output for raw rows ``before`` and ``after`` cleaning.

    The counts for each raw key are attached to its first row and carried through cleaning, so the input is
    scanned and parsed only once.
    """
    by_raw_key = (
        parse_measures(lines)
        .groupBy(*KEY_COLUMNS)
        .agg(first_row(["uom", *MEASURES]).alias("first"), *_key_metrics(lines))
    )
    metrics = by_raw_key.columns[len(KEY_COLUMNS) + 1 :]
    before_metrics = [f"before_{name}" for name in metrics]
    deduplicated = (
        clean_values(by_raw_key.select(*KEY_COLUMNS, "first.*", *metrics))
        .groupBy(*KEY_COLUMNS)
        .agg(
            first_row(MEASURES).alias("first"),
            *(F.sum(name).alias(alias) for name, alias in zip(metrics, before_metrics)),
        )
    )
    metric_structs = (
        struct(
            lit(stage).alias("stage"),
            lit(metric).alias("metric"),
            col(name).alias("value"),
        )
        for stage, names in (("before", before_metrics), ("after", metrics))
        for metric, name in zip(metrics, names)
    )
    return compute_quality_counts(
        deduplicated.select(*KEY_COLUMNS, "first.*", *before_metrics),
        summed=before_metrics,
    ).select(inline(array(*metric_structs)))


def build_stacked_summary(metrics: DataFrame) -> DataFrame:
    """Stack the metrics of both stages in the established QA summary layout.

    This layout does not pair the stages: the ``after`` metrics come first, then the ``before`` ones,
    and ``delta`` treats the missing stage as 0. See ``build_paired_summary`` for the actual change.
    """
    # The unpartitioned window holds only two rows per metric.
    position = row_number().over(Window.orderBy("stage", "metric"))
    return _add_stage_columns(metrics).select(
        position.alias("position"), "metric", "before", "after", "delta"
    )


def build_paired_summary(metrics: DataFrame) -> DataFrame:
    """Return one row per metric with its ``before``, ``after`` and ``delta`` values."""
    return (
        _add_stage_columns(metrics)
        .groupBy("metric")
        .agg(*(F.sum(c).alias(c) for c in ("before", "after", "delta")))
    )


def qa_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the quality metrics of any two tables using ``build_stacked_summary``."""
    return build_stacked_summary(
        compute_quality_metrics(before, "before").union(
            compute_quality_metrics(after, "after")
        )
    )


def compare_table_quality(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the quality metrics of any two tables using ``build_paired_summary``."""
    return build_paired_summary(
        compute_quality_metrics(before, "before").union(
            compute_quality_metrics(after, "after")
        )
    )


def compute_quality_by_sheet(lines: DataFrame) -> DataFrame:
    """Compute each source sheet's quality metrics and its row count after cleaning and deduplicating the full load."""
    deduplicated = dedup_keep_first(
        clean_values(lines).select(*KEY_COLUMNS, *LOAD_ORDER)
    )
    retained_counts = count_rows(deduplicated, ["src_idx"]).withColumnRenamed(
        "righe", "rows_kept"
    )
    metrics = compute_quality_counts(lines, ["src_idx"]).withColumnRenamed(
        "rows", "righe"
    )
    return metrics.join(retained_counts, "src_idx", "left").fillna(0, ["rows_kept"])


def month_coverage(inventory: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Count rows and distinct codes per calendar month. Months without rows show nulls to highlight the gap."""
    counts = inventory.groupBy("mese_rif").agg(
        count("*").alias("righe"), count_distinct("code").alias("codici_unici")
    )
    return align_to_months(counts, months)


def nulls_per_column(
    before: DataFrame, after: DataFrame, columns: Sequence[str] = INVENTORY_COLUMNS
) -> DataFrame:
    """Count actual nulls per column before cleaning (``null_before``) and after it (``null_count``)."""

    def count_nulls(df: DataFrame, alias: str) -> DataFrame:
        return summarize_columns(df, columns).select(
            "position", "colonna", col("null_n").alias(alias)
        )

    return count_nulls(before, "null_before").join(
        count_nulls(after, "null_count"), ["position", "colonna"]
    )


def preview_rows(inventory: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows in load order, numbered from 1."""
    return get_top_k_rows(inventory, LOAD_ORDER, n).select(
        "position", *inventory.columns
    )


def _has_key_columns(df: DataFrame) -> bool:
    return set(KEY_COLUMNS) <= set(df.columns)


def _key_metrics(df: DataFrame) -> list[Column]:
    measures = [name for name in MEASURES if name in df.columns]
    duplicate_aggs = [(count("*") - 1).alias("dups")] if _has_key_columns(df) else []
    return [
        count("*").alias("rows"),
        *duplicate_aggs,
        *measure_null_counts(measures),
        *measure_negative_counts(measures),
    ]


def _add_stage_columns(metrics: DataFrame) -> DataFrame:
    is_after = col("stage") == "after"
    value = col("value")
    return metrics.withColumns(
        {
            "before": when(~is_after, value),
            "after": when(is_after, value),
            "delta": when(is_after, value).otherwise(-value),
        }
    )
