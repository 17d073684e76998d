"""Classify materials by stock level and rotation, and compute the class distributions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    row_number,
    zeroifnull,
)

from stocktake import schema
from stocktake.functions.columns import typed_literal, create_literal_df
from stocktake.functions.kpi import rotation_class, stock_level
from stocktake.functions.numbers import percentage, ratio_or_zero
from stocktake.settings import Thresholds


def demand_and_stock_aggs() -> list[Column]:
    """Return the ``domanda_media`` and ``giacenza_media`` aggregates for the output of ``prepare_kpi_rows``.

    Use both in the same aggregation. Many materials are exactly at the safety threshold, and stay there only if
    both means sum their rows in the same order.
    """
    return [
        avg("consumo").alias("domanda_media"),
        avg("stock_avg").alias("giacenza_media"),
    ]


def aggregate_item_demand(kpi_rows: DataFrame) -> DataFrame:
    """Compute the row count, mean demand and mean stock per code. Missing months are not treated as zeros."""
    return (
        kpi_rows.filter(col("code").isNotNull())
        .groupBy("code")
        .agg(count("*").alias("righe"), *demand_and_stock_aggs())
    )


def with_stock_thresholds(
    items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the ``safety`` and ``target`` stock levels, derived from mean demand."""
    demand = col("domanda_media")
    return items.withColumns(
        {"safety": demand * thresholds.safety, "target": demand * thresholds.target}
    )


def classify_stock_level(
    items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``classe``: understocked, optimal or overstocked."""
    level = stock_level(
        "giacenza_media", "domanda_media", thresholds.safety, thresholds.target
    )
    return items.withColumn("classe", level)


def with_rotation_rate(items: DataFrame) -> DataFrame:
    """Add ``tasso_mensile``, the monthly inventory turnover. It is 0 when there is no stock, regardless of demand."""
    return items.withColumn(
        "tasso_mensile", ratio_or_zero("domanda_media", "giacenza_media")
    )


def classify_rotation(
    items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the rotation rate and its class, ``classe_rot``."""
    return with_rotation_rate(items).withColumn(
        "classe_rot", rotation_class("tasso_mensile", thresholds)
    )


def classify_items(
    kpi_rows: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per code from ``prepare_kpi_rows``, with its means, stock thresholds and both classes."""
    items = with_stock_thresholds(aggregate_item_demand(kpi_rows), thresholds)
    return classify_rotation(classify_stock_level(items, thresholds), thresholds)


def class_counts(items: DataFrame) -> DataFrame:
    """Aggregate material count, stock and demand per class pair (at most 12 rows), the input to all distributions."""
    return items.groupBy("classe", "classe_rot").agg(
        count("*").alias("conteggio"),
        F.sum("giacenza_media").alias("giacenza_tot"),
        F.sum("domanda_media").alias("domanda_tot"),
    )


def with_share_of_total(
    per_class: DataFrame, count_column: str = "conteggio"
) -> DataFrame:
    """Add ``percentuale`` to a table with one row per class; null if all counts are 0."""
    return per_class.withColumn(
        "percentuale",
        percentage(count_column, F.sum(count_column).over(Window.partitionBy())),
    )


def align_to_classes(
    counts: DataFrame, classes: Sequence[str] = schema.ROTATION_CLASSES
) -> DataFrame:
    """Return one row per rotation class with its ``position``, filling missing counts with 0."""
    spine = create_literal_df(
        counts.sparkSession, enumerate(classes, 1), "position int, classe_rot string"
    )
    aligned = spine.join(counts, "classe_rot", "left")
    return aligned.select(
        "position", "classe_rot", zeroifnull("conteggio").alias("conteggio")
    )


def stock_level_distribution(counts: DataFrame) -> DataFrame:
    """Return the count and share of materials per stock-level class present in ``class_counts``, largest first."""
    position = row_number().over(Window.orderBy(desc("conteggio"), "classe"))
    return with_share_of_total(
        _sum_counts_by_class(counts, "classe").select(
            position.alias("position"), "classe", "conteggio"
        )
    )


def rotation_distribution(counts: DataFrame) -> DataFrame:
    """Return the count and share of materials in each of the four rotation classes, from ``class_counts``."""
    return with_share_of_total(
        align_to_classes(_sum_counts_by_class(counts, "classe_rot"))
    )


def class_matrix(counts: DataFrame) -> DataFrame:
    """Extend ``class_counts`` with per-class subtotals and a grand total, labelled ``ALL``."""
    sums = (
        F.sum(name).alias(name) for name in ("conteggio", "giacenza_tot", "domanda_tot")
    )
    return counts.cube("classe", "classe_rot").agg(*sums).fillna(schema.ALL)


def threshold_sensitivity(
    items: DataFrame,
    safety_pcts: Sequence[int] = (25, 50, 75, 100),
    target_pcts: Sequence[int] = (100, 150, 200, 300),
) -> DataFrame:
    """Compute class sizes and reclassified counts for each threshold pair, given as percentages of mean demand."""
    threshold_pairs = list(product(safety_pcts, target_pcts))
    scenarios = items.withColumn(
        "pair", explode(typed_literal(threshold_pairs, "array<array<int>>"))
    ).select(
        "classe",
        col("pair")[0].alias("safety_pct"),
        col("pair")[1].alias("target_pct"),
        stock_level(
            "giacenza_media",
            "domanda_media",
            col("pair")[0] / 100,
            col("pair")[1] / 100,
        ).alias("trial"),
    )
    scenario_class = col("trial")
    counts = scenarios.groupBy("safety_pct", "target_pct").agg(
        count_if(scenario_class == schema.UNDERSTOCK).alias("understock"),
        count_if(scenario_class == schema.OPTIMAL_STOCK).alias("optimal"),
        count_if(scenario_class == schema.OVERSTOCK).alias("overstock"),
        count_if(scenario_class != col("classe")).alias("reclassified"),
    )
    spine = create_literal_df(
        items.sparkSession, threshold_pairs, "safety_pct int, target_pct int"
    )
    return spine.join(counts, spine.columns, "left").fillna(0)


def _sum_counts_by_class(counts: DataFrame, class_column: str) -> DataFrame:
    return counts.groupBy(class_column).agg(F.sum("conteggio").alias("conteggio"))
