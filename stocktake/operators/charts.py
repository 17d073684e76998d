"""Build report chart data as long-format tables for use with any plotting tool."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lit, row_number, struct

from stocktake.operators.compare import SIDES
from stocktake.operators.items import rotation_distribution, stock_level_distribution
from stocktake.operators.ranking import with_position

# The metrics shown in each before/after chart.
COMPARISON_CHARTS = {
    "righe": ("righe",),
    "nulli": ("valori_nulli",),
    "duplicati_negativi": ("duplicati", "negativi"),
}


def build_kpi_series(monthly: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the four KPI series (``chart, position, label, value``) from ``compute_turnover_by_month`` and ``class_counts``."""
    # The unpartitioned window is safe because there is only one row per calendar month.
    trends = monthly.select(
        row_number().over(Window.orderBy("mese_n")).alias("position"),
        col("mese_rif").alias("label"),
        col("turnover_annuo").alias("turnover"),
        "dio",
    ).unpivot(["position", "label"], None, "chart", "value")

    def build_bar_series(
        chart: str, distribution: DataFrame, label_col: str
    ) -> DataFrame:
        height = col("conteggio").cast("double")
        return distribution.select(
            lit(chart).alias("chart"),
            "position",
            col(label_col).alias("label"),
            height.alias("value"),
        )

    stock_levels = build_bar_series(
        "stock_levels", stock_level_distribution(counts), "classe"
    )
    rotation = build_bar_series("rotation", rotation_distribution(counts), "classe_rot")
    return stock_levels.unionByName(rotation).unionByName(trends)


def build_comparison_series(comparison: DataFrame) -> DataFrame:
    """Return ``chart, position, file, series, value`` for the three before/after charts, positioned by file name."""

    def build_point(chart: str, series: str) -> Column:
        return struct(
            lit(chart).alias("chart"),
            lit(series).alias("series"),
            col(series).alias("value"),
        )

    points = [
        build_point(chart, f"{metric}_{side}")
        for chart, metrics in COMPARISON_CHARTS.items()
        for metric in metrics
        for side in SIDES
    ]
    series = with_position(comparison, ["file"]).select(
        "position", "file", inline(array(*points))
    )
    return series.select("chart", "position", "file", "series", "value")
