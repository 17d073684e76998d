"""KPI job: compute turnover, days inventory outstanding and item classifications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stocktake.concurrency import run_concurrently
from stocktake.operators.charts import build_kpi_series
from stocktake.operators.items import (
    class_counts,
    classify_items,
    rotation_distribution,
    stock_level_distribution,
)
from stocktake.operators.turnover import (
    compute_headline_kpis,
    prepare_kpi_rows,
    monthly_totals,
    compute_turnover_by_month,
)
from stocktake.settings import Settings
from stocktake.sources.dataset import scan_dataset
from stocktake.sources.published import sink_result_tables
from stocktake.sources.scratch import materialize

TABLES = (
    "turnover",
    "DIO",
    "over_understock",
    "rotazione_classi",
    "headline",
    "charts",
)


def run_kpis(
    spark: SparkSession,
    dataset_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Publish ``TABLES`` in ``output_dir``.

    The dataset is aggregated twice: by month and by pair of classes. All tables derive from these two
    small aggregates, so they are consistent with each other.
    """
    kpi_rows = prepare_kpi_rows(
        scan_dataset(spark, dataset_path, settings.months), settings.months
    )
    items = classify_items(kpi_rows, settings.thresholds)
    aggregations = {
        "totals": partial(materialize, monthly_totals(kpi_rows), "monthly-totals"),
        "counts": partial(materialize, class_counts(items), "class-counts"),
    }
    totals, counts = run_concurrently(spark, aggregations).values()

    monthly = compute_turnover_by_month(totals)
    sorted_monthly = monthly.orderBy("mese_n")
    results = {
        "turnover": sorted_monthly.select("mese_rif", "turnover_m", "turnover_annuo"),
        "DIO": sorted_monthly.select("mese_rif", "dio"),
        "over_understock": stock_level_distribution(counts).orderBy("position"),
        "rotazione_classi": rotation_distribution(counts).orderBy("position"),
        "headline": compute_headline_kpis(totals),
        "charts": build_kpi_series(monthly, counts).orderBy("chart", "position"),
    }
    return sink_result_tables(results, output_dir, run_id)
