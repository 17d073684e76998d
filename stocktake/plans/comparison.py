"""Comparison job: compare each workbook before and after pre-cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from stocktake.operators.charts import build_comparison_series
from stocktake.operators.compare import (
    CLEAN,
    RAW,
    compare_file_stats,
    compute_file_stats,
)
from stocktake.sources.published import sink_result_tables
from stocktake.sources.sheet import explode_block_rows, summarize_files
from stocktake.sources.workbooks import require_readable_files, scan_folders

COMPARISON, CHARTS = TABLES = ("comparison", "charts")


def run_comparison(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    output_dir: str,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Publish side-by-side file statistics for both folders, and the data series for the before/after charts.

    The raw folder may be missing or empty. An unreadable workbook fails the job before anything is published.
    """
    decoded = scan_folders(spark, {RAW: raw_dir, CLEAN: clean_dir}, optional=[RAW])
    blocks = require_readable_files(decoded, concat_ws("/", "folder", "name"))
    keys = ["folder", "file"]
    stats = compute_file_stats(
        summarize_files(blocks).select(*keys, "colonne"),
        explode_block_rows(blocks, *keys),
        keys,
    )
    published = sink_result_tables(
        {COMPARISON: compare_file_stats(stats)}, output_dir, run_id
    )
    return published | sink_result_tables(
        {CHARTS: build_comparison_series(published[COMPARISON])}, output_dir, run_id
    )
