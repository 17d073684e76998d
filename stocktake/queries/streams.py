"""Streaming queries. Each replays a full table in several batches, restarting the stream for each batch."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.queries import inputs
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.tables import read_months, read_synonyms
from stocktake.streaming.alerts import read_stock_alerts, start_stock_alerts
from stocktake.streaming.daily_quality import read_daily_quality, start_daily_quality
from stocktake.streaming.ingest import read_ingested_lines, start_workbook_ingest
from stocktake.streaming.inventory import read_clean_inventory, start_clean_inventory
from stocktake.streaming.monthly_kpis import read_monthly_kpis, start_monthly_kpis
from stocktake.streaming.replay import replay_files, replay_rows


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks in the manifest in arrival order and return their uncleaned rows."""
    input_dir = inputs.create_empty_input_dir(spark)
    output_dir = new_scratch_path(spark, "ingest")
    manifest = inputs.load_manifest(spark, data_dir)
    synonyms = read_synonyms(spark, data_dir)
    archive = inputs.read_workbook_archive(spark, data_dir, "clean")
    replay_files(
        archive,
        input_dir,
        lambda: start_workbook_ingest(
            f"{input_dir}/clean", manifest, output_dir, synonyms
        ),
    )
    return read_ingested_lines(spark, output_dir)


def stream_clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of out-of-order rows and return the final dataset."""
    output_dir = new_scratch_path(spark, "inventory")
    replay_rows(
        inputs.stock_lines(spark, data_dir),
        lambda df: start_clean_inventory(df, output_dir),
    )
    return read_clean_inventory(spark, output_dir)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and negative quantities by entry date, updating the counts as late data arrives."""
    output_dir = new_scratch_path(spark, "daily-quality")
    replay_rows(
        inputs.stock_lines(spark, data_dir),
        lambda df: start_daily_quality(df, output_dir),
    )
    return read_daily_quality(spark, output_dir)


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly turnover and DIO from a stream of raw rows."""
    output_dir = new_scratch_path(spark, "monthly-kpis")
    months = read_months(spark, data_dir)
    replay_rows(
        inputs.stock_lines(spark, data_dir),
        lambda df: start_monthly_kpis(df, output_dir, months),
    )
    return read_monthly_kpis(spark, output_dir)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the understock and overstock alerts that remain valid after all rows are processed."""
    output_dir = new_scratch_path(spark, "alerts")
    months = read_months(spark, data_dir)
    replay_rows(
        inputs.stored_inventory(spark, data_dir),
        lambda df: start_stock_alerts(df, output_dir, months),
    )
    return read_stock_alerts(spark, output_dir)
