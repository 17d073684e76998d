"""Machine learning queries. Each model publishes and logs its holdout metrics alongside the returned predictions."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.models import forecast, risk, segments, synonyms, units
from stocktake.queries import inputs
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.tables import read_synonyms


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each material's latest-month demand from earlier months, alongside actuals and a naive baseline."""
    evaluation = forecast.forecast_demand(inputs.read_stored_kpi_rows(spark, data_dir))
    return evaluation.publish(new_scratch_path(spark, "forecast")).predictions


def understock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's predicted understock risk and actual outcome for the latest month."""
    evaluation = risk.predict_understock_risk(
        inputs.read_stored_kpi_rows(spark, data_dir)
    )
    return evaluation.publish(new_scratch_path(spark, "risk")).predictions


def item_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster materials into six segments by demand and stock."""
    return segments.segment_items(inputs.read_stored_items(spark, data_dir))


def unit_prediction(
    spark: SparkSession, data_dir: str, held_out_month: str = "AGOSTO"
) -> DataFrame:
    """Return the actual and predicted unit for each description in the held-out month, training on the other months."""
    evaluation = units.predict_units(
        inputs.stock_lines(spark, data_dir), held_out_month
    )
    return evaluation.publish(new_scratch_path(spark, "units")).predictions


def header_target_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new header synonyms, each with its target column and supporting evidence."""
    evaluation = synonyms.suggest_synonyms(
        *inputs.read_sheets_and_cells(spark, data_dir), read_synonyms(spark, data_dir)
    )
    return evaluation.publish(new_scratch_path(spark, "synonyms")).predictions
