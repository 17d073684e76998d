"""Data dictionary job: profile every column of the dataset and attach its catalogue notes."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.profile import data_dictionary
from stocktake.settings import Settings
from stocktake.sources.dataset import scan_dataset
from stocktake.sources.published import sink_result_tables

DICTIONARY = "data_dictionary"
TABLES = (DICTIONARY,)


def run_dictionary(
    spark: SparkSession,
    dataset_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Publish a data dictionary covering all columns present in the dataset."""
    dictionary = data_dictionary(
        scan_dataset(spark, dataset_path), settings.catalogue, settings.months
    )
    return sink_result_tables(
        {DICTIONARY: dictionary.orderBy("position")}, output_dir, run_id
    )
