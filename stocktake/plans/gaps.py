"""Gap-filling job: impute missing values and log every value that was missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktake.operators.gaps import (
    HAS_GAP,
    apply_imputations,
    build_imputation_log,
    infer_missing_values,
    flag_missing_values,
)
from stocktake.sources.dataset import write_dataset
from stocktake.sources.published import sink_result_tables
from stocktake.sources.scratch import materialize, materialize_partitioned

DATASET, GAPS = "dataset", "gaps"


def run_gap_filling(df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Publish the imputed ``dataset``, which the KPI and dictionary jobs can read, and the ``gaps`` log.

    Imputations are computed once for both. Rows are partitioned by ``HAS_GAP``, so most steps skip complete rows.
    """
    flagged = materialize_partitioned(flag_missing_values(df), "kept-rows", HAS_GAP)
    imputations = materialize(infer_missing_values(flagged).filter(HAS_GAP), "fills")
    imputed = apply_imputations(
        flagged.filter(~col(HAS_GAP)).unionByName(imputations, allowMissingColumns=True)
    )
    dataset = write_dataset(imputed, f"{output_dir}/{DATASET}")
    return {
        DATASET: dataset,
        **sink_result_tables(
            {GAPS: build_imputation_log(imputations, dataset)}, output_dir
        ),
    }
