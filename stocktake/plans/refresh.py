"""Full refresh: run all four jobs, with support for resuming an interrupted run."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stocktake.concurrency import run_concurrently
from stocktake.functions.numbers import sum_if
from stocktake.plans import comparison, dictionary, kpi, quality
from stocktake.schema import OVERSTOCK, UNDERSTOCK
from stocktake.settings import Settings
from stocktake.sources.published import Table, read_result

log = logging.getLogger(__name__)

# Each job publishes its tables in a folder named after the job.
JOB_TABLES = {
    "quality": quality.TABLES,
    "kpi": kpi.TABLES,
    "dictionary": dictionary.TABLES,
    "comparison": comparison.TABLES,
}
_DATASET_READERS = {"kpi", "dictionary"}


def run_refresh(
    raw_dir: str,
    clean_dir: str,
    manifest: DataFrame,
    output_dir: str,
    run_id: str,
    settings: Settings = Settings(),
    jobs: Collection[str] = tuple(JOB_TABLES),
) -> list[str]:
    """Run the ``jobs`` that have not yet completed for ``run_id``, and return their names.

    A job is complete when all its tables are stamped with the run ID, so there is no separate checkpoint to
    get out of sync. Reuse the ID to resume a run, or pass a new one to start over. The quality job
    runs first, and no other job runs if it fails.
    """
    spark = manifest.sparkSession
    dataset_path = f"{output_dir}/quality/{quality.DATASET}"
    runners = {
        "quality": partial(
            quality.run_quality,
            clean_dir,
            manifest,
            f"{output_dir}/quality",
            settings,
            run_id,
        ),
        "kpi": partial(
            kpi.run_kpis, spark, dataset_path, f"{output_dir}/kpi", settings, run_id
        ),
        "dictionary": partial(
            dictionary.run_dictionary,
            spark,
            dataset_path,
            f"{output_dir}/dictionary",
            settings,
            run_id,
        ),
        "comparison": partial(
            comparison.run_comparison,
            spark,
            raw_dir,
            clean_dir,
            f"{output_dir}/comparison",
            run_id,
        ),
    }
    incomplete_jobs = {
        job
        for job in JOB_TABLES
        if not _is_job_complete(spark, output_dir, job, run_id)
    }
    if "quality" in incomplete_jobs and "quality" in jobs:
        incomplete_jobs |= _DATASET_READERS
    jobs_to_run = [job for job in JOB_TABLES if job in incomplete_jobs and job in jobs]
    log.info(
        "Refresh %s has these jobs to run: %s", run_id, ", ".join(jobs_to_run) or "none"
    )

    if "quality" in jobs_to_run:
        runners["quality"]()
    run_concurrently(
        spark, {job: runners[job] for job in jobs_to_run if job != "quality"}
    )
    return jobs_to_run


def build_refresh_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return a single row of key metrics from the tables published by a refresh."""

    def read_metric(job: str, table: str, aggregate: Column) -> Column:
        return read_result(spark, f"{output_dir}/{job}", table).agg(aggregate).scalar()

    metric = col("metric")
    item_class = col("classe")
    column_name = col("colonna")
    metrics = {
        "files_loaded": read_metric("quality", "files_read", count("*")),
        "rows_before": read_metric(
            "quality", quality.QA_SUMMARY, sum_if(metric == "rows", "before")
        ),
        "rows_after": read_metric("quality", "row_count", F.sum("righe")),
        "turnover_periodo_annuo": read_metric(
            "kpi", "headline", F.max("turnover_periodo_annuo")
        ),
        "dio_medio": read_metric("kpi", "headline", F.max("dio_medio")),
        "materials": read_metric("kpi", "rotazione_classi", F.sum("conteggio")),
        "overstock": read_metric(
            "kpi", "over_understock", sum_if(item_class == OVERSTOCK, "conteggio")
        ),
        "understock": read_metric(
            "kpi", "over_understock", sum_if(item_class == UNDERSTOCK, "conteggio")
        ),
        "distinct_descriptions": read_metric(
            "dictionary",
            dictionary.DICTIONARY,
            sum_if(column_name == "description", "cardinalita"),
        ),
        "files_compared": read_metric("comparison", comparison.COMPARISON, count("*")),
    }
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in metrics.items())
    )


def _is_job_complete(
    spark: SparkSession, output_dir: str, job: str, run_id: str
) -> bool:
    return all(
        Table(spark, f"{output_dir}/{job}/{table}").has_stamp(run_id)
        for table in JOB_TABLES[job]
    )
