"""End-to-end queries for the batch jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit
from pyspark.sql.types import NumericType, StructType

from stocktake.concurrency import run_concurrently
from stocktake.operators.cleaning import clean_inventory, first_row
from stocktake.operators.quality import compute_cleaning_metrics, build_stacked_summary
from stocktake.plans.comparison import COMPARISON, run_comparison
from stocktake.plans.dictionary import DICTIONARY, run_dictionary
from stocktake.plans.kpi import run_kpis
from stocktake.plans.preclean import run_preclean
from stocktake.plans.quality import DATASET, run_quality, write_qa_csv
from stocktake.plans.refresh import build_refresh_summary, run_refresh
from stocktake.plans.reports import run_export
from stocktake.queries import inputs
from stocktake.schema import ALL, LOAD_ORDER, MEASURES
from stocktake.settings import Settings
from stocktake.sources.dataset import scan_dataset, write_dataset
from stocktake.sources.delimited import read_report
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.tables import (
    read_catalogue,
    read_months,
    read_settings,
    read_synonyms,
    table_path,
)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the workbooks in the manifest, publish the quality report, and return the stored dataset."""
    settings = Settings(
        months=read_months(spark, data_dir), synonyms=read_synonyms(spark, data_dir)
    )
    input_dir = inputs.restore_manifest_files(spark, data_dir)
    manifest = inputs.load_manifest(spark, data_dir)
    return run_quality(
        input_dir, manifest, new_scratch_path(spark, "quality"), settings
    )[DATASET]


def kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPIs of the stored dataset and return them in long format: ``result, label, measure, value``."""
    settings = Settings(months=read_months(spark, data_dir))
    published = run_kpis(
        spark,
        table_path(data_dir, "stored_inventory"),
        new_scratch_path(spark, "kpi"),
        settings,
    )
    unpivot_specs = {
        "turnover": (col("mese_rif"), ["turnover_m", "turnover_annuo"]),
        "DIO": (col("mese_rif"), ["dio"]),
        "over_understock": (col("classe"), ["conteggio", "percentuale"]),
        "rotazione_classi": (col("classe_rot"), ["conteggio", "percentuale"]),
        "headline": (lit(ALL), ["turnover_periodo_annuo", "dio_medio"]),
    }
    unpivoted_dfs = (
        published[name].unpivot(
            [lit(name).alias("result"), label.alias("label")],
            measures,
            "measure",
            "value",
        )
        for name, (label, measures) in unpivot_specs.items()
    )
    return reduce(DataFrame.union, unpivoted_dfs)


def dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the data dictionary of the stored dataset."""
    settings = Settings(
        months=read_months(spark, data_dir), catalogue=read_catalogue(spark, data_dir)
    )
    dataset_path = table_path(data_dir, "stored_inventory")
    return run_dictionary(
        spark, dataset_path, new_scratch_path(spark, "dictionary"), settings
    )[DICTIONARY]


def comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row, null, duplicate and negative counts between the raw and pre-cleaned versions of each workbook."""
    input_dir = inputs.restore_input_dir(spark, data_dir, "raw", "clean")
    output_dir = new_scratch_path(spark, "comparison")
    return run_comparison(spark, f"{input_dir}/raw", f"{input_dir}/clean", output_dir)[
        COMPARISON
    ]


def comparison_without_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison without a raw directory, so every raw count is 0."""
    input_dir = inputs.restore_input_dir(spark, data_dir, "clean")
    output_dir = new_scratch_path(spark, "comparison")
    return run_comparison(
        spark, new_scratch_path(spark, "no-raw"), f"{input_dir}/clean", output_dir
    )[COMPARISON]


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh with only the quality job, resume it for the remaining jobs, and summarise the published output."""
    input_dir = inputs.restore_input_dir(spark, data_dir, "raw", "clean")
    output_dir = new_scratch_path(spark, "refresh")
    manifest = inputs.load_manifest(spark, data_dir)
    settings = read_settings(spark, data_dir)
    refresh = partial(
        run_refresh,
        f"{input_dir}/raw",
        f"{input_dir}/clean",
        manifest,
        output_dir,
        "first",
        settings,
    )
    refresh(jobs=["quality"])
    refresh()
    return build_refresh_summary(spark, output_dir)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four jobs, export their reports twice to the same CSV paths, and read the metrics back in long format."""
    input_dir = inputs.restore_input_dir(spark, data_dir, "raw", "clean")
    results_dir = new_scratch_path(spark, "results")
    manifest = inputs.load_manifest(spark, data_dir)
    settings = read_settings(spark, data_dir)
    dataset_path = table_path(data_dir, "stored_inventory")
    reports_dir = new_scratch_path(spark, "reports")
    run_concurrently(
        spark,
        {
            "quality": partial(
                run_quality,
                f"{input_dir}/clean",
                manifest,
                f"{results_dir}/quality",
                settings,
            ),
            "kpi": partial(
                run_kpis, spark, dataset_path, f"{results_dir}/kpi", settings
            ),
            "dictionary": partial(
                run_dictionary,
                spark,
                dataset_path,
                f"{results_dir}/dictionary",
                settings,
            ),
            "comparison": partial(
                run_comparison,
                spark,
                f"{input_dir}/raw",
                f"{input_dir}/clean",
                f"{results_dir}/comparison",
            ),
        },
    )
    run_export(spark, results_dir, reports_dir)

    def read_metrics(name: str, schema: StructType) -> DataFrame:
        measures = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        id_cols = [
            lit(name).alias("report"),
            "position",
            col(schema.names[0]).alias("label"),
        ]
        report_df = read_report(spark, f"{reports_dir}/{name}", schema)
        return report_df.unpivot(id_cols, measures, "measure", "value").withColumn(
            "value", col("value").cast("double")
        )

    return reduce(
        DataFrame.union,
        (
            read_metrics(*report)
            for report in run_export(spark, results_dir, reports_dir).items()
        ),
    )


def dataset_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing dataset with the cleaned rows, read it as downstream jobs do, and aggregate by month."""
    path = new_scratch_path(spark, "dataset")
    write_dataset(inputs.stored_inventory(spark, data_dir), path)
    write_dataset(
        clean_inventory(inputs.read_lines_for_cleaning(spark, data_dir)), path
    )
    return (
        scan_dataset(spark, path)
        .groupBy("mese_rif")
        .agg(
            count("*").alias("righe"),
            count_if(isnull("code")).alias("null_codes"),
            count_distinct("code").alias("codici_unici"),
            *(F.sum(name).alias(f"{name}_tot") for name in MEASURES),
            *(first_row([])[name].alias(f"first_{name}") for name in LOAD_ORDER),
        )
    )


def qa_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the before/after QA summary as CSV and read it back with rows numbered in file order."""
    lines_df = inputs.read_lines_for_cleaning(spark, data_dir)
    return write_qa_csv(
        build_stacked_summary(compute_cleaning_metrics(lines_df)),
        new_scratch_path(spark, "qa"),
    )


def preclean_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-clean the raw workbooks into a new directory and report what was dropped and repaired in each file."""
    raw_dir = f"{inputs.restore_input_dir(spark, data_dir, 'raw')}/raw"
    return run_preclean(
        spark,
        raw_dir,
        new_scratch_path(spark, "precleaned"),
        read_synonyms(spark, data_dir),
    )
