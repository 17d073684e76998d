"""Quality job: build the cleaned dataset and its data quality report from the listed monthly workbooks."""

from functools import partial

from pyspark.sql import DataFrame

from stocktake.concurrency import run_concurrently
from stocktake.operators.cleaning import clean_inventory
from stocktake.operators.headers import standardize_blocks
from stocktake.operators.quality import (
    month_coverage,
    nulls_per_column,
    preview_rows,
    qa_summary,
    count_rows,
)
from stocktake.settings import Settings
from stocktake.sources.dataset import write_dataset
from stocktake.sources.delimited import read_report, write_reports
from stocktake.sources.published import sink_result_tables
from stocktake.sources.sheet import summarize_files
from stocktake.sources.workbooks import scan_manifest

DATASET, QA_SUMMARY = "dataset", "qa_summary"
TABLES = (
    DATASET,
    QA_SUMMARY,
    "files_read",
    "row_count",
    "month_coverage",
    "nulls_per_column",
    "preview",
)
QA_FILE = "QA_summary.csv"


def run_quality(
    input_dir: str,
    manifest: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Load, clean and store the manifest's workbooks, and publish ``TABLES`` and ``QA_FILE`` in ``output_dir``.

    Every workbook is decoded once. If one is missing or unreadable, the job reports it and publishes nothing.
    Post-cleaning metrics are computed from the written dataset.
    """
    blocks = scan_manifest(manifest, input_dir)
    raw_rows = standardize_blocks(blocks, settings.synonyms)
    dataset = write_dataset(
        clean_inventory(raw_rows), f"{output_dir}/{DATASET}", run_id
    )
    report_tables = {
        "files_read": summarize_files(blocks).select(
            "src_idx", "file", "mese_rif", "righe"
        ),
        "row_count": count_rows(dataset),
        "month_coverage": month_coverage(dataset, settings.months).orderBy("mese_n"),
        "nulls_per_column": nulls_per_column(raw_rows, dataset).orderBy("position"),
        "preview": preview_rows(dataset),
    }
    spark = manifest.sparkSession

    def publish_summary() -> dict[str, DataFrame]:
        # Write the CSV file first, since a resumed refresh checks only the tables for completion.
        summary = write_qa_csv(qa_summary(raw_rows, dataset), output_dir).drop(
            "position"
        )
        return sink_result_tables(
            {QA_SUMMARY: summary}, output_dir, run_id, {QA_SUMMARY: "csv"}
        )

    results = run_concurrently(
        spark,
        {
            "summary": publish_summary,
            "rest": partial(sink_result_tables, report_tables, output_dir, run_id),
        },
    )
    return {DATASET: dataset, **results["summary"], **results["rest"]}


def write_qa_csv(summary: DataFrame, output_dir: str) -> DataFrame:
    """Write a ``qa_summary`` to ``QA_FILE``, overwriting any existing file, and return it as read back."""
    write_reports({QA_FILE: summary}, output_dir)
    schema = summary.drop("position").schema
    written = read_report(summary.sparkSession, f"{output_dir}/{QA_FILE}", schema)
    return written.select(written["position"].cast("int"), *schema.names)
