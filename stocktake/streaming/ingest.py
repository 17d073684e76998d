"""Exactly-once ingestion of the workbooks in a manifest as they land in a folder.

Spark's file source ignores some file names, skips empty files and treats subfolders as partitions, so a rate
source is used purely as a trigger. On each trigger, tasks look up by name the manifest files that are not yet
recorded as processed in the ``receipts`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull
from pyspark.sql.streaming import StreamingQuery

from stocktake.operators.headers import common_columns, match_headers, source_columns
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.files import filter_existing_files, file_uri
from stocktake.sources.published import Table
from stocktake.sources.sheet import MISSING, decode_files
from stocktake.sources.xlsx import read_xlsx
from stocktake.streaming.runner import start


def start_workbook_ingest(
    input_dir: str,
    manifest: DataFrame,
    output_dir: str,
    synonyms: Synonyms = HEADER_SYNONYMS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends the raw rows of each workbook in the manifest; other files are not opened.

    An unreadable workbook is quarantined with its error. Files must arrive atomically, for example by a rename.
    """
    spark = manifest.sparkSession
    records = _get_records_table(spark, output_dir)
    receipts = _get_receipts_table(spark, output_dir)
    manifest_files = manifest.withColumn("uri", file_uri(spark, input_dir, "file"))

    def mark_files_processed() -> None:
        # Derive receipts from committed records, so a crash between the two writes cannot load a file twice.
        version = records.current()
        if version and not receipts.has_stamp(version.name):
            receipts.append(
                records.read([version.name]).select("file", "problem").distinct(),
                version.name,
            )

    def ingest_new_files(_batch_df: DataFrame, _batch_id: int) -> None:
        mark_files_processed()
        is_initialized = receipts.current() is not None
        pending_files = (
            manifest_files.join(receipts.read(), "file", "left_anti")
            if is_initialized
            else manifest_files
        )
        if not is_initialized or not filter_existing_files(pending_files).isEmpty():
            records.append(
                _extract_records(pending_files, synonyms).filter(
                    ~col("problem").eqNullSafe(MISSING)
                )
            )
            mark_files_processed()

    trigger_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return start(
        spark,
        trigger_stream.writeStream.foreachBatch(ingest_new_files),
        output_dir,
        interval,
    )


def read_ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the rows of all workbooks ingested so far."""
    return (
        _get_records_table(spark, output_dir)
        .read()
        .filter(isnotnull("row_idx"))
        .drop("file", "problem")
    )


def read_quarantined_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``file`` and ``problem`` for the manifest files that arrived but could not be read."""
    return _get_receipts_table(spark, output_dir).read().filter(isnotnull("problem"))


def _extract_records(files: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Return one record per data row, or a single record with a null ``row_idx`` for a file with no rows."""
    metadata_cols = ("src_idx", "mese_rif", "file", "problem")
    mapped = match_headers(decode_files(files, read_xlsx), synonyms).select(
        *metadata_cols, "rows", source_columns()
    )
    rows = mapped.select(*metadata_cols, "sources", inline_outer("rows"))
    return rows.select(
        "src_idx", "row_idx", *common_columns(), "mese_rif", "file", "problem"
    )


def _get_records_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/records")


def _get_receipts_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/receipts")
