"""Pre-cleaning job: clean raw workbooks into the folder that the quality and comparison jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from stocktake.operators.compare import CLEAN, RAW
from stocktake.operators.preclean import DATA, preclean_rows, summarize_preclean
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.files import file_uri
from stocktake.sources.scratch import materialize
from stocktake.sources.sheet import decode_files, summarize_files, write_files
from stocktake.sources.workbooks import list_workbooks
from stocktake.sources.xlsx import read_xlsx
from stocktake.sources.xlsx_writer import write_xlsx


def run_preclean(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    synonyms: Synonyms = HEADER_SYNONYMS,
) -> DataFrame:
    """Write a cleaned copy of each raw workbook not yet in ``clean_dir``, and return a per-file report.

    Existing workbooks are skipped because they may have been corrected manually, which also lets an
    interrupted run resume. Unreadable workbooks are reported with their ``problem`` and not copied.
    """
    existing_files = list_workbooks(spark, {CLEAN: clean_dir}, optional=[CLEAN])
    # Force a sort-merge join: Spark estimates a file listing at one row and would broadcast it at any size.
    new_files = list_workbooks(spark, {RAW: raw_dir}).join(
        existing_files.hint("merge"), "name", "left_anti"
    )
    blocks = materialize(
        decode_files(new_files.select("name", "uri"), read_xlsx), "blocks"
    )
    rows = materialize(preclean_rows(blocks, synonyms), "tidied-rows")
    files = summarize_files(blocks)

    headers = files.filter(isnull("problem")).select("name", lit(0), "header")
    data_rows = rows.filter(col("role") == DATA).select(
        "name", "row_idx", col("cells").alias("content")
    )
    write_files(
        data_rows.union(headers).withColumn("uri", file_uri(spark, clean_dir, "name")),
        write_xlsx,
    )

    report = files.select("name", "problem").join(
        summarize_preclean(rows), "name", "left"
    )
    return report.fillna(0).withColumnRenamed("name", "file")
