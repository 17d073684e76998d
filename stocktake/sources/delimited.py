"""Read and write CSV files with per-file headers: sheets and reports with fixed file names.

Spark's CSV reader handles sheets whose first column holds the row number. It cannot number the rows of other
sheets, so those are decoded the same way as workbooks: ``scan_manifest(manifest, folder, read_csv)``.
"""

import csv
from collections.abc import Iterator, Mapping
from functools import partial
from io import TextIOWrapper
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from stocktake.concurrency import run_concurrently
from stocktake.functions.columns import column
from stocktake.sources.files import file_uri
from stocktake.sources.sheet import Cell, Sheet, UnreadableSheetError, write_files
from stocktake.sources.storage import escape_glob

_MAX_FIELD_SIZE = 2**31 - 1
# The last two options stop Spark from rewriting line breaks in quoted fields and treating NUL as an escape character.
_VERBATIM_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(stream: BinaryIO) -> Sheet:
    """Lazily parse a UTF-8 CSV stream. Empty fields are treated as blank cells; other values are kept verbatim."""
    records = _iter_records(stream)
    header = next(records, [])
    return Sheet(
        _fields_to_cells(header),
        len(header),
        (
            (row_idx, _fields_to_cells(fields))
            for row_idx, fields in enumerate(records, 1)
        ),
    )


def scan_numbered_csv(spark: SparkSession, folder: str, num_columns: int) -> DataFrame:
    """Read a directory of row-numbered CSV files as ``file, row_idx, fields``. Header rows have a null ``row_idx``.

    ``num_columns`` is the column count of the widest file, excluding the row number. Empty fields are null.
    """
    field_names = [f"field_{index}" for index in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in ("number", *field_names))
    return spark.read.csv(escape_glob(folder), schema, **_VERBATIM_CSV_OPTIONS).select(
        url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
            "file"
        ),
        col("number").try_cast("bigint").alias("row_idx"),
        array(*field_names).cast("array<string>").alias("fields"),
    )


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write each report to a single CSV file, ``folder/<name>``, sorted by ``position`` and omitting that column.

    Each file is replaced atomically, so readers never see a partial report.
    """

    def write_report(name: str, df: DataFrame) -> None:
        col_names = df.drop("position").columns
        fields = array(*(column(col_name).cast("string") for col_name in col_names))
        rows_df = df.select(
            col("position").alias("row_idx"), format_csv_line(fields).alias("content")
        )
        header_df = spark.range(1, numPartitions=1).select(
            lit(None), format_csv_line(lit(col_names))
        )
        write_files(
            rows_df.union(header_df).withColumn(
                "uri", file_uri(spark, folder, lit(name))
            ),
            write_lines,
            tasks=1,
        )

    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark, {name: partial(write_report, name, df) for name, df in reports.items()}
    )


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by ``write_reports``, adding each data row's 1-based ``position``."""
    # With the default ``nullValue``, Spark would also read quoted empty strings as null.
    report_df = spark.read.csv(
        escape_glob(path),
        schema,
        header=True,
        enforceSchema=False,
        nullValue="\0",
        **_VERBATIM_CSV_OPTIONS,
    )
    # A multiline CSV file is not splittable, so the generated IDs are consecutive.
    return report_df.withColumn("position", monotonically_increasing_id() + 1)


def format_csv_line(fields: Column) -> Column:
    """Format an array as a CSV record, quoting as needed. Empty strings are quoted; nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r"\A[\w.+-]++\z"), field).otherwise(quoted)

    return array_join(transform(fields, quote_if_needed), ",", "")


def write_lines(stream: BinaryIO, lines: Iterator[str]) -> None:
    for line in lines:
        stream.write(f"{line}\n".encode())


def _iter_records(stream: BinaryIO) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    try:
        yield from csv.reader(
            TextIOWrapper(stream, "utf-8-sig", newline=""), strict=True
        )
    except (csv.Error, UnicodeDecodeError) as error:
        raise UnreadableSheetError(str(error)) from error


def _fields_to_cells(fields: list[str]) -> list[Cell]:
    return [(col_idx, "string", field) for col_idx, field in enumerate(fields) if field]
