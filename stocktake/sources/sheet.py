"""Represent files with different schemas in a single DataFrame.

Files are decoded into *blocks*: records of up to a few thousand cells that include their sheet's header.
Each block can be mapped to the canonical schema with one header match and no shuffle, and a
large sheet is split into many blocks that downstream steps distribute across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktake.session import shuffle_partitions
from stocktake.sources.files import (
    TaskFileSystem,
    for_each_partition_arrow,
    repartition_files,
)

# Rows are sparse: only non-blank cells are stored, as ``(col_idx, kind, value)`` in column order.
Cell = tuple[int, str, str]
SheetRow = tuple[int, list[Cell]]

CELLS_TYPE = "array<struct<col_idx: bigint, kind: string, value: string>>"
_BLOCK_SCHEMA = (
    f"header {CELLS_TYPE}, colonne int, rows array<struct<row_idx: bigint, cells: {CELLS_TYPE}>>, "
    "is_last boolean, righe bigint, problem string"
)
# Value of the ``problem`` column when a file does not exist.
MISSING = "missing"

_CELLS_PER_BLOCK = 4_000
_CELLS_PER_BATCH = 20_000


class Sheet(NamedTuple):
    """A decoded file. ``rows`` is lazy and includes blank rows."""

    header: list[Cell]
    width: int
    rows: Iterable[SheetRow]


class UnreadableSheetError(Exception):
    """Raised when a file cannot be parsed in the format its name indicates."""


def decode_files(
    files_df: DataFrame, reader: Callable[[BinaryIO], Sheet], with_rows: bool = True
) -> DataFrame:
    """Decode each row's ``content``, or the file at its ``uri``, into blocks. Other columns are passed through.

    Each file's final block has ``is_last`` set and holds either the row count in ``righe`` or, for a missing
    or unreadable file, the reason in ``problem``. Other file system errors fail the task so that
    Spark retries it. If ``with_rows`` is false, only the final block is emitted, with no rows.
    """
    source_col = "content" if "content" in files_df.columns else "uri"
    passthrough_fields = [
        field for field in files_df.schema if field.name != source_col
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(_BLOCK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        open_file = BytesIO if source_col == "content" else TaskFileSystem().open
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            try:
                with open_file(file_row.pop(source_col)) as stream:
                    yield from (
                        file_row | block
                        for block in _iter_sheet_blocks(reader(stream), with_rows)
                    )
            except FileNotFoundError:
                yield file_row | {"is_last": True, "problem": MISSING}
            except UnreadableSheetError as error:
                yield file_row | {"is_last": True, "problem": f"unreadable ({error})"}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _ in _iter_chunks(
            iter_blocks(batches), _block_size, _CELLS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        files_df if source_col == "content" else repartition_files(files_df, "uri")
    ).mapInArrow(decode_partition, schema)


def write_files(
    df: DataFrame,
    writer: Callable[[BinaryIO, Iterator], None],
    tasks: int | None = None,
) -> None:
    """Write one file per ``uri``, passing its ``content`` values to ``writer`` in ``row_idx`` order.

    Spark sorts the rows, spilling to disk if needed, and they are streamed to the file rather than held in memory.
    Files are distributed across all cores unless ``tasks`` sets the partition count.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        task_fs = TaskFileSystem()
        records = (
            record
            for batch in batches
            for record in zip(batch["uri"].to_pylist(), batch["content"].to_pylist())
        )
        for uri, file_records in groupby(records, itemgetter(0)):
            with task_fs.create(uri) as stream:
                writer(stream, map(itemgetter(1), file_records))

    partitioned_df = df.repartition(tasks or shuffle_partitions(df.sparkSession), "uri")
    for_each_partition_arrow(
        partitioned_df.sortWithinPartitions("uri", "row_idx").select("uri", "content"),
        write_partition,
    )


def summarize_files(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file with its passthrough columns, ``header``, ``colonne``, ``righe`` and ``problem``."""
    return blocks_df.where("is_last").drop("rows", "is_last")


def explode_block_rows(blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode blocks into one row per data row, with ``passthrough_cols``, ``row_idx`` and ``cells``."""
    return blocks_df.select(*passthrough_cols, inline("rows"))


def explode_block_cells(blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode blocks into one row per data cell, including blanks: ``row_idx, col_idx, header, kind, value``."""
    with_header_map_df = blocks_df.withColumn(
        "header_at", map_from_arrays("header.col_idx", "header.value")
    )
    rows_df = explode_block_rows(
        with_header_map_df, *passthrough_cols, "header_at", "colonne"
    )
    rows_df = rows_df.withColumn("cell_at", map_from_arrays("cells.col_idx", "cells"))
    cell = try_element_at("cell_at", "col_idx")
    return rows_df.withColumn(
        "col_idx", explode(sequence(lit(0), col("colonne").cast("bigint") - 1))
    ).select(
        *passthrough_cols,
        "row_idx",
        "col_idx",
        try_element_at("header_at", "col_idx").alias("header"),
        coalesce(cell["kind"], lit("blank")).alias("kind"),
        cell["value"].alias("value"),
    )


def _iter_sheet_blocks(sheet: Sheet, with_rows: bool) -> Iterator[dict]:
    row_count = 0
    for rows, is_last in _iter_chunks(sheet.rows, _row_size, _CELLS_PER_BLOCK):
        row_count += len(rows)
        if with_rows or is_last:
            yield {
                "header": sheet.header,
                "colonne": sheet.width,
                "rows": rows if with_rows else [],
                "is_last": is_last,
                "righe": row_count if is_last else None,
            }


def _iter_chunks(
    items: Iterable, size_fn: Callable, target_size: int
) -> Iterator[tuple[list, bool]]:
    """Yield ``(chunk, is_last)`` for consecutive chunks of roughly ``target_size``. Always yields at least one."""
    chunk, size = [], 0
    for item in items:
        if size >= target_size:
            yield chunk, False
            chunk, size = [], 0
        chunk.append(item)
        size += size_fn(item)
    yield chunk, True


def _row_size(row: SheetRow) -> int:
    return 1 + len(row[1])


def _block_size(block: dict) -> int:
    return 1 + len(block.get("header", ())) + sum(map(_row_size, block.get("rows", ())))
