"""List, read and write whole files from Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. Ingestion must
account for every input file, so tasks access files through ``pyarrow.fs`` instead. File listings are
ordinary DataFrames that can be joined with a manifest before any file content is read.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index

import stocktake
from stocktake.errors import InputError
from stocktake.functions.columns import ColumnLike, create_literal_df
from stocktake.session import shuffle_partitions
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.storage import FileEntry, Location, escape_glob

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(stocktake)

_URI = r"(?s)([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*)"
_ARROW_SCHEMES = {"s3a": "s3"}
_NAMES_PER_PAGE = 50_000
_PAGE_SCHEMA = "name string, size_bytes bigint, modified_at timestamp_ntz"


class TaskFileSystem:
    """File access for a single task, caching one connection per file system."""

    def __init__(self):
        self._systems = {}
        self._folders = set()

    def open(self, uri: str) -> pa.NativeFile:
        if not self.exists(uri):
            raise FileNotFoundError(uri)
        filesystem, path = self._locate(uri)
        return filesystem.open_input_stream(path, compression=None)

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file and rename on success, so a failed task leaves no partial file at ``uri``."""
        filesystem, path = self._locate(uri)
        parent_dir = path.rpartition("/")[0]
        if parent_dir not in self._folders:
            filesystem.create_dir(parent_dir)
            self._folders.add(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)

    def exists(self, uri: str) -> bool:
        filesystem, path = self._locate(uri)
        return filesystem.get_file_info(path).is_file

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(_URI, uri).groups("")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        root_uri = (
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(authority, safe=':@')}/"
        )
        if root_uri not in self._systems:
            self._systems[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self._systems[root_uri]
        return filesystem, prefix.rstrip("/") + path


def file_uri(spark: SparkSession, folder: str, name: ColumnLike) -> Column:
    """Build the fully qualified URI of the file ``name`` in ``folder``."""
    return concat(lit(f"{Location(spark, folder).uri}/"), name)


def repartition_files(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file listing across all cores. Listings are so small that Spark would otherwise use one task."""
    return files_df.repartition(shuffle_partitions(files_df.sparkSession), *keys)


def for_each_partition_arrow(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Like ``foreachPartition``, but with Arrow batches. Spark may rerun a task, so ``action`` must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def list_files(
    spark: SparkSession, folders: Mapping[str, str], optional: Collection[str] = ()
) -> DataFrame:
    """List files in the labelled directories, non-recursively, as ``folder, name, size_bytes, modified_at, uri``.

    Listings are paginated, so no process holds a full listing in memory. A missing directory raises
    ``InputError`` unless its label is in ``optional``. ``modified_at`` is in UTC.
    """

    def list_directory(label: str, path: str) -> DataFrame:
        location = Location(spark, path)
        if location.exists():
            entries_df = (
                _list_mounted(spark, location)
                if location.uri.startswith("file:")
                else _list_remote(spark, location)
            )
        elif label in optional:
            entries_df = create_literal_df(spark, [], _PAGE_SCHEMA)
        else:
            raise InputError(f"No folder at {path}")
        return entries_df.select(
            lit(label).alias("folder"), "*", file_uri(spark, path, "name").alias("uri")
        )

    return reduce(DataFrame.union, (list_directory(*item) for item in folders.items()))


def filter_existing_files(files_df: DataFrame) -> DataFrame:
    """Keep rows whose ``uri`` is an existing file. Tasks check each URI directly, avoiding a directory listing."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs = TaskFileSystem()
        for batch in batches:
            yield batch.filter(
                pa.array(map(task_fs.exists, batch["uri"].to_pylist()), pa.bool_())
            )

    return repartition_files(files_df, "uri").mapInArrow(
        filter_partition, files_df.schema
    )


def with_digests(files_df: DataFrame) -> DataFrame:
    """Add a ``digest`` column with the SHA-256 of the file at each ``uri``, or null if the file is missing."""

    def compute_digest(task_fs: TaskFileSystem, uri: str) -> str | None:
        try:
            with task_fs.open(uri) as stream:
                return hashlib.file_digest(stream, "sha256").hexdigest()
        except FileNotFoundError:
            return None

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs = TaskFileSystem()
        for batch in batches:
            digests = [compute_digest(task_fs, uri) for uri in batch["uri"].to_pylist()]
            yield batch.append_column("digest", pa.array(digests, pa.string()))

    return repartition_files(files_df, "uri").mapInArrow(
        add_digests, f"{files_df.schema.toDDL()}, digest string"
    )


def split_archive_paths(archive: DataFrame) -> DataFrame:
    """Split an archive table's ``path`` into ``folder`` and ``name`` columns, matching ``list_files``."""
    return archive.withColumns(
        {
            "folder": regexp_extract("path", r"(?s)\A(.*)/", 1),
            "name": substring_index("path", "/", -1),
        }
    )


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write each archive row's ``content`` to its relative ``path`` under ``folder``."""
    root_uri = Location(archive.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        task_fs = TaskFileSystem()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(
                        f"The archived path {path!r} leads out of its folder"
                    )
                with task_fs.create(f"{root_uri}/{path}") as stream:
                    stream.write(content.as_buffer())

    for_each_partition_arrow(archive.select("path", "content"), write_partition)


def _list_mounted(spark: SparkSession, folder: Location) -> DataFrame:
    path = re.fullmatch(_URI, folder.uri)[3]

    def iter_entries() -> Iterator[FileEntry]:
        with os.scandir(path) as dir_entries:
            for entry in filter(os.DirEntry.is_file, dir_entries):
                yield FileEntry(
                    entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
                )

    return spark.range(1, numPartitions=1).mapInArrow(
        lambda _: _iter_page_batches(iter_entries()), _PAGE_SCHEMA
    )


def _list_remote(spark: SparkSession, folder: Location) -> DataFrame:
    """List a remote directory via Hadoop, staging each page as Parquet. Arrow cannot paginate remote listings."""
    staging_path = new_scratch_path(spark, "listing")
    Location(spark, staging_path).make_folder()
    for page in _iter_page_batches(folder.files()):
        spark.createDataFrame(pa.table(page), _PAGE_SCHEMA).write.mode(
            "append"
        ).parquet(staging_path)
    return spark.read.schema(_PAGE_SCHEMA).parquet(escape_glob(staging_path))


def _iter_page_batches(entries: Iterator[FileEntry]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(entries, _NAMES_PER_PAGE)):
        names, sizes, mtimes = zip(*page)
        yield pa.record_batch(
            {
                "name": names,
                "size_bytes": sizes,
                "modified_at": pa.array(mtimes, pa.timestamp("us")),
            }
        )
