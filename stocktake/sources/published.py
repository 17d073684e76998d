"""Versioned tables with atomic commits, so an interrupted job never publishes a partial write.

A table is a directory of numbered versions::

    dataset/edition-00000001/month_label=GIUGNO/part-....parquet
    dataset/edition-00000001/_edition.json
    dataset/edition-00000002/month_label=LUGLIO/part-....parquet
    dataset/edition-00000002/_edition.json

Spark writes each version to a new directory. The commit file, ``_edition.json``, is written last and lists the
directories that make up the table, which may belong to earlier versions. Readers use the latest commit file.
Nothing is overwritten, so a job can read a table while writing its next version. Only one writer
per table is supported at a time.
"""

import json
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, md5, when
from pyspark.sql.types import StructType

from stocktake.concurrency import run_concurrently
from stocktake.errors import InputError
from stocktake.functions.text import normalize_month
from stocktake.sources.storage import Location, escape_glob

_VERSION_GLOB = "edition-" + "[0-9]" * 8
_VERSION_METADATA_FILE = "_edition.json"
MONTH_LABEL = "month_label"
_SAFE_MONTH_PATTERN = "[A-Z0-9_-]{1,40}"
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "json": {}, "csv": _CSV}
# Nulls are written as empty fields and empty strings as "". With the default ``nullValue``, Spark reads both as null.
_READ_OPTIONS = _WRITE_OPTIONS | {"csv": _CSV | {"multiLine": True, "nullValue": "\0"}}

# Number of its own recent versions a writer retains, so in-flight queries can still read them after a commit.
MAX_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``parts`` maps each partition label, such as a month, to its data directory."""

    name: str
    file_format: str
    schema: dict
    parts: dict[str, str]
    stamp: str | None

    def folders(self) -> set[str]:
        """Return the version directories required to read this snapshot."""
        return {
            self.name,
            *(partition_path.split("/")[0] for partition_path in self.parts.values()),
        }


def month_label(month: Column) -> Column:
    """Return a month's partition label: its normalized name, or a hash-based label if that is not path-safe."""
    normalized = normalize_month(month)
    safe_pattern = rf"\A{_SAFE_MONTH_PATTERN}\z"
    hashed_label = concat_ws("-", lit("other"), md5(normalized))
    return (
        when(month.rlike(safe_pattern), month)
        .when(normalized.rlike(safe_pattern), normalized)
        .otherwise(hashed_label)
    )


def with_month_label(df: DataFrame) -> DataFrame:
    """Add the ``month_label`` partition column."""
    return df.select("*", month_label(col("mese_rif")).alias(MONTH_LABEL))


class Table:
    """A versioned table. Writers can set a ``stamp``, such as a run or batch ID, to identify their commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self._written: list[TableVersion] = []

    def current(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        for name in reversed(self._recent_names()):
            if self._root.exists(f"{name}/{_VERSION_METADATA_FILE}"):
                return TableVersion(
                    **json.loads(
                        self._root.read_text(f"{name}/{_VERSION_METADATA_FILE}")
                    )
                )
        return None

    def has_stamp(self, stamp: str) -> bool:
        """Return whether the current version was committed with ``stamp``."""
        version = self.current()
        return version is not None and version.stamp == stamp

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the current version with its stored schema, optionally limited to the partitions in ``labels``."""
        version = self.current()
        if version is None:
            raise InputError(f"No table has been published at {self._root.uri}")
        schema = StructType.fromJson(version.schema)
        selected_labels = (
            version.parts.keys()
            if labels is None
            else version.parts.keys() & set(labels)
        )
        paths = [
            escape_glob(f"{self._root.uri}/{version.parts[label]}")
            for label in sorted(selected_labels)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            paths, version.file_format, schema, **_READ_OPTIONS[version.file_format]
        )

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the table, pruning only the partitions known to fall outside ``months``."""
        return self.read(
            label
            for label in self.parts()
            if label in months or not re.fullmatch(_SAFE_MONTH_PATTERN, label)
        )

    def replace(
        self, df: DataFrame, stamp: str | None = None, file_format: str = "parquet"
    ) -> TableVersion:
        """Replace the entire table with ``df``."""
        if file_format not in _WRITE_OPTIONS:
            raise InputError(
                f"Cannot write {file_format}; choose one of {', '.join(_WRITE_OPTIONS)}"
            )
        name = self._next_name()
        df.write.save(
            f"{self._root.uri}/{name}", file_format, **_WRITE_OPTIONS[file_format]
        )
        return self._commit(
            TableVersion(name, file_format, df.schema.jsonValue(), {name: name}, stamp)
        )

    def append(self, df: DataFrame, stamp: str | None = None) -> TableVersion:
        """Append ``df`` as a new partition, labelled with the version name."""
        name = self._next_name()
        df.write.parquet(f"{self._root.uri}/{name}")
        return self._commit(
            TableVersion(
                name,
                "parquet",
                df.schema.jsonValue(),
                self.parts() | {name: name},
                stamp,
            )
        )

    def write_months(
        self,
        df: DataFrame,
        keep_others: bool,
        stamp: str | None = None,
        emptied: Collection[str] = (),
    ) -> TableVersion:
        """Write ``df`` by month, replacing only the matching partitions if ``keep_others``, else the whole table.

        Each task writes its own rows for each month, so a large month is never shuffled to a single task.
        Existing partitions listed in ``emptied`` are dropped even if ``df`` has no rows for them.
        """
        return self.write_labelled(with_month_label(df), keep_others, stamp, emptied)

    def write_labelled(
        self,
        labelled_df: DataFrame,
        keep_others: bool,
        stamp: str | None = None,
        emptied: Collection[str] = (),
    ) -> TableVersion:
        """Like ``write_months``, for rows that already have ``month_label``. Input sorted by it is not re-sorted."""
        name = self._next_name()
        schema = labelled_df.drop(MONTH_LABEL).schema
        labelled_df.write.partitionBy(MONTH_LABEL).parquet(f"{self._root.uri}/{name}")
        partitions = (
            {
                label: path
                for label, path in self.parts().items()
                if label not in emptied
            }
            if keep_others
            else {}
        )
        for partition_dir in self._root.names(f"{name}/{MONTH_LABEL}=*"):
            partitions[partition_dir.split("=")[1]] = f"{name}/{partition_dir}"
        return self._commit(
            TableVersion(name, "parquet", schema.jsonValue(), partitions, stamp)
        )

    def parts(self) -> dict[str, str]:
        """Return the current version's partition paths by label, or an empty dict if nothing is committed."""
        version = self.current()
        return version.parts if version else {}

    def superseded(self) -> list[str]:
        """List unreferenced directories of older versions, committed or abandoned, for a retention job."""
        version = self.current()
        if version is None:
            return []
        unreferenced = set(self._root.names(_VERSION_GLOB)) - version.folders()
        return [
            f"{self._root.uri}/{name}"
            for name in sorted(unreferenced)
            if name < version.name
        ]

    def _recent_names(self) -> list[str]:
        """Return version names from this writer's last commit onward, or all of them before its first commit.

        This saves a streaming job from listing every version on each batch.
        """
        if not self._written:
            return self._root.names(_VERSION_GLOB)
        version_names = [self._written[-1].name]
        while self._root.exists(_next_version_name(version_names)):
            version_names.append(_next_version_name(version_names))
        return version_names

    def _next_name(self) -> str:
        return _next_version_name(self._recent_names())

    def _commit(self, version: TableVersion) -> TableVersion:
        self._root.create_text(
            f"{version.name}/{_VERSION_METADATA_FILE}",
            json.dumps(asdict(version), indent=1),
        )
        self._written.append(version)
        self._remove_own_superseded()
        return version

    def _remove_own_superseded(self) -> None:
        """Delete this writer's expired versions so they do not accumulate. Other runs' versions are never deleted."""
        retained_dirs = set().union(
            *(version.folders() for version in self._written[-MAX_RETAINED_VERSIONS:])
        )
        for version in self._written:
            if version.name not in retained_dirs:
                self._root.remove(version.name)
        self._written = [
            version for version in self._written if version.name in retained_dirs
        ]


def sink_result_tables(
    results: Mapping[str, DataFrame],
    folder: str,
    stamp: str | None = None,
    formats: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Publish each result as the table ``folder/<name>`` and return the tables as read back from storage.

    Tables are written as Parquet unless ``formats`` specifies ``csv`` or ``json``.
    """
    spark = next(iter(results.values())).sparkSession

    def publish(name: str) -> DataFrame:
        table = Table(spark, f"{folder}/{name}")
        table.replace(results[name], stamp, (formats or {}).get(name, "parquet"))
        return table.read()

    return run_concurrently(spark, {name: partial(publish, name) for name in results})


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published table from a job's output directory."""
    return Table(spark, f"{folder}/{name}").read()


def _next_version_name(version_names: list[str]) -> str:
    last_version = (
        int(version_names[-1].removeprefix("edition-")) if version_names else 0
    )
    return f"edition-{last_version + 1:08d}"
