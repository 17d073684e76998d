"""Access directories and small metadata files using Spark's Hadoop file systems and credentials."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    size_bytes: int
    modified_micros: int


class Location:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries under this directory that match a glob pattern."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in matches or ())

    def files(self) -> Iterator[FileEntry]:
        """Lazily list the files directly in this directory, including hidden and empty files."""
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield FileEntry(
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime() * 1000,
                )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temp file and renaming it."""
        stream = self._fs.create(self._child(f"{name}.partial"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.partial", name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.uri}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries created by this process."""
        self._fs.delete(self._hadoop_path(self._path, name), True)

    def remove_on_exit(self) -> None:
        """Mark this directory for deletion on application exit. Use only for directories created by this process."""
        self._fs.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
