"""Parse and format WARC records (ISO 28500), and read and write WARC folders with one ``record`` per row."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.errors import InputError
from stocktake.functions.columns import column
from stocktake.sources.files import (
    TaskFileSystem,
    for_each_partition_arrow,
    list_files,
    repartition_files,
)
from stocktake.sources.storage import Location

Fields = Sequence[tuple[str, str]]

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_BATCH = 8 << 20
_MAX_HEADER_BYTES = 1 << 20


class Message(NamedTuple):
    """A WARC record or an HTTP message: a start line, header fields, a blank line and a body."""

    first_line: str
    fields: Fields
    body: bytes

    def field(self, name: str, default: str | None = None) -> str | None:
        lookup_key = name.lower()
        for key, value in self.fields:
            if key.lower() == lookup_key:
                return value
        return default


def parse_message(data: bytes) -> Message:
    """Parse a message, preserving field order, case and duplicates. Continuation lines are unfolded."""
    header, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = re.sub(r"\r?\n[ \t]+", " ", text).split("\n")
    fields = [
        (key.strip(), value.strip())
        for key, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return Message(first_line.strip(), fields, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record with its content block as the body. Raises ValueError if it is invalid or truncated."""
    record = parse_message(data)
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise ValueError("the record is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(fields: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC/1.1 record, adding Content-Length and omitting fields whose value is None."""
    lines = [
        f"{name}: {value}"
        for name, value in (*fields, ("Content-Length", len(block)))
        if value is not None
    ]
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def compute_labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex digest. Returns None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into rows of ``file, position, record, problem``.

    Each file is streamed by one task. A corrupt file yields its records up to the point of corruption, followed
    by a row with the error message in ``problem``.
    """
    schema = pa.schema(
        {
            "file": pa.string(),
            "position": pa.int64(),
            "record": pa.binary(),
            "problem": pa.string(),
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, rows, buffered_bytes = TaskFileSystem(), [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for position, result in enumerate(_read_file(fs, entry["uri"])):
                rows.append({"file": entry["name"], "position": position, **result})
                buffered_bytes += len(result.get("record", b""))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    warc_files = list_files(spark, {"archive": folder}).filter(
        col("name").rlike(r"\.warc(\.gz)?$")
    )
    return repartition_files(warc_files.select("name", "uri"), "name").mapInArrow(
        read_partition, "file string, position bigint, record binary, problem string"
    )


def write_warc(records: DataFrame, folder: str, record_col: str = "record") -> None:
    """Write one ``.warc.gz`` file per partition to a new folder, with one gzip member per non-null record."""
    target = Location(records.sparkSession, folder)
    if target.exists():
        raise InputError(f"{folder} exists already")
    target.make_folder()
    root = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        with TaskFileSystem().create(
            f"{root}/part-{TaskContext.get().partitionId():05}.warc.gz"
        ) as stream:
            for batch in batches:
                for record in batch.column(0).drop_null():
                    stream.write(
                        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                    )

    for_each_partition_arrow(records.select(column(record_col)), write_partition)
    target.create_text("_SUCCESS", "")


def _read_file(fs: TaskFileSystem, uri: str) -> Iterator[dict]:
    with fs.open(uri) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if uri.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while record := _read_next_record(stream):
                yield {"record": record}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"problem": str(error)}


def _read_next_record(stream: BinaryIO) -> bytes:
    header = b""
    while not header.endswith((b"\n\r\n", b"\n\n")) and (
        line := stream.readline(_MAX_HEADER_BYTES - len(header))
    ):
        header = (header + line).lstrip()
    if not header:
        return b""
    chunks = [header]
    remaining_bytes = _parse_content_length(parse_message(header))
    while remaining_bytes:
        chunks.append(stream.read(min(remaining_bytes, _BYTES_PER_BATCH)))
        if not chunks[-1]:
            raise ValueError("the file ends inside a record")
        remaining_bytes -= len(chunks[-1])
    return b"".join([*chunks, b"\r\n\r\n"])


def _parse_content_length(record: Message) -> int:
    length = record.field("Content-Length", "")
    if not record.first_line.startswith("WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record")
    return int(length)
