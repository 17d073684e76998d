"""Derive linked WARC metadata and conversion records from crawl responses.

Each response yields a ``metadata`` record, whose JSON contains the source's WARC and HTTP headers, its digests, and
the page's title, meta tags and links. A text response also yields a ``conversion`` record with its plain text.
Both reference the response in ``WARC-Refers-To`` and copy its target URI and date. Their ids are derived from the
response id, so reruns and recomputed tasks produce byte-identical output. No shuffle is required.

Each row is converted whole and independently, so duplicate rows produce duplicate records. Non-response records are
skipped. A null or malformed record yields one row with the error in ``problem``. A response with a digest mismatch, or
with a truncated or undecodable encoded body, still yields whatever can be derived, with ``problem`` set. An empty page
yields an empty conversion record. Result columns replace input columns of the same name, and empty input produces
empty output.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from stocktake.functions.columns import column
from stocktake.llm.html_blocks import Page, parse_page
from stocktake.llm.warc import (
    Message,
    digest_matches,
    format_record,
    compute_labelled_digest,
    parse_message,
    parse_record,
)

RESULT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "block_digest",
    "problem",
    "record",
)
# A body that decompresses beyond this limit is reported in ``problem``, since it could exhaust a worker's memory.
MAX_BODY_BYTES = 256 << 20

_RECORDS_PER_BATCH = 256
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Return one row per derived record: the source row's passthrough columns, followed by ``RESULT_COLUMNS``."""
    passthrough_names = [
        name
        for name in records.columns
        if name.lower() not in (record_col.lower(), *RESULT_COLUMNS)
    ]
    # ``mapInArrow`` does not support arbitrary column names, so alias the passthrough columns by position.
    passthrough_cols = [
        column(name).alias(f"other_{index}")
        for index, name in enumerate(passthrough_names)
    ]
    input_df = records.select(*passthrough_cols, column(record_col).alias("record"))
    result_fields = [
        StructField(name, BinaryType() if name == "record" else StringType())
        for name in RESULT_COLUMNS
    ]
    arrow_result_schema = pa.schema(
        {
            name: pa.binary() if name == "record" else pa.string()
            for name in RESULT_COLUMNS
        }
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
                source_batch = batch.slice(start, _RECORDS_PER_BATCH)
                derived_rows = [
                    (index, row)
                    for index, data in enumerate(source_batch["record"].to_pylist())
                    for row in derive_records(data)
                ]
                passthrough_batch = source_batch.drop_columns("record").take(
                    pa.array([index for index, _ in derived_rows], pa.int32())
                )
                result_batch = pa.RecordBatch.from_pylist(
                    [row for _, row in derived_rows], arrow_result_schema
                )
                yield pa.record_batch(
                    [*passthrough_batch.columns, *result_batch.columns],
                    names=[*passthrough_batch.schema.names, *RESULT_COLUMNS],
                )

    return input_df.mapInArrow(
        convert_batches, StructType([*input_df.schema[:-1], *result_fields])
    ).toDF(*passthrough_names, *RESULT_COLUMNS)


def derive_records(data: bytes | None) -> list[dict]:
    """Return the records derived from one WARC record, as dicts keyed by ``RESULT_COLUMNS``."""
    try:
        source = parse_record(data or b"")
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.field("WARC-Type") != "response":
        return []

    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else Message("", [], source.body)
    content_type = (response if is_http else source).field("Content-Type", "")
    digest_inputs = {
        "WARC-Block-Digest": source.body,
        "WARC-Payload-Digest": response.body,
    }
    problems = [
        f"wrong {name}"
        for name, content in digest_inputs.items()
        if digest_matches(source.field(name), content) is False
    ]
    try:
        body, is_complete = _decode_http_body(response)
        text, page = _extract_plain_text(body, content_type)
        if not is_complete:
            problems.append("the body ends early")
    except (ValueError, zlib.error) as error:
        text, page = None, None
        problems.append(f"unreadable body: {error}")

    common_fields = {
        "refers_to": source.field("WARC-Record-ID")
        or _make_record_id(compute_labelled_digest(data), "response"),
        "target_uri": source.field("WARC-Target-URI"),
        "source_digest": source.field("WARC-Payload-Digest")
        or compute_labelled_digest(response.body),
        "problem": "; ".join(problems) or None,
    }
    conversions = (
        []
        if text is None
        else [
            _build_derived_record(
                source, common_fields, "conversion", "text/plain; charset=utf-8", text
            )
        ]
    )
    metadata = {
        "WARC-Headers": source.fields,
        "Block-Digest": source.field("WARC-Block-Digest")
        or compute_labelled_digest(source.body),
        "Payload-Digest": common_fields["source_digest"],
        "Payload-Length": len(response.body),
        "HTTP-Status": response.first_line,
        "HTTP-Headers": response.fields,
        "HTML": page and _extract_page_metadata(page),
        "Conversions": [
            {"Record-ID": row["record_id"], "Block-Digest": row["block_digest"]}
            for row in conversions
        ],
    }
    return [
        _build_derived_record(
            source, common_fields, "metadata", "application/json", json.dumps(metadata)
        ),
        *conversions,
    ]


def _build_derived_record(
    source: Message,
    common_fields: dict,
    warc_type: str,
    content_type: str,
    content: str,
) -> dict:
    block = content.encode(errors="replace")
    record_id = _make_record_id(common_fields["refers_to"], warc_type)
    digest = compute_labelled_digest(block)
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Refers-To", common_fields["refers_to"]),
        ("WARC-Target-URI", common_fields["target_uri"]),
        ("WARC-Date", source.field("WARC-Date")),
        ("WARC-Truncated", source.field("WARC-Truncated")),
        ("WARC-Source-Payload-Digest", common_fields["source_digest"]),
        ("WARC-Block-Digest", digest),
        ("Content-Type", content_type),
    ]
    return {
        **common_fields,
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
        "record": format_record(headers, block),
    }


def _make_record_id(source_id: str, warc_type: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}')}>"


def _decode_http_body(response: Message) -> tuple[bytes, bool]:
    """Decode the transfer and content encodings. Return the body and whether both streams were complete."""
    body, is_complete = response.body, True
    if "chunked" in response.field(
        "Transfer-Encoding", ""
    ).lower() and _CHUNK_SIZE_PATTERN.match(body):
        body, is_complete = _decode_chunked_body(body)
    encoding = response.field("Content-Encoding", "").lower()
    if encoding in ("", "identity", "none") or not body:
        return body, is_complete
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown encoding {encoding}")
    # Servers send "deflate" both with and without the zlib header.
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32
        if body.startswith((b"\x1f\x8b", b"\x78"))
        else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(body, MAX_BODY_BYTES + 1)
    if len(decompressed) > MAX_BODY_BYTES:
        raise ValueError(f"more than {MAX_BODY_BYTES} bytes")
    return decompressed, is_complete and decompressor.eof


def _decode_chunked_body(body: bytes) -> tuple[bytes, bool]:
    """Return the content of a chunked body and whether the terminating zero-length chunk is present."""
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks), size_match is not None


def _extract_plain_text(
    body: bytes, content_type: str
) -> tuple[str | None, Page | None]:
    """Return the body's plain text (one block per line for HTML) and the parsed page if it is HTML."""
    media_type = content_type.partition(";")[0].strip().lower()
    prefix = body[:1024].decode("latin-1")
    is_html = "html" in media_type or (
        not media_type and prefix.lstrip().startswith("<")
    )
    if not is_html and not media_type.startswith("text/"):
        return None, None
    charset = _CHARSET_PATTERN.search(content_type) or (
        is_html and _CHARSET_PATTERN.search(prefix)
    )
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    text = text.removeprefix("\ufeff")
    if not is_html:
        return text, None
    page = parse_page(text)
    return "\n".join(block.text for block in page.blocks), page


def _extract_page_metadata(page: Page) -> dict:
    return {
        "Title": page.title,
        "Metas": [attrs for tag, attrs in page.tags if tag == "meta"],
        "Links": [
            {"path": f"{tag}@{key}", "url": attrs[key]}
            for tag, attrs in page.tags
            for key in ("href", "src")
            if key in attrs
        ],
    }
