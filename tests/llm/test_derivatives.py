"""Round-trip tests for WARC derivatives and files, using synthetic valid and malformed responses."""

import base64
import gzip
import hashlib
import json

import pytest

from stocktake.errors import InputError
from stocktake.llm.derivatives import RESULT_COLUMNS, build_derivatives, derive_records
from stocktake.llm.warc import read_warc, write_warc
from tests.comparing import collect_sorted_rows

PAGE = "<title>Caffè</title><meta name=a content=b><script>x</script><p>Più &amp; <a href='/n?a&amp;b'>meno</a><p>Fine"
TEXT = "Più & meno\nFine".encode()
HTML = b"Content-Type: text/html; charset=utf-8\r\n"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body: bytes, headers: bytes = HTML, name: str = "1", warc_type: str = "response"
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c\r\n"
        + headers
        + b"\r\n"
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://a.example/{name}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def split(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a derived record's framing, length and digest, and return its header fields and content block."""
    warc_header, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[:-4]
    assert (version, rest[-4:]) == ("WARC/1.1", b"\r\n\r\n")
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return fields, block


def test_derived_records_reference_source_and_preserve_headers_and_digest():
    (metadata_fields, metadata_json), (conversion_fields, text) = (
        split(row["record"]) for row in derive_records(response(PAGE.encode()))
    )
    assert (metadata_fields["WARC-Type"], conversion_fields["WARC-Type"], text) == (
        "metadata",
        "conversion",
        TEXT,
    )
    for fields in (metadata_fields, conversion_fields):
        assert [
            fields[f"WARC-{name}"]
            for name in ("Refers-To", "Target-URI", "Date", "Source-Payload-Digest")
        ] == [
            "<urn:test:1>",
            "http://a.example/1",
            "2024-05-06T07:08:09Z",
            sha1(PAGE.encode()),
        ]
    metadata = json.loads(metadata_json)
    assert metadata["WARC-Headers"][:2] == [
        ["WARC-Type", "response"],
        ["WARC-Record-ID", "<urn:test:1>"],
    ]
    assert metadata["HTTP-Headers"][:2] == [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]]
    assert metadata["HTML"] == {
        "Title": "Caffè",
        "Metas": [{"name": "a", "content": "b"}],
        "Links": [{"path": "a@href", "url": "/n?a&b"}],
    }
    assert metadata["Conversions"] == [
        {"Record-ID": conversion_fields["WARC-Record-ID"], "Block-Digest": sha1(TEXT)}
    ]
    assert metadata_fields["WARC-Record-ID"] != conversion_fields["WARC-Record-ID"]


def chunked(data: bytes) -> bytes:
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (data[:17], data[17:], b"")
    )


@pytest.mark.parametrize(
    ("record", "text", "problem"),
    [
        (
            response(
                chunked(gzip.compress(PAGE.encode())),
                HTML + b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n",
            ),
            TEXT,
            None,
        ),
        (
            response(
                f"<meta charset=latin-1>{PAGE}".encode("latin-1"),
                b"content-type: TEXT/HTML\r\n",
            ),
            TEXT,
            None,
        ),
        (
            response(
                b"<p> a\r\n\r\nb", b"Content-Type: text/plain; charset=nonsense\r\n"
            ),
            b"<p> a\r\n\r\nb",
            None,
        ),
        (response(b""), b"", None),
        (response(b"word " * 400_000), b" ".join([b"word"] * 400_000), None),
        (response(b"\x89PNG", b"Content-Type: image/png\r\n"), None, None),
        (
            response(b"right").replace(b"right", b"wrong"),
            b"wrong",
            "wrong WARC-Payload-Digest",
        ),
        (
            response(b"?", HTML + b"Content-Encoding: br\r\n"),
            None,
            "unreadable body: unknown encoding br",
        ),
    ],
    ids=[
        "chunked gzip",
        "meta charset",
        "plain",
        "empty",
        "long",
        "image",
        "altered",
        "unknown encoding",
    ],
)
def test_extracts_body_text_and_reports_errors(record, text, problem):
    metadata, *conversions = derive_records(record)
    assert metadata["problem"] == problem
    assert [split(row["record"])[1] for row in conversions] == (
        [] if text is None else [text]
    )


@pytest.mark.parametrize(
    ("header", "body"),
    [
        (b"Transfer-Encoding: chunked", chunked(TEXT * 9)),
        (b"Content-Encoding: gzip", gzip.compress(TEXT * 9, 0)),
    ],
    ids=["chunked", "gzip"],
)
def test_truncated_body_is_partially_converted_and_reported(header, body):
    metadata, conversion = derive_records(
        response(
            body[:-40], b"Content-Type: text/plain; charset=latin-1\r\n%s\r\n" % header
        )
    )
    assert metadata["problem"] == conversion["problem"] == "the body ends early"
    text = split(conversion["record"])[1].decode().encode("latin-1")
    assert len(text) > 100 and (TEXT * 9).startswith(text)


def test_handles_null_malformed_and_duplicate_rows_and_column_collisions(spark):
    valid_record = response(PAGE.encode())
    records = [
        valid_record,
        valid_record,
        None,
        b"",
        valid_record[:-30],
        response(b"", warc_type="request"),
    ]
    df = spark.createDataFrame(
        [(n, 0, record) for n, record in enumerate(records)],
        "`a.b` int, Problem int, record binary",
    )
    derived = build_derivatives(df)
    assert derived.columns == ["a.b", *RESULT_COLUMNS]
    rows = collect_sorted_rows(derived, "`a.b`", "warc_type", "problem", "record")
    assert [row[1:] for row in rows[:2]] == [row[1:] for row in rows[2:4]]
    assert [(n, problem) for n, _, problem, _ in rows[4:]] == [
        (2, "not a WARC record"),
        (3, "not a WARC record"),
        (4, "the record is shorter than its Content-Length"),
    ]
    assert collect_sorted_rows(build_derivatives(df.limit(0))) == []


def test_derivatives_round_trip_through_warc_files(spark, tmp_path):
    responses = [
        response(f"<p>page {n}\r\n\r\nWARC/1.0".encode(), name=str(n)) for n in range(5)
    ]
    crawl_dir = tmp_path / "crawl"
    output_dir = str(tmp_path / "derived")
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, responses[:3])))
    (crawl_dir / "cut.warc").write_bytes(b"".join(responses[3:])[:-9])
    (crawl_dir / "notes.txt").write_bytes(responses[0])

    records = read_warc(spark, str(crawl_dir))
    assert collect_sorted_rows(records) == [
        *(("a.warc.gz", n, responses[n], None) for n in range(3)),
        ("cut.warc", 0, responses[3], None),
        ("cut.warc", 1, None, "the file ends inside a record"),
    ]
    write_warc(build_derivatives(records), output_dir)
    expected = {
        row["record"] for record in responses[:4] for row in derive_records(record)
    }
    assert sorted(
        record
        for (record,) in collect_sorted_rows(read_warc(spark, output_dir), "record")
    ) == sorted(expected)
    with pytest.raises(InputError, match="exists already"):
        write_warc(records, output_dir)
