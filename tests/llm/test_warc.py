"""WARC tests. The crawl records are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from trailmark.llm.warc import (
    RECORD_SCHEMA,
    derive_response_records,
    derive_records,
    read_warc,
    with_header_columns,
    write_warc,
)

SAMPLE_HTML = '<title>Caf&eacute;</title><meta name=a content="b"><p>Süß <a href="/x?a=1&amp;b">link</a><script>no</script>'


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body: bytes, *http_headers: str, **warc_headers: str
) -> tuple[list, bytes]:
    block = (
        "\r\n".join(["HTTP/1.1 200 All fine", *http_headers, "", ""]).encode() + body
    )
    headers = {
        "Type": "response",
        "Record-ID": "<urn:one>",
        "Target-URI": "http://example.org/",
    } | warc_headers
    return [
        *((f"WARC-{name}", value) for name, value in headers.items()),
        ("Content-Length", str(len(block))),
    ], block


def get_payload_metadata(record: tuple) -> dict:
    return json.loads(record[1])["Envelope"]["Payload-Metadata"]


def test_derived_records_are_linked_and_preserve_source_headers_and_digests():
    source_headers, block = response(
        SAMPLE_HTML.encode(),
        "Set-Cookie: a",
        "Set-Cookie: b",
        **{"Payload-Digest": sha1(SAMPLE_HTML.encode())},
    )
    metadata, conversion = derive_response_records(source_headers, block)
    for headers, content in (
        (dict(headers), content) for headers, content in (metadata, conversion)
    ):
        assert (headers["WARC-Refers-To"], headers["WARC-Target-URI"]) == (
            "<urn:one>",
            "http://example.org/",
        )
        assert headers["WARC-Refers-To-Payload-Digest"] == sha1(SAMPLE_HTML.encode())
        assert headers["WARC-Refers-To-Block-Digest"] == sha1(block)
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            sha1(content),
            str(len(content)),
        )
    assert (
        dict(metadata[0])["WARC-Concurrent-To"] == dict(conversion[0])["WARC-Record-ID"]
    )
    assert conversion[1].decode() == "Café\nSüß link"
    assert json.loads(metadata[1])["Envelope"]["WARC-Header-Metadata"] == list(
        map(list, source_headers)
    )
    http_metadata = get_payload_metadata(metadata)["HTTP-Response-Metadata"]
    assert (
        http_metadata["Headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
        and http_metadata["Stated-Digest-Agrees"] is True
    )
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b"}],
    }


@pytest.mark.parametrize(
    ("body", "http", "text"),
    [
        (b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked", "hi"),
        (gzip.compress(b"<p>hi", mtime=0), "content-encoding: GZIP", "hi"),
        (
            gzip.compress(b"<p>h", mtime=0) + gzip.compress(b"i", mtime=0) + b"\r\n",
            "Content-Encoding: gzip",
            "hi",
        ),
        (
            gzip.compress(zlib.compress(b"<p>hi"), mtime=0),
            "Content-Encoding: deflate, gzip",
            "hi",
        ),
        (
            "süß".encode("latin-1"),
            "Content-Type: text/html;\r\n charset=ISO-8859-1",
            "süß",
        ),
        ('<meta charset="koi8-r">да'.encode("koi8-r"), "Server: x", "да"),
        (b"a <b>\n\xff", "Content-Type: text/plain; charset=nonsense", "a <b>\n\ufffd"),
        (b"", "Content-Type: text/html", ""),
        (b"\x89PNG", "Content-Type: image/png", None),
        (b"\x1fnot gzip", "Content-Encoding: gzip", None),
        (b"whatever", "Content-Encoding: br", None),
    ],
)
def test_body_is_decoded_or_yields_only_metadata(body, http, text):
    _, *conversions = derive_response_records(*response(body, http))
    assert [block.decode() for _, block in conversions] == (
        [] if text is None else [text]
    )


def test_reports_digest_mismatch_and_truncated_block():
    headers, block = response(
        b"<p>whole",
        **{"Payload-Digest": sha1(b"<p>whole"), "Block-Digest": "sha256:00"},
    )
    payload_metadata = get_payload_metadata(
        next(derive_response_records(headers, block[:-2]))
    )
    assert (
        payload_metadata["Truncated"]
        and payload_metadata["Stated-Digest-Agrees"] is False
    )
    assert payload_metadata["HTTP-Response-Metadata"]["Stated-Digest-Agrees"] is False


def test_reports_truncated_or_oversized_compressed_body(monkeypatch):
    text = " ".join(map(str, range(20_000))).encode()
    complete_record, truncated_record = (
        response(gzip.compress(text)[:stop], "Content-Encoding: gzip")
        for stop in (None, -2000)
    )
    assert list(derive_response_records(*complete_record))[1][1] == text
    metadata, (_, partial_text) = derive_response_records(*truncated_record)
    assert (
        "cut off" in get_payload_metadata(metadata)["HTTP-Response-Metadata"]["Problem"]
        and partial_text
        and text.startswith(partial_text)
    )

    monkeypatch.setattr("trailmark.llm.warc.MAX_BODY_BYTES", len(text) - 1)
    (metadata,) = derive_response_records(*complete_record)
    assert (
        "unfolds" in get_payload_metadata(metadata)["HTTP-Response-Metadata"]["Problem"]
    )


def test_derive_records_handles_edge_case_rows(spark):
    schema = StructType.fromDDL(RECORD_SCHEMA)
    long_record = response(b"<p>word</p>" * 200_000, **{"Record-ID": "<urn:long>"})
    edge_cases = [
        (None, b"x"),
        ([], None),
        response(b"x", Type="request"),
        ([("warc-type", "Response"), ("a", None)], None),
    ]
    records_df = with_conflicting_columns(
        make_df(
            spark, schema, [response(b"a"), response(b"a"), long_record, *edge_cases]
        ),
        ["record_id"],
    )
    derived_rows = with_header_columns(derive_records(records_df)).collect()
    assert len(derived_rows) == 7 and len({row.record_id for row in derived_rows}) == 5
    conversion_lengths = [
        (row.refers_to, len(row.block))
        for row in derived_rows
        if row.record_type == "conversion"
    ]
    assert_same_rows(
        conversion_lengths,
        [("<urn:one>", 1), ("<urn:one>", 1), ("<urn:long>", 999_999)],
    )
    assert (
        all(row.refers_to for row in derived_rows)
        and derive_records(make_df(spark, schema)).isEmpty()
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip_exactly(spark, tmp_path, compression):
    nested_record = b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    rows = [
        response(body)
        for body in (bytes(range(256)), nested_record * 2, b"", SAMPLE_HTML.encode())
    ]
    records_df = make_df(
        spark,
        StructType.fromDDL(RECORD_SCHEMA),
        [*rows, ([("Content-Length", "0")], b""), rows[0]],
    ).coalesce(1)
    write_warc(records_df, str(tmp_path / "out"), compression)
    assert_same_rows(read_warc(spark, str(tmp_path / "out")), records_df)


def test_reads_file_with_one_gzip_member_per_record(spark, tmp_path):
    members = [
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\nabc\r\n\r\n" % n
        for n in (3, 3, 99)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    assert [row.block for row in read_warc(spark, str(tmp_path)).collect()] == [
        b"abc",
        b"abc",
        b"abc\r\n\r\n",
    ]


def test_raises_when_uncompressed_file_is_split_inside_record(spark, tmp_path):
    nested_records = b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\nx" * 200
    archive = (
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(nested_records), nested_records)
        * 2
    )
    (tmp_path / "nested.warc").write_bytes(archive)
    (tmp_path / "nested.warc.gz").write_bytes(gzip.compress(archive, compresslevel=0))
    (tmp_path / "flat.warc").write_bytes(
        b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 300
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 4000)

    def read_blocks(file_name: str) -> list[bytes]:
        return [
            row.block
            for row in read_warc(
                small_partition_session, str(tmp_path / file_name)
            ).collect()
        ]

    assert (
        read_blocks("flat.warc") == [b"abc"] * 300
        and read_blocks("nested.warc.gz") == [nested_records] * 2
    )
    with pytest.raises(PythonException, match="nested.warc was split inside a record"):
        read_blocks("nested.warc")
