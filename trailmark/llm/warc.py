"""Read and write WARC files (ISO 28500), and derive metadata and plain text from response records.

Each record is a row with ``headers``, an ordered list of name-value pairs, and ``block``, the content bytes.
"""

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.frames import unique_column_name
from trailmark.llm.markup import Page, parse_attributes, parse_page
from trailmark.sources.files import create_writer

RECORD_SCHEMA = "headers array<struct<name string, value string>>, block binary"
LINKING_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "source_digest": "WARC-Refers-To-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
}
HTML_TYPES = ("text/html", "application/xhtml+xml")
# A body that decompresses to more than this is reported in the metadata and not converted.
MAX_BODY_BYTES = 256 << 20

_RECORD_END = "\r\n\r\n"
_RECORD_START = "WARC/1."
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BATCH_BYTES = 4 << 20
_INFLATE_BYTES = 8 << 10
_GZIP_MAGIC = b"\x1f\x8b"

HeaderFields = list[tuple[str, str]]
WarcRecord = tuple[HeaderFields, bytes]


def with_header_columns(
    records: DataFrame, columns: Mapping[str, str] = LINKING_HEADERS
) -> DataFrame:
    """Add a column with the first value of each header, or null if absent. Names match case-insensitively."""
    names_col = unique_column_name(records, "_names")
    with_names = records.withColumn(
        names_col, F.transform("headers.name", lambda name: F.lower(name))
    )
    indices = {
        column: F.array_position(names_col, name.lower()).cast("int") - 1
        for column, name in columns.items()
    }
    return with_names.withColumns(
        {column: F.get("headers", index)["value"] for column, index in indices.items()}
    ).drop(names_col)


def build_headers_column(fields: Mapping[str, Column]) -> Column:
    """Build a ``headers`` column from the non-null fields."""
    values = F.array(*[value.cast("string") for value in fields.values()]).alias(
        "value"
    )
    return F.filter(
        F.arrays_zip(F.lit(list(fields)).alias("name"), values),
        lambda field: F.isnotnull(field["value"]),
    )


def _split_message(message: bytes) -> tuple[str, HeaderFields, int]:
    """Return the start line, header fields and body offset of a WARC record or HTTP message."""
    header_end = _HEADER_END_PATTERN.search(message)
    start_line, _, rest = (
        message[: header_end.start()].decode(errors="replace").partition("\n")
    )
    return (
        start_line.strip(),
        [
            (name, " ".join(value.split()))
            for name, value in _HEADER_FIELD_PATTERN.findall(rest)
        ],
        header_end.end(),
    )


def _headers_to_dict(fields: HeaderFields) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _batch_records(records: Iterable[WarcRecord]) -> Iterator[pa.RecordBatch]:
    header_type = pa.struct({"name": pa.string(), "value": pa.string()})
    record_type = pa.struct({"headers": pa.list_(header_type), "block": pa.binary()})
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record[1]) + 500
        if batch_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(batch, record_type))
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(batch, record_type))


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
    """Reassemble records from file fragments, appending to each block until it reaches its declared length."""
    delimiter = (_RECORD_END + _RECORD_START).encode()
    current_split, fields, block, length = None, [], bytearray(), 0

    def finalize_record() -> WarcRecord:
        if len(block) < length and not current_split["ends_file"]:
            raise ValueError(
                f"{current_split['path']} was split inside a record; compress it, and it is read whole"
            )
        return fields, bytes(block[:length])

    for batch in batches:
        for split, fragment in zip(
            batch["split"].to_pylist(), map(pa.BinaryScalar.as_py, batch["piece"])
        ):
            if split == current_split and len(block) < length:
                block += delimiter + fragment
                continue
            if current_split is not None:
                yield finalize_record()
            _, fields, body_offset = _split_message(fragment)
            current_split, block, length = (
                split,
                bytearray(fragment[body_offset:]),
                _parse_content_length(_headers_to_dict(fields)),
            )
            length = len(block) if length is None else length
    if current_split is not None:
        yield finalize_record()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from WARC files that are uncompressed, gzipped per file or gzipped per record.

    Files are streamed, so memory usage depends on the largest record rather than the file size. A record
    truncated by the end of its file keeps its partial block. Spark may split a large uncompressed file; if a
    split boundary falls inside a record containing a nested archive, the read fails with an error naming the file.
    """
    fragments = spark.read.text(
        path, lineSep=_RECORD_END + _RECORD_START, recursiveFileLookup=True
    )
    is_last_split = F.expr(
        "_metadata.file_block_start + _metadata.file_block_length >= _metadata.file_size AS ends_file"
    )
    split = F.struct(
        F.col("_metadata.file_path").alias("path"),
        "_metadata.file_block_start",
        is_last_split,
    )
    with_split = fragments.select(
        split.alias("split"), F.col("value").cast("binary").alias("piece")
    )
    return with_split.mapInArrow(
        lambda batches: _batch_records(_reassemble_records(batches)), RECORD_SCHEMA
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the records into a new folder, one WARC 1.1 file per partition, with the true ``Content-Length``."""
    block = F.coalesce("block", F.lit(b""))
    fields = F.filter(
        "headers", lambda field: F.lower(field["name"]) != "content-length"
    )
    lines = F.transform(
        fields,
        lambda field: F.translate(
            F.concat_ws(": ", field["name"], field["value"]), "\r\n", "  "
        ),
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        lines,
        F.format_string("Content-Length: %d", F.length(block)),
    )
    serialized = F.concat(
        header.cast("binary"), F.lit(_RECORD_END.encode()), block
    ).cast("string")
    create_writer(records.select(serialized), "text").options(
        lineSep=_RECORD_END, compression=compression
    ).save(path)


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches the data, or None if it is missing or unsupported."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while (size_line := _CHUNK_SIZE_PATTERN.match(body, position)) and (
        size := int(size_line[1], 16)
    ):
        chunks.append(body[size_line.end() : size_line.end() + size])
        position = size_line.end() + size
    return b"".join(chunks) if size_line or chunks else body


def _decompress(payload: bytes, encoding: str) -> tuple[bytes, bool]:
    """Return the decompressed body, concatenating all gzip members, and whether the last member is complete."""
    if encoding in ("", "identity") or not payload:
        return payload, True
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    has_header = payload[:1] in (b"\x1f", b"\x78")
    body, position = bytearray(), 0
    while True:
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        while not decompressor.eof and (
            chunk := payload[position : position + _INFLATE_BYTES]
        ):
            body += decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)
            if len(body) > MAX_BODY_BYTES:
                raise ValueError(
                    f"the body unfolds to more than {MAX_BODY_BYTES} bytes"
                )
        if not payload.startswith(_GZIP_MAGIC, position):
            return bytes(body), decompressor.eof


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body using its BOM, the HTTP charset or a charset declared near its start, falling back to UTF-8."""
    if body.startswith((codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode(
            "utf-8-sig" if body.startswith(codecs.BOM_UTF8) else "utf-16", "replace"
        )
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _extract_page_metadata(page: Page) -> dict:
    metas, links = [], []
    for tag, text in page.tags:
        if tag == "meta":
            metas.append(parse_attributes(text))
        elif tag in _LINK_ATTRIBUTES and (
            url := parse_attributes(text).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
    return {"Head": {"Title": page.title, "Metas": metas}, "Links": links}


def _parse_http_response(
    block: bytes, declared_digest: str | None
) -> tuple[dict, str | None]:
    """Return an HTTP response's metadata and, for HTML or plain text, its visible text."""
    status_line, fields, body_offset = _split_message(block)
    if not status_line.startswith("HTTP/"):
        return {"Problem": "not an HTTP response"}, None
    headers = _headers_to_dict(fields)
    raw_body = block[body_offset:]
    payload = (
        _decode_chunked(raw_body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else raw_body
    )
    metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), status_line.split(None, 2))
        ),
        "Headers": fields,
        "Entity-Length": len(payload),
        "Entity-Digest": compute_digest(payload),
    }
    # Crawlers differ in whether they compute the digest before or after decoding chunked transfer encoding.
    metadata["Stated-Digest-Agrees"] = (
        declared_digest == metadata["Entity-Digest"]
        or _verify_digest(declared_digest, payload)
        or _verify_digest(declared_digest, raw_body)
    )
    content_type = headers.get("content-type", HTML_TYPES[0])
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return metadata, None
    try:
        for encoding in reversed(
            headers.get("content-encoding", "").lower().split(",")
        ):
            payload, is_complete = _decompress(payload, encoding.strip())
            if not is_complete:
                metadata["Problem"] = "the compressed body is cut off"
        text = _decode_body(payload, content_type)
    except (ValueError, zlib.error) as error:
        return {**metadata, "Problem": str(error)}, None
    if media_type == "text/plain":
        return metadata, text
    page = parse_page(text)
    lines = [page.title, *(block.text for block in page.blocks)]
    return {**metadata, "HTML-Metadata": _extract_page_metadata(page)}, "\n".join(
        filter(None, lines)
    )


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def derive_response_records(fields: HeaderFields, block: bytes) -> Iterator[WarcRecord]:
    """Yield a metadata record for a response, followed by a conversion record if it has text."""
    headers = _headers_to_dict(fields)
    if headers.get("warc-type", "").lower() != "response":
        return
    http_metadata, text = _parse_http_response(
        block, headers.get("warc-payload-digest")
    )
    uri = headers.get("warc-target-uri")
    date = headers.get("warc-date")
    digest = compute_digest(block)
    declared_digest = headers.get("warc-block-digest")
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Truncated": len(block) < (_parse_content_length(headers) or 0),
        "Block-Digest": digest,
        "Stated-Digest-Agrees": declared_digest == digest
        or _verify_digest(declared_digest, block),
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": fields,
            "Payload-Metadata": payload_metadata,
        }
    }
    source_id = headers.get("warc-record-id") or _make_record_id(
        f"{uri} {date} {digest}"
    )
    metadata_id = _make_record_id(f"metadata {source_id} {digest}")

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> WarcRecord:
        data = content.encode(errors="replace")
        record_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Refers-To-Block-Digest": declared_digest or digest,
            "WARC-Refers-To-Payload-Digest": headers.get("warc-payload-digest")
            or http_metadata.get("Entity-Digest"),
            "WARC-Block-Digest": compute_digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        return [field for field in record_headers.items() if field[1] is not None], data

    conversion_id = (
        None if text is None else _make_record_id(f"conversion {source_id} {digest}")
    )
    yield build_record(
        "metadata", metadata_id, "application/json", json.dumps(envelope), conversion_id
    )
    if text is not None:
        yield build_record(
            "conversion", conversion_id, "text/plain; charset=utf-8", text
        )


def _derive_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
    for batch in batches:
        names, values = (
            column.to_numpy(zero_copy_only=False)
            for column in batch["headers"].flatten().flatten()
        )
        fields = zip(names, values)
        for header_count, block in zip(
            batch["headers"].value_lengths().to_pylist(), batch["block"]
        ):
            yield from derive_response_records(
                [next(fields) for _ in range(header_count)], block.as_py() or b""
            )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record for each response, plus a ``conversion`` record for HTML or plain text.

    Both reference the response by ID and copy its URI, date and digests; the metadata record also references
    the conversion record. The metadata is JSON containing all of the source's WARC and HTTP headers in order,
    the digest verification results, and the page's title, meta tags and links. The conversion holds all visible text.

    Other record types and records with null headers are skipped. A null, truncated or unparseable block still
    produces a metadata record that reports the problem. A response without an ID is assigned one. IDs are
    derived deterministically from the source, so reruns and duplicate rows produce identical records.
    Ignores other columns and does not shuffle.
    """
    valid_headers = F.filter(
        "headers",
        lambda field: F.isnotnull(field["name"]) & F.isnotnull(field["value"]),
    )
    sources = records.filter(F.isnotnull("headers")).select(
        valid_headers.alias("headers"), "block"
    )
    return sources.mapInArrow(
        lambda batches: _batch_records(_derive_from_batches(batches)), RECORD_SCHEMA
    )
