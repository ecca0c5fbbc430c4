"""CLI tests using synthetic crawl data."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import column
from trailmark.llm.__main__ import main
from trailmark.llm.warc import read_warc, with_header_columns

SAMPLE_HTML = "<nav><a href=/>Home</a></nav><article><p>Three plain words</p></article><footer>Imprint</footer>"


def test_derive_writes_conversion_and_metadata_records(spark, tmp_path):
    http_response = f"HTTP/1.1 200 OK\r\n\r\n{SAMPLE_HTML}"
    record = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(http_response)}\r\n\r\n{http_response}\r\n\r\n"
    (tmp_path / "crawl.warc").write_bytes(record.encode())
    main(
        [
            "derive",
            "--archives",
            str(tmp_path / "crawl.warc"),
            "--output",
            str(tmp_path / "derived"),
        ]
    )
    derived_df = with_header_columns(read_warc(spark, str(tmp_path / "derived")))
    assert column(derived_df, "record_type") == ["conversion", "metadata"]


def test_extract_output_is_valid_input_for_token_counts(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "html": [SAMPLE_HTML]}), tmp_path / "pages.parquet"
    )
    main(
        [
            "extract",
            "--pages",
            str(tmp_path / "pages.parquet"),
            "--output",
            str(tmp_path / "documents.parquet"),
        ]
    )
    main(
        ["token-counts", "--data", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert column(spark.read.parquet(str(tmp_path / "counts")), "n_tokens") == [3]
