"""Test WARC write/read round trips and corruption detection."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from greenhorn.llm import queries
from greenhorn.llm.warc import read_archives, write_archives
from greenhorn.llm.warc.records import gzip_member, read_records
from tests.llm.texts import assert_same_rows, prose

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def resource(content: bytes) -> bytes:
    return gzip_member({"WARC-Type": "resource"}, content, 1)


def corrupt_record(member: bytes, old: bytes, new: bytes) -> bytes:
    """Corrupt a gzipped record by replacing ``old`` with ``new`` in its decompressed bytes."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trips_edge_case_pages(spark, table, tmp_path):
    long_text = prose(1, 300_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\x00"
    pages = [
        (3, "http://a.example/", "same"),
        (-1, "http://b.example/ x\r\nWARC-Type: other", "same"),
        (4, None, None),
        (5, "", ""),
        (6, "http://例.example/", warc_like_text),
        (6, "http://例.example/", warc_like_text),
        (7, "u", long_text),
        (8, "u", long_text),
        (None, "u", "same"),
    ]
    archive_dir = str(tmp_path / "with space & 100%")
    assert write_archives(table(pages, PAGES_SCHEMA), archive_dir) == len(pages)
    records_df = read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "url",
        "record_type",
        "refers_to_page",
        "string(payload)",
        "payload_bytes",
        "payload_digest",
    )
    expected = [
        (3, "http://a.example/", -1, "same"),
        (-1, "http://b.example/%20x%0D%0AWARC-Type:%20other", None, "same"),
        (4, "about:blank", None, ""),
        (5, "about:blank", 4, ""),
        *[(6, "http://例.example/", None, warc_like_text)] * 2,
        (7, "u", None, long_text),
        (8, "u", 7, long_text),
        (None, "u", None, "same"),
    ]

    def build_expected_row(page_id, url, original_id, html):
        record_type, payload = (
            ("response", html) if original_id is None else ("revisit", None)
        )
        return (
            page_id,
            url,
            record_type,
            original_id,
            payload,
            len(html.encode()),
            f"sha1:{digest(html)}",
        )

    assert_same_rows(records_df, [build_expected_row(*row) for row in expected])


def test_small_payloads_are_not_deduplicated(spark, table, tmp_path):
    pages = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abé"), (4, "u", "abé")]
    write_archives(table(pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=4)
    references_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "refers_to_page"
    )
    assert_same_rows(references_df, [(1, None), (2, None), (3, None), (4, 3)])


def test_each_record_can_be_decompressed_from_its_offset(spark, table, tmp_path):
    write_archives(
        table([(n, "u", prose(n, 900)) for n in range(40)], PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
    )
    (archive,) = tmp_path.iterdir()
    for row in read_archives(spark, str(tmp_path)).collect():
        prefix = gzip.open(io.BytesIO(archive.read_bytes()[row.offset :])).read(200)
        assert prefix.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in prefix


def test_reads_records_across_buffer_boundaries():
    contents = [
        random.Random(size).randbytes(size)
        for size in [0, 1, *range(16_150, 16_450, 3), 3_000_000]
    ]
    records = list(read_records(io.BytesIO(b"".join(map(resource, contents)))))
    assert [(record.payload, record.problem) for record in records] == [
        (content, None) for content in contents
    ]


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"middle", b"muddle", "does not match its digest"),
        (b"Content-Length: 6", b"Content-Length: 5", "does not end where"),
        (b"Content-Length: 6", b"Content-Length: 7", "does not end where"),
        (b"Content-Length: 6", b"Content-Length: six", "no valid Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (
            b"WARC-Type: resource",
            b"WARC-Payload-Digest: sha1:AAAA",
            "payload does not match",
        ),
    ],
)
def test_reader_continues_after_corrupt_record(old, new, problem):
    archive = (
        resource(b"first")
        + corrupt_record(resource(b"middle"), old, new)
        + resource(b"last")
    )
    first, middle, last = read_records(io.BytesIO(archive))
    assert (first.payload, middle.payload, last.payload) == (b"first", None, b"last")
    assert problem in middle.problem


def test_truncated_archive_raises_if_strict_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-5]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()
    lenient_df = read_archives(spark, str(tmp_path), strict=False).selectExpr(
        "string(payload)", "problem IS NULL"
    )
    assert_same_rows(lenient_df, [("whole", True), (None, False)])


def test_empty_input_writes_no_records(spark, table, tmp_path):
    assert write_archives(table([], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_warc_round_trip_on_sample_data(spark, sample_dir, sample_sql):
    pages = sample_sql(
        "SELECT page_id, html, nullif(min(page_id) OVER (PARTITION BY html), page_id) FROM pages"
    )
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for page_id, html, original_id in pages
    ]
    assert_same_rows(queries.warc_round_trip(spark, sample_dir), expected)
