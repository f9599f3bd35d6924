"""Read and write DataFrames as folders of ``.warc.gz`` files. Tasks stream whole files on any PyArrow file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, regexp_extract, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from greenhorn.llm.batches import SLICE_BYTES, slice_batches
from greenhorn.llm.exact_dedup import duplicate_groups
from greenhorn.llm.joins import broadcast_if_few
from greenhorn.llm.warc.records import (
    DamagedArchive,
    WarcRecord,
    gzip_member,
    labelled_digest,
    read_records,
)
from greenhorn.sources.folders import Location
from greenhorn.sources.scratch import Scratch

SUFFIX = ".warc.gz"
BUFFER_BYTES = 1 << 20
# The standard WARC profile for revisits with an identical payload, and the target URI for pages without a URL.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
PAGE_RECORD_ID = "<urn:page:{}>"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write ``page_id``, ``url`` and ``html`` rows to ``folder``, one new archive per task. Return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response, and the others as revisit records with only HTTP headers. Null HTML is treated as empty. A null or
    empty URL becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. Duplicate rows
    produce duplicate records. A page with a null id is written as a response with a content-derived id. Empty input
    writes no records. Each page is a single record regardless of size, and is written in linear time.

    Each file is renamed to its final name only once complete, and a retried task writes to the same final name.
    """
    spark = pages_df.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    path_prefix = f"{target.file_system.makeQualified(target.hadoop_path).toString()}/pages-{uuid.uuid4().hex[:12]}"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        task = TaskContext.get()
        fs, path = _resolve_file_system(
            f"{path_prefix}-{task.partitionId():06d}{SUFFIX}"
        )
        temp_path = f"{path}.{task.taskAttemptId()}.open"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as archive:
            for record_count, page in enumerate(chain([first_row], rows), 1):
                archive.write(
                    _build_page_record(**page, date=date, level=compression_level)
                )
        fs.move(temp_path, path)
        yield pa.record_batch({"records": [record_count]})

    with Scratch(spark) as scratch:
        counts_df = _deduplicate_payloads(
            pages_df, min_revisit_bytes, scratch
        ).mapInArrow(write_partition, "records long")
        return counts_df.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, *, strict: bool = True
) -> DataFrame:
    """Read the archives in ``folder`` into one row per record, verifying framing and digests.

    Returns the ``RECORD_SCHEMA`` columns, plus ``page_id`` and ``refers_to_page`` for records written by this module.
    A revisit has a null ``payload`` and reports the size and digest declared for the original. A corrupt record raises
    :class:`DamagedArchive`, or yields a row with ``problem`` set if ``strict`` is false.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, path = _resolve_file_system(archive_path)
            with fs.open_input_stream(
                path, compression=None, buffer_size=BUFFER_BYTES
            ) as archive:
                for record in read_records(archive):
                    if strict and record.problem:
                        raise DamagedArchive(
                            f"{archive_path} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(archive_path, record))
                    buffered_bytes += (
                        len(record.payload or b"")
                        + sum(map(len, record.headers.values()))
                        + len(archive_path)
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
        .select("path")
    )
    page_id_columns = {
        name: regexp_extract(
            source_column, PAGE_RECORD_ID.format(r"(-?\d+)"), 1
        ).try_cast("long")
        for name, source_column in (
            ("page_id", "record_id"),
            ("refers_to_page", "refers_to"),
        )
    }
    return paths_df.mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    ).withColumns(page_id_columns)


def _deduplicate_payloads(
    pages_df: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each page with its ``payload`` and, for duplicates, the id of the ``original`` page."""
    html = coalesce(col("html").cast("string"), lit(""))
    texts_df = pages_df.select(
        col("page_id").cast("long").alias("doc_id"),
        col("url").cast("string"),
        html.alias("text"),
    )
    groups_df = duplicate_groups(
        texts_df.where(octet_length("text") >= min_bytes), scratch, compare_texts=False
    )
    revisits_df = broadcast_if_few(
        groups_df.where(~col("kept"))
        .select("doc_id", "text_sha256", "keep_id")
        .distinct()
    )
    joined_df = texts_df.withColumn("text_sha256", sha2("text", 256)).join(
        revisits_df, ["doc_id", "text_sha256"], "left"
    )
    payloads_df = joined_df.select(
        "doc_id", "url", col("text").cast("binary"), "keep_id"
    )
    return payloads_df.toDF("page_id", "url", "payload", "original")


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    *,
    date: str,
    level: int,
) -> bytes:
    digest = labelled_digest(payload)
    target_uri = INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or DEFAULT_TARGET_URI
    )
    if page_id is None:
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {digest}').urn}>"
    else:
        record_id = PAGE_RECORD_ID.format(page_id)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return gzip_member(headers, http_headers + payload, level)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": PAGE_RECORD_ID.format(original),
    }
    return gzip_member(headers, http_headers, level)


def _record_to_row(archive_path: str, record: WarcRecord) -> dict:
    length_match = re.fullmatch(
        "[0-9]{1,18}", record.http_headers.get("content-length", "")
    )
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "date": record.headers.get("warc-date"),
        "content_type": (record.http_headers or record.headers).get("content-type"),
        "payload_digest": record.headers.get("warc-payload-digest"),
        "payload_bytes": (
            length_match and int(length_match[0])
            if record.payload is None
            else len(record.payload)
        ),
        "payload": record.payload,
        "problem": record.problem,
    }


def _resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path. Hadoop paths are not URI-escaped, so quote first."""
    return FileSystem.from_uri(quote(hadoop_path, safe=":/@"))
