"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 64 << 20


class DamagedArchive(ValueError):
    """An archive breaks the format, or a record does not match its digest."""


@dataclass
class WarcRecord:
    """A record that starts at byte ``offset`` of its archive. Header names are lower-cased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` in WARC digest header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member, adding the block's digest and length to the ``headers``."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE]),
        level,
        GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of an archive in order, holding one in memory at a time.

    A record with invalid framing or a digest mismatch has ``problem`` set, and reading resumes at the next member.
    If the gzip stream itself is corrupt or truncated, a final record reports the error.
    """
    reader = _GzipMemberReader(stream)
    while reader.advance():
        record = WarcRecord(reader.offset)
        try:
            try:
                _populate_record(record, reader)
            except DamagedArchive as error:
                record.payload, record.problem = None, str(error)
                reader.skip_rest()
        except (zlib.error, EOFError) as error:
            yield WarcRecord(
                record.offset,
                record.headers,
                problem=f"unreadable from here on: {error}",
            )
            return
        yield record


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially, inflating only the bytes requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending, self._bytes_read = b"", 0
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    @property
    def offset(self) -> int:
        """The number of compressed bytes consumed so far."""
        return self._bytes_read - len(self._pending)

    def advance(self) -> bool:
        """Start the next member. Return ``False`` at the end of the stream."""
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        return self._refill()

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, or fewer if it ends first."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            if not self._refill():
                raise EOFError("the archive ends inside a record")
            chunks.append(
                self._inflater.decompress(self._pending, min(size, 64 * READ_BYTES))
            )
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_rest(self) -> None:
        """Skip to the end of the current member."""
        while self.read(READ_BYTES):
            pass

    def _refill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(READ_BYTES)
            self._bytes_read += len(self._pending)
        return bool(self._pending)


def _populate_record(record: WarcRecord, reader: _GzipMemberReader) -> None:
    buffer = reader.read(READ_BYTES)
    while (
        BLANK_LINE not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := reader.read(len(buffer)))
    ):
        buffer += chunk
    raw_headers, separator, body = buffer.partition(BLANK_LINE)
    if not (raw_headers.startswith(b"WARC/") and separator):
        raise DamagedArchive("no WARC header")
    record.headers = _parse_headers(raw_headers)

    length_header = record.headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length_header):
        raise DamagedArchive("no valid Content-Length")
    length = int(length_header)
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise DamagedArchive("the record does not end where Content-Length says")

    record.payload = block = body[:length]
    _verify_digest(record.headers.get("warc-block-digest"), block, "block")
    is_http = record.headers.get("content-type", "").startswith("application/http")
    if is_http and (boundary := END_OF_HTTP_HEADERS.search(block)):
        record.http_headers, record.payload = (
            _parse_headers(block[: boundary.start()]),
            block[boundary.end() :],
        )
    if record.headers.get("warc-type") == "revisit":
        record.payload = None
    elif (
        "warc-truncated" not in record.headers
        and "warc-segment-number" not in record.headers
    ):
        _verify_digest(
            record.headers.get("warc-payload-digest"), record.payload, "payload"
        )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(expected_digest: str | None, content: bytes, part_name: str) -> None:
    """Verify ``content`` against a digest of the form ``algorithm:value``, with a base32 or hex value."""
    if expected_digest is None:
        return
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise DamagedArchive(f"the {part_name} digest uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if value.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise DamagedArchive(f"the {part_name} does not match its digest")
