"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500), one per gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 16
MAX_HEADER_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when a record is corrupt or malformed."""


@dataclass
class Record:
    """A WARC record read from one gzip member. Header names are lowercased."""

    offset: int
    size: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    error: str | None = None


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    """Serialize a start line and one line per header, terminated by a blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def compress_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into one gzip member, adding its length and block digest headers."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    record = serialize_headers("WARC/1.1", headers | block_headers) + block + BLANK_LINE
    return zlib.compress(record, level, GZIP_FRAMING)


class _GzipMemberReader:
    """Decompresses a stream on demand, one gzip member at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._inflater = zlib.decompressobj(GZIP_FRAMING)

    def position(self) -> int:
        return self._stream.tell() - len(self._pending)

    def start_next(self) -> bool:
        self._inflater = zlib.decompressobj(GZIP_FRAMING)
        self._pending = self._pending or self._stream.read(READ_BYTES)
        return bool(self._pending)

    def read(self, count: int) -> bytes:
        """Read the next ``count`` decompressed bytes, or fewer at the end of the member."""
        chunks = []
        while count > 0 and not self._inflater.eof:
            compressed = self._pending or self._stream.read(READ_BYTES)
            chunks.append(self._inflater.decompress(compressed, min(count, READ_BYTES)))
            self._pending = self._inflater.unused_data or self._inflater.unconsumed_tail
            if not compressed and not chunks[-1]:
                raise WarcError("the file ends inside a gzip member")
            count -= len(chunks[-1])
        return b"".join(chunks)

    def skip_damage(self, offset: int) -> None:
        """Resynchronize at the first gzip header after ``offset``."""
        self._stream.seek(offset + 1)
        buffer = b""
        while (index := buffer.find(GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(READ_BYTES)
        ):
            buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        self._pending = buffer[index:] if index >= 0 else b""


def read_records(
    stream: BinaryIO, max_header_bytes: float = MAX_HEADER_BYTES
) -> Iterator[Record]:
    """Yield the records of a seekable stream in order, holding one in memory at a time.

    A member with an invalid checksum, length or digest, or with headers exceeding the limit, yields
    a record with ``error`` set, and reading resumes at the next member.
    """
    members = _GzipMemberReader(stream)
    while members.start_next():
        record = Record(members.position())
        try:
            record.headers, block = _read_frame(members, max_header_bytes)
            record.http_headers, record.payload = _verify_and_parse_block(
                record.headers, block
            )
        except (WarcError, zlib.error) as error:
            record.error = str(error)
            members.skip_damage(record.offset)
        record.size = members.position() - record.offset
        yield record


def _read_frame(
    members: _GzipMemberReader, max_header_bytes: float
) -> tuple[dict[str, str], bytes]:
    buffer = b""
    while BLANK_LINE not in buffer:
        if len(buffer) > max_header_bytes or not (
            chunk := members.read(len(buffer) or READ_BYTES)
        ):
            raise WarcError("the record's headers do not end")
        buffer += chunk
    raw_headers, _, body = buffer.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = headers.get("content-length", "")
    if (
        not raw_headers.startswith(b"WARC/")
        or not length.isdecimal()
        or len(length) > 20
    ):
        raise WarcError("the record lacks its version line or its Content-Length")
    length = int(length)
    # Request one extra byte to reach the end of the member, which triggers gzip's CRC check.
    body += members.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise WarcError("the gzip member does not end where Content-Length says")
    return headers, body[:length]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _verify_and_parse_block(
    headers: dict[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
    _verify("block", block, headers.get("warc-block-digest"))
    # For revisit and truncated records, the digest refers to a payload the record does not contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify("payload", payload, headers.get("warc-payload-digest"))
    return _parse_headers(raw_http_headers), payload


def _verify(part: str, data: bytes, label: str | None) -> None:
    if label is None:
        return
    algorithm, _, expected = label.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        raise WarcError(f"unknown {part} digest {label}")
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    if expected not in (digest.hex(), base32, base32.rstrip("=")):
        raise WarcError(f"the {part} does not match its digest")
