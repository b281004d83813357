"""Parse and serialize WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
READ_CHUNK_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated record."""


class WarcRecord(NamedTuple):
    """A record's raw header, its fields keyed by lowercase name, and its content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record as it appears in an archive."""
        return self.head + self.block + HEADER_TERMINATOR


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase Base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is ``None``."""
    return (
        _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + HEADER_TERMINATOR
    )


def format_http_header(content_length: int) -> bytes:
    """Serialize the status line and headers of a 200 response for an HTML page."""
    return _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": content_length},
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line. Folded lines are joined; duplicate names keep the last value."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def split_response(record: WarcRecord) -> tuple[dict[str, str], bytes]:
    """Split a record into HTTP headers and payload. For a non-HTTP record, the entire block is the payload."""
    if not record.fields.get("content-type", "").startswith("application/http"):
        return {}, record.block
    header, _, payload = record.block.partition(HEADER_TERMINATOR)
    return parse_header_fields(header), payload


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a decompressed stream, holding one in memory at a time."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with its version")
        header = bytearray(line)
        while line.rstrip(b"\r\n"):
            header += (line := stream.readline(MAX_HEADER_BYTES))
            if not line or len(header) > MAX_HEADER_BYTES:
                raise CorruptArchiveError("a header does not end")
        fields = parse_header_fields(header)
        if (
            not (length := fields.get("content-length", "")).isdecimal()
            or len(length) > 20
        ):
            raise CorruptArchiveError("a record has no valid length")
        yield WarcRecord(bytes(header), fields, _read_exactly(stream, int(length)))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in chunks, so that a corrupt length cannot allocate more memory than the stream holds."""
    chunks = []
    while size:
        if not (chunk := stream.read(min(size, READ_CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut off")
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
