"""Reader for ARC, the web crawl format that preceded WARC.

A record consists of a header line, a block of the declared length, and a line feed. The first
record has a `filedesc:` URL and gives the version, which determines the subsequent header fields:

    1: URL, address, date, content type, length
    2: URL, address, date, content type, result code, checksum, location, offset, file name, length
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import IO, NamedTuple

DESCRIPTION_SCHEME = "filedesc:"

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_COMMON_HEADER_PATTERN = rb"(?P<url>.*?) (?P<address>\S*) (?P<date>(?:19|20)\d\d[01]\d[0-3]\d{1,10}) (?P<type>.*)"
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_HEADER_PATTERN + rb" (?P<length>\d+)"),
    b"2": re.compile(_COMMON_HEADER_PATTERN + rb" \S+ \S+ \S+ \S+ \S+ (?P<length>\d+)"),
}

_READ_CHUNK_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    url: str
    address: str
    date: datetime
    content_type: str
    block: bytes


def read_arc(stream: IO[bytes]) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files. Raise ValueError on corrupt input."""
    version = None
    for line in stream:
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        declared_length = line.rpartition(b" ")[2]
        if not declared_length.isdigit():
            raise ValueError("a header line declares no length")
        block = read_exactly(stream, int(declared_length))
        if line.startswith(DESCRIPTION_SCHEME.encode()):
            version = block.partition(b" ")[0]
        elif stream.read(1) not in b"\r\n":
            raise ValueError("a record does not end at its declared length")
        if version not in _HEADER_PATTERNS:
            raise ValueError("the file names no known version")
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if not header:
            raise ValueError(
                f"a header line lacks the fields of version {version.decode()}"
            )
        url, address, content_type = map(
            _decode_field, header.group("url", "address", "type")
        )
        yield ArcRecord(
            url, address, _parse_date(header["date"].decode()), content_type, block
        )


def read_exactly(stream: IO[bytes], length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise ValueError("a record is shorter than its declared length")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _decode_field(field: bytes) -> str:
    """Decode a header field, percent-encoding any bytes that are not valid UTF-8."""
    text = field.decode(errors="surrogateescape")
    return re.sub(
        "[\udc80-\udcff]", lambda match: f"%{ord(match[0]) - 0xDC00:02X}", text
    )


def _parse_date(digits: str) -> datetime:
    """Parse a UTC YYYYMMDDhhmmss timestamp, padding a truncated time and ignoring fractions."""
    return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
