"""Convert ARC records to WARC 1.1, and serialize and parse WARC records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import IO, NamedTuple

from tripweave.llm.arc import DESCRIPTION_SCHEME, ArcRecord, read_exactly

# Constants defined by the WARC specification.
_HTTP_RESPONSE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"

_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
_UNKNOWN_ADDRESSES = ("", "-", "0.0.0.0")


class WarcRecord(NamedTuple):
    """WARC header fields and a content block: an optional HTTP `head`, then the `payload`."""

    fields: dict[str, str]
    head: bytes
    payload: bytes

    def to_bytes(self) -> bytes:
        block = self.head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END])

    def as_revisit(self, record_id: str, url: str, date: str) -> WarcRecord:
        """Return a revisit record that omits the payload and references the original record."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(self.fields | revisit_fields, self.head, b"")


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, prefixed with `sha1:`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def convert_arc_record(
    record: ArcRecord, archive: str, record_index: int
) -> WarcRecord:
    """Convert the ARC record at `record_index` in the file named `archive` to a WARC record.

    The file description becomes `warcinfo`, an HTTP message a `response`, and anything else a
    `resource`. The record ID is deterministic, so repeated conversions produce the same output.
    """
    record_type = "resource"
    content_type = _escape_control_chars(record.content_type)
    head = b""
    if record.url.startswith(DESCRIPTION_SCHEME):
        record_type = "warcinfo"
    elif record.block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = _HTTP_RESPONSE
        head = _extract_http_head(record.block)
    payload = record.block[len(head) :]
    date = f"{record.date.isoformat()}Z"
    payload_digest = digest(payload)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{archive}#{record_index} {date} {payload_digest}"
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
    }
    if record_type != "warcinfo":
        fields["WARC-Target-URI"] = _escape_control_chars(record.url).replace(
            " ", "%20"
        )
        fields["WARC-Payload-Digest"] = payload_digest
        if record.address not in _UNKNOWN_ADDRESSES:
            fields["WARC-IP-Address"] = record.address
    fields["Content-Type"] = (
        content_type if "/" in content_type else "application/octet-stream"
    )
    return WarcRecord(fields, head, payload)


def read_warc(stream: IO[bytes]) -> Iterator[WarcRecord]:
    """Yield WARC records with lowercase field names. Raise ValueError on a corrupt record."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a version")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record declares no length")
        block = read_exactly(stream, int(fields["content-length"]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("a record does not end at its declared length")
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != digest(block):
            raise ValueError("a block does not match its digest")
        is_http = fields.get("content-type", "").startswith("application/http")
        head = _extract_http_head(block) if is_http else b""
        yield WarcRecord(fields, head, block[len(head) :])


def _read_fields(stream: IO[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _extract_http_head(message: bytes) -> bytes:
    match = _HTTP_HEAD_END.search(message)
    return message[: match.end()] if match else message


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
