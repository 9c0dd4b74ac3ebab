"""Executor-side zip readers and writers for `mapInArrow`.

Spark has no zip codec, so this is the only place where Python processes feed data. It only
decompresses members and splits them on record boundaries. Fields, nulls and numbers are parsed by
Spark expressions.
"""

from __future__ import annotations

import codecs
import io
import itertools
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

from tripweave.storage.task_files import atomic_write, open_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "feed_id": pa.string(),
        "is_zip": pa.bool_(),
        "member": pa.string(),
        "size_bytes": pa.int64(),
    }
)
BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "table_name": pa.string(),
        "problem": pa.string(),
        "header": pa.string(),
        "first_record": pa.int64(),
        "records": pa.list_(pa.string()),
    }
)

_NO_RECORDS = pa.array([], pa.string())

# Once a partial record exceeds this size, its full length is measured before buffering more.
_LONG_RECORD_BYTES = 1 << 24

# Neither Arrow nor Spark can hold a longer value.
_MAX_VALUE_BYTES = (1 << 31) - (1 << 10)

# A quote is special only at the start of a field. The last quoted field may be unterminated.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")(?:[^"]++|"")*+("|\Z)')

# Exceptions raised when reading a corrupt, encrypted or incorrectly encoded zip file.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class RecordTooLargeError(Exception):
    """A well-formed record is too large for a row. Unlike corrupt input, this fails the job."""


def _open_archives(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict, zipfile.ZipFile | None]]:
    """Each row's other columns, with its `content` or `path` opened, or None if that is no zip."""
    for row, content in zip(
        batch.drop_columns("content").to_pylist(), batch["content"]
    ):
        path = row.pop("path")
        with open_file(path) if path else io.BytesIO(content.as_py()) as file:
            try:
                archive = zipfile.ZipFile(file)
            except _CORRUPTION_ERRORS:
                archive = None
            yield row, archive


def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per archive and entry name, or a placeholder for an archive with no entries."""
    for batch in batches:
        entries = []
        for row, archive in _open_archives(batch):
            sizes = (
                {e.filename: e.file_size for e in archive.infolist()} if archive else {}
            )
            for name, size in sizes.items() or [(None, None)]:
                entries.append(
                    {**row, "is_zip": bool(archive), "member": name, "size_bytes": size}
                )
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def _find_quote_boundaries(text: bytes) -> np.ndarray:
    """Return the alternating start and end offsets of quoted spans."""
    byte_values = np.frombuffer(text, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    opening_offsets = quote_offsets[::2]
    preceding_bytes = byte_values[opening_offsets[opening_offsets > 0] - 1].tobytes()
    if not preceding_bytes.translate(None, delete=b',\r\n"'):
        return quote_offsets
    # At least one quote is a literal, as in `5" pipe`, so quotes cannot be paired by position.
    boundaries = []
    for match in _QUOTED_FIELD.finditer(text):
        boundaries += [match.start(), match.start(1)] if match[1] else [match.start()]
    return np.array(boundaries, np.int64)


def _split_complete_records(text: bytes) -> tuple[pa.BinaryArray, bytes]:
    """Split `text` into complete records and a remainder, dropping line endings and blank lines."""
    byte_values = np.frombuffer(text, np.uint8)
    line_breaks = np.flatnonzero(
        (byte_values == ord("\n")) | (byte_values == ord("\r"))
    )
    record_ends = line_breaks[
        np.searchsorted(_find_quote_boundaries(text), line_breaks) % 2 == 0
    ]
    # These offsets split the text into alternating records and line endings.
    offsets = np.zeros(2 * len(record_ends) + 1, np.int32)
    offsets[1::2], offsets[2::2] = record_ends, record_ends + 1
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    non_empty_indexes = 2 * np.flatnonzero(offsets[:-1:2] < record_ends)
    return segments.take(non_empty_indexes), text[offsets[-1] :]


def _shorten_partial_record(start: bytes) -> bytes:
    """Return a short prefix that produces the same parser state as the partial record `start`."""
    boundaries = _find_quote_boundaries(start)
    if len(boundaries) % 2:
        return b'"'
    if len(boundaries) and boundaries[-1] == len(start) - 1:
        return b'""'
    return b"," if start.endswith(b",") else b"x"


def _count_remaining_record_bytes(
    start: bytes, stream: IO[bytes], block_bytes: int
) -> int:
    """Count the remaining bytes of the record that begins with `start`, in constant memory."""
    position, bytes_scanned = stream.tell(), 0
    while True:
        start = _shorten_partial_record(start)
        chunk = stream.read(block_bytes)
        records, remainder = _split_complete_records(start + (chunk or b"\n"))
        if len(records):
            stream.seek(position)
            return bytes_scanned + len(records[0].as_buffer()) - len(start)
        if not chunk:
            raise ValueError("a quoted field is never closed")
        start = remainder
        bytes_scanned = bytes_scanned + len(chunk)


def iter_record_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[pa.BinaryArray]:
    """Yield non-empty blocks of records from a buffered, seekable CSV stream."""
    remainder = stream.read(len(codecs.BOM_UTF8))
    remainder = remainder.removeprefix(codecs.BOM_UTF8)
    read_size = block_bytes
    while True:
        chunk = stream.read(read_size)
        at_eof = len(chunk) < read_size
        records, remainder = _split_complete_records(
            remainder + chunk + b"\n" if at_eof else remainder + chunk
        )
        if len(records):
            yield records
        if at_eof:
            break
        read_size = max(block_bytes, len(remainder))
        if len(remainder) > _LONG_RECORD_BYTES:
            read_size = (
                _count_remaining_record_bytes(remainder, stream, block_bytes) + 1
            )
            if len(remainder) + read_size > _MAX_VALUE_BYTES:
                raise RecordTooLargeError(
                    f"a record has {len(remainder) + read_size - 1} bytes"
                )
    if remainder:
        raise ValueError("a quoted field is never closed")


def _read_header_block(
    archive: zipfile.ZipFile, member: str, block_bytes: int
) -> pa.BinaryArray:
    """Read a member's first block of records, tolerating corruption after the header."""
    with (
        suppress(zipfile.BadZipFile, zlib.error, EOFError),
        archive.open(member) as stream,
    ):
        return next(iter_record_blocks(stream, block_bytes), _NO_RECORDS)
    # A read that hits corrupt data returns nothing, so recover the preceding bytes one at a time.
    recovered = bytearray()
    with suppress(*_CORRUPTION_ERRORS), archive.open(member) as stream:
        stream.MIN_READ_SIZE = 1
        while byte := stream.read(1):
            recovered += byte
    return _split_complete_records(bytes(recovered).removeprefix(codecs.BOM_UTF8))[0]


def _first_record(records: pa.BinaryArray) -> str:
    if not len(records):
        raise ValueError("the member has no header")
    return records[0].as_py().decode()


def _iter_member_blocks(
    archive: zipfile.ZipFile | None, member: str, block_bytes: int, header_only: bool
) -> Iterator[dict]:
    """Yield at least one row for a member. A row with a `problem` invalidates the whole member."""
    if archive is None:
        yield {"problem": "invalid_archive"}
        return
    if member not in archive.namelist():
        yield {"problem": "absent"}
        return
    try:
        if header_only:
            yield {
                "header": _first_record(
                    _read_header_block(archive, member, block_bytes)
                )
            }
            return
        with archive.open(member) as stream:
            blocks = iter_record_blocks(stream, block_bytes)
            first_block = next(blocks, _NO_RECORDS)
            header, record_number = _first_record(first_block), 1
            for block in itertools.chain([first_block[1:]], blocks):
                # The cast fails unless the bytes are valid UTF-8.
                yield {
                    "header": header,
                    "first_record": record_number,
                    "records": block.cast(pa.string()),
                }
                record_number += len(block)
    except _CORRUPTION_ERRORS:
        yield {"problem": "malformed"}


def read_blocks(
    batches: Iterable[pa.RecordBatch],
    members: Mapping[str, str],
    block_bytes: int,
    header_only: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Stream the `members` (table name to file name) of each archive as blocks of records."""
    for batch in batches:
        pending, pending_bytes = [], 0
        for row, archive in _open_archives(batch):
            for table, member in members.items():
                for block in _iter_member_blocks(
                    archive, member, block_bytes, header_only
                ):
                    pending.append(
                        {**row, "table_name": table, "records": _NO_RECORDS, **block}
                    )
                    pending_bytes += pending[-1]["records"].get_total_buffer_size()
                    if pending_bytes >= block_bytes:
                        yield _blocks_to_batch(pending)
                        pending, pending_bytes = [], 0
        if pending:
            yield _blocks_to_batch(pending)


def _blocks_to_batch(blocks: list[dict]) -> pa.RecordBatch:
    """Combine blocks into one Arrow batch without converting each record to a Python object."""
    records = [block["records"] for block in blocks]
    list_array = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, records)]), pa.concat_arrays(records)
    )
    columns = {
        name: [block.get(name) for block in blocks] for name in BLOCK_SCHEMA.names
    }
    return pa.RecordBatch.from_pydict({**columns, "records": list_array}, BLOCK_SCHEMA)


def _iter_member_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate each batch's `line` values and yield one buffer per `member`."""
    for batch in batches:
        for member in batch["member"].unique():
            lines = batch["line"].filter(pc.equal(batch["member"], member))
            list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
            yield member.as_py(), pc.binary_join(list_array, pa.scalar("", lines.type))[
                0
            ].as_buffer()


def write_archive(
    batches: Iterable[pa.RecordBatch], folder_uri: str, headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's lines to one zip file. Each member's lines must be contiguous.

    The file is named after the partition ID and written atomically, so a retried task overwrites
    its own output.
    """
    chunks = _iter_member_text(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.zip"
    with (
        atomic_write(f"{folder_uri}/{file_name}") as sink,
        zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        for member, group in itertools.groupby(
            itertools.chain([first_chunk], chunks), lambda x: x[0]
        ):
            with archive.open(member, "w", force_zip64=True) as stream:
                stream.write(headers[member].encode())
                for _, text in group:
                    stream.write(text)
    yield pa.RecordBatch.from_pydict({"file_name": [file_name]})
