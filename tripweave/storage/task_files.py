"""File I/O for tasks that read or write formats with no Spark data source."""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 16
_FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ms": pa.int64(), "length": pa.int64()}
)


class StorageError(Exception):
    """A file could not be read. Unlike corrupt data, this fails the task so Spark retries it."""


class _StoredFile(io.BufferedReader):
    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


def _file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, whose path is not percent-encoded."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri.removeprefix("file:")
    root, path = re.fullmatch(
        r"(\w+://[^/]*)(.*)", re.sub(r"\As3a:", "s3:", uri)
    ).groups()
    fs, base_path = pafs.FileSystem.from_uri(root)
    return fs, base_path.rstrip("/") + path


def list_files(uri: str, suffix: str) -> pa.Table:
    """List the `path`, `modified_ms` and `length` of files at or below `uri` ending in `suffix`.

    Includes empty files. Like Spark, skips files and folders starting with a dot or an underscore.
    """
    fs, root = _file_system(uri)
    file_infos = [fs.get_file_info(root)]
    if not file_infos[0].is_file:
        file_infos = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    files_by_path = {
        file.path.removeprefix(root): file for file in file_infos if file.is_file
    }
    rows = [
        {
            "path": uri + relative_path,
            "modified_ms": file.mtime_ns // 1_000_000,
            "length": file.size,
        }
        for relative_path, file in files_by_path.items()
        if file.path.endswith(suffix) and not re.search("/[._]", relative_path)
    ]
    return pa.Table.from_pylist(rows, _FILE_LISTING_SCHEMA)


def open_file(uri: str) -> io.BufferedReader:
    """Open the file as a seekable binary stream."""
    fs, path = _file_system(uri)
    return _StoredFile(fs.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def atomic_write(uri: str) -> Iterator[IO[bytes]]:
    """Write to a temporary file and move it to `uri` on success, so task retries are safe."""
    fs, path = _file_system(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    fs.move(temp_path, path)
