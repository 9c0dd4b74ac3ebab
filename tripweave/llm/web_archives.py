"""Convert a crawl from ARC to WARC files, and read WARC files into a DataFrame.

Files may be uncompressed or gzipped, and each is streamed record by record within a single task.
Conversion takes two passes to shuffle digests rather than payloads: the first finds responses with
duplicate payloads, and the second writes the output.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import IO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.arc import read_arc
from tripweave.llm.arrays import BATCH_BYTES, Batches, map_batches
from tripweave.llm.warc import WarcRecord, convert_arc_record, read_warc
from tripweave.operators.joins import lookup_join
from tripweave.storage import files, task_files
from tripweave.storage.scratch import materialize, materialize_with_count

_CORRUPTION_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_ROWS_PER_BATCH = 4096

# Maps output columns to WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "address": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Write `<name>.warc.gz` under `target` for each `.arc` or `.arc.gz` file under `source`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first response by `precedence`
    keeps its payload, and the rest become revisit records. `precedence` may reference `url`,
    `date` and `http_head`; ties are broken by archive name and record index.

    Return one row per file with `archive`, `n_records`, `n_revisits` and `problem`. A corrupt file
    is converted up to the first error, which is reported in `problem`. Empty files are skipped.
    `target` must be new or empty. The output is byte-for-byte deterministic.
    """
    if files.glob_paths(spark, f"{target}/*"):
        raise FileExistsError(f"{target} is not empty")
    source, target = files.full_uri(spark, source), files.make_folder(spark, target)
    archive_col = F.substring(
        "path", len(source.rstrip("/")) + 2, F.length("path")
    ).alias("archive")
    arc_files = _list_files(spark, source, "*.{arc,arc.gz}").select("path", archive_col)
    archives, n_archives = materialize_with_count(arc_files)
    revisits = _find_revisits(_read_responses(arc_files), precedence, min_revisit_bytes)

    def convert_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for row_index in range(len(batch)):
                [file_info] = batch.slice(row_index, 1).to_pylist()
                yield [
                    [value] for value in _convert_file(target, gzip_level, **file_info)
                ]

    tasks = archives.join(revisits, "archive", "left").repartition(max(n_archives, 1))
    report_schema = "archive string, n_records long, n_revisits long, problem string"
    return materialize(map_batches(tasks, convert_partition, report_schema))


def read_warc_files(
    spark: SparkSession, source: str, with_payload: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `source`, returning one row per record.

    Columns are the file's `path`, the main WARC fields (null if missing), `http_head`,
    `payload_bytes` and, if `with_payload` is set, `payload` (empty for revisit records). Lengths
    and block digests are validated, and a corrupt record fails the job.
    """

    def read_rows(path: str) -> Iterator[tuple[tuple, int]]:
        with _open_archive(path) as stream:
            try:
                for fields, head, payload in read_warc(stream):
                    values = map(fields.get, _FIELD_COLUMNS.values())
                    row = (path, *values, head.decode("latin-1"), len(payload))
                    yield (
                        ((*row, payload), len(payload))
                        if with_payload
                        else (row, len(head))
                    )
            except _CORRUPTION_ERRORS as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    columns = [f"{name} string" for name in ("path", *_FIELD_COLUMNS, "http_head")]
    columns += (
        ["payload_bytes long", "payload binary"]
        if with_payload
        else ["payload_bytes long"]
    )
    return map_batches(
        _list_files(spark, source, "*.{warc,warc.gz}"),
        lambda batches: _batch_rows(
            r for b in batches for p in b["path"] for r in read_rows(p.as_py())
        ),
        ", ".join(columns),
    )


def _list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """List each file's `path`, in partitions balanced by file size, without reading contents."""
    reader = spark.read.format("binaryFile")
    return reader.load(
        directory, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


@contextmanager
def _open_archive(path: str) -> Iterator[IO[bytes]]:
    with task_files.open_file(path) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def _iter_converted_records(
    path: str, archive: str
) -> Iterator[tuple[int, WarcRecord]]:
    with _open_archive(path) as stream:
        for index, record in enumerate(read_arc(stream)):
            yield index, convert_arc_record(record, archive, index)


def _read_responses(archives: DataFrame) -> DataFrame:
    def read_rows(path: str, archive: str) -> Iterator[tuple[tuple, int]]:
        # Safe to suppress: the second pass hits the same error and reports it.
        with suppress(*_CORRUPTION_ERRORS):
            for index, (fields, head, payload) in _iter_converted_records(
                path, archive
            ):
                if fields["WARC-Type"] == "response":
                    field_names = ("Record-ID", "Target-URI", "Date", "Payload-Digest")
                    values = [fields[f"WARC-{name}"] for name in field_names]
                    yield (
                        archive,
                        index,
                        *values,
                        head.decode("latin-1"),
                        len(payload),
                    ), len(head)

    return map_batches(
        archives,
        lambda batches: _batch_rows(
            r for b in batches for f in b.to_pylist() for r in read_rows(**f)
        ),
        "archive string, number long, record_id string, url string, date string, digest string, "
        "http_head string, payload_bytes long",
    )


def _find_revisits(
    responses: DataFrame, precedence: Column | str, min_bytes: int
) -> DataFrame:
    """Return `revisits` per archive: each duplicate's index and its original's ID, URL and date."""
    sort_key = F.struct(precedence, "archive", "number").alias("place")
    candidates = materialize(
        responses.filter(F.col("payload_bytes") >= min_bytes).select(
            "digest",
            "payload_bytes",
            sort_key,
            F.struct("record_id", "url", "date").alias("name"),
        )
    )
    dedup_keys = ["digest", "payload_bytes"]
    originals = candidates.groupBy(*dedup_keys).agg(
        F.min_by("name", "place").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        candidates, originals.filter("copies > 1"), dedup_keys
    ).filter("name <> original")
    revisits_col = F.collect_list(F.struct("place.number", "original")).alias(
        "revisits"
    )
    return duplicates.groupBy("place.archive").agg(revisits_col)


def _convert_file(
    target: str, gzip_level: int, archive: str, path: str, revisits: list[dict] | None
) -> tuple:
    """Write one WARC file, with a gzip member for each record so that readers can seek to it."""
    originals = {revisit["number"]: revisit["original"] for revisit in revisits or []}
    n_records, error_message = 0, None
    with task_files.atomic_write(f"{target}/{archive}.warc.gz") as sink:
        try:
            for index, record in _iter_converted_records(path, archive):
                if index in originals:
                    record = record.as_revisit(**originals[index])
                sink.write(
                    zlib.compress(record.to_bytes(), gzip_level, _GZIP_WINDOW_BITS)
                )
                n_records += 1
        except _CORRUPTION_ERRORS as error:
            error_message = str(error)
    return archive, n_records, len(originals), error_message


def _batch_rows(sized_rows: Iterable[tuple[tuple, int]]) -> Iterator[list]:
    """Group (row, size in bytes) pairs into columnar batches bounded by size and row count."""
    rows, batch_bytes = [], 0
    for row, row_bytes in sized_rows:
        rows.append(row)
        batch_bytes += row_bytes
        if batch_bytes >= BATCH_BYTES or len(rows) == _ROWS_PER_BATCH:
            yield list(zip(*rows))
            rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))
