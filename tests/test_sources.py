import csv
import io
import math
import random
import zipfile
from datetime import datetime
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.messy import make_zip
from tests.support import assert_same_rows, read_table
from tripweave.functions.csv_text import NULL_MARKERS
from tripweave.plans.jobs import archive_load_log
from tripweave.quality.jobs import archive_header_drift, archive_members
from tripweave.schemas import FEED_COLUMNS, FEED_TABLES, SCHEMAS
from tripweave.sources import zip_io
from tripweave.sources.archives import (
    read_records,
    slot_columns,
    unpack,
    read_zip_files,
)
from tripweave.sources.dataset import Dataset
from tripweave.sources.export import export_feed, import_feed
from tripweave.sources.synthetic import generate_synthetic_feed
from tripweave.storage import task_files


def parse_reference_csv(text: str) -> list[list[str]] | None:
    """Parse records with Python's CSV reader, returning None if a quote is unclosed."""
    *records, last_record = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""))
    )
    return records if last_record == ["END"] else None


def make_archive_df(spark, *members):
    timestamp = datetime(2026, 1, 1)
    row = (1, "feed", timestamp, timestamp, make_zip(*members))
    return spark.createDataFrame([row], SCHEMAS["feed_archives"])


@settings(max_examples=1000, database=None, deadline=None)
@given(
    st.text('aé,"\r\n ', max_size=30), st.integers(1, 8), st.sampled_from([1, 4, 1000])
)
def test_record_boundaries_match_csv_reader_at_any_length(
    text, block_bytes, long_record_bytes
):
    blocks = zip_io.iter_record_blocks(io.BytesIO(text.encode()), block_bytes)
    with mock.patch.object(zip_io, "_LONG_RECORD_BYTES", long_record_bytes):
        if parse_reference_csv(text) is None:
            with pytest.raises(ValueError, match="never closed"):
                list(blocks)
        else:
            parsed = [
                parse_reference_csv(record.decode())
                for block in blocks
                for record in block.to_pylist()
            ]
            assert parsed == [[record] for record in parse_reference_csv(text)]


def test_long_record_loads_unless_quote_is_unclosed(spark):
    long_value = "x,\n" * (zip_io._LONG_RECORD_BYTES * 3 // 4)
    stops = f'stop_id,note\nS1,"{long_value}"\nS2,\n'
    trips = f'trip_id\n"{long_value}'
    unpacked = unpack(
        make_archive_df(spark, ("stops.txt", stops), ("trips.txt", trips))
    )
    assert_same_rows(unpacked.rows("stops").select("stop_id"), [("S1",), ("S2",)])
    assert unpacked.members.filter("table_name = 'trips'").first().status == "malformed"


def test_oversized_well_formed_record_raises(monkeypatch):
    monkeypatch.setattr(zip_io, "_LONG_RECORD_BYTES", 100)
    monkeypatch.setattr(zip_io, "_MAX_VALUE_BYTES", 1000)
    content = make_zip(("stops.txt", "stop_id\n" + "x" * 2000))
    archives = pa.RecordBatch.from_pydict(
        {"archive_id": [1], "content": [content], "path": [None]}
    )
    with pytest.raises(zip_io.RecordTooLargeError, match="2000 bytes"):
        list(zip_io.read_blocks([archives], {"stops": "stops.txt"}, block_bytes=64))


def test_header_is_read_despite_corrupt_body_at_any_file_size(spark, tmp_path):
    for feed, record_count in {"tiny": 0, "small": 5, "large": 700_000}.items():
        # Deliberately corrupt the last record after the checksum has been computed.
        valid_zip = make_zip(
            ("stops.txt", "stop_id,zone\n" + "S1\n" * record_count + "last")
        )
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "feed.zip").write_bytes(valid_zip.replace(b"last", b"lost"))
    drift = archive_header_drift(spark, str(tmp_path)).select(
        "feed_id", "extra_columns"
    )
    assert_same_rows(drift, [(feed, ["zone"]) for feed in ("tiny", "small", "large")])


def test_empty_file_is_invalid_archive(spark, tmp_path):
    (tmp_path / "failed download.zip").touch()
    assert [row.is_zip for row in archive_members(spark, str(tmp_path)).collect()] == [
        False
    ]
    log = archive_load_log(spark, str(tmp_path))
    assert_same_rows(log.select("status"), [("invalid_archive",)] * 4)
    with pytest.raises(ValueError, match="damaged"):
        import_feed(spark, str(tmp_path))


@settings(max_examples=500, database=None, deadline=None)
@given(st.dictionaries(st.integers(0, 126), st.integers(0, 255), max_size=4))
def test_reader_tolerates_arbitrary_zip_corruption(byte_overrides):
    # Overwrite some bytes of a synthetic 127-byte archive.
    valid_zip = make_zip(("stops.txt", "stop_id\nS1\n"))
    content = bytes(
        byte_overrides.get(offset, byte) for offset, byte in enumerate(valid_zip)
    )
    archives = pa.RecordBatch.from_pydict(
        {"archive_id": [1], "content": [content], "path": [None]}
    )
    assert list(zip_io.list_entries([archives]))
    assert list(zip_io.read_blocks([archives], {"stops": "stops.txt"}, block_bytes=64))


def test_fields_match_csv_reader_across_blocks(spark):
    rng = random.Random(4)
    # Mix quotes, delimiters and line breaks at random, then add one very long field.
    random_lines = (
        "".join(rng.choices('ab,,"""\n\\ é\0\u2028', k=12)) for _ in range(3000)
    )
    lines = [line for line in random_lines if parse_reference_csv(line)] + [
        '"' + 'x""' * 40_000 + '",end'
    ]
    body = "\r\n".join(lines)
    archive = make_archive_df(
        spark, ("trips.txt", ",".join(FEED_COLUMNS["trips"]) + "\n" + body)
    )
    records = read_records(archive, ["trips"], block_bytes=512).select(
        "record_number", *slot_columns()
    )
    expected = [
        (n, *(record + [None] * 5)[:5])
        for n, record in enumerate(parse_reference_csv(body), 1)
    ]
    assert_same_rows(records, expected)


def test_invalid_number_in_last_block_rejects_entire_member(spark):
    valid_csv = "stop_id,stop_sequence\n" + "S1,1\n" * 500
    archive = make_archive_df(
        spark,
        ("stop_times.txt", valid_csv + "S1,1.0\n"),
        ("stops.txt", valid_csv + ",7"),
    )
    unpacked = unpack(archive, block_bytes=64)
    statuses = dict(unpacked.members.select("table_name", "status").collect())
    assert [statuses[table] for table in FEED_TABLES] == [
        "absent",
        "ok",
        "absent",
        "malformed",
    ]
    assert (unpacked.rows("stop_times").count(), unpacked.rows("stops").count()) == (
        0,
        500,
    )


def test_zip_files_of_any_size_are_read_by_path(spark, tmp_path):
    stop_counts = {"small": 3, "50% larger": 900}
    contents = {
        feed: make_zip(("stops.txt", "stop_id\n" + "S1\n" * n))
        for feed, n in stop_counts.items()
    }
    for feed, content in {**contents, "no zip": b"x" * 2000, "_hidden": b""}.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "feed.zip").write_bytes(content)
    archives = read_zip_files(spark, str(tmp_path))
    assert "content" not in archives.columns
    assert_same_rows(
        unpack(archives, ["stops"]).members.select("feed_id", "status", "rows_kept"),
        [
            ("small", "ok", 3),
            ("50% larger", "ok", 900),
            ("no zip", "invalid_archive", 0),
        ],
    )


def test_storage_error_is_not_treated_as_corrupt_archive(monkeypatch):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    fake_fs = SimpleNamespace(
        open_input_file=lambda path: FailingStream(make_zip(("stops.txt", "")))
    )
    monkeypatch.setattr(task_files, "_file_system", lambda uri: (fake_fs, uri))
    archives = pa.RecordBatch.from_pydict(
        {"archive_id": [1], "content": [None], "path": ["a.zip"]}
    )
    with pytest.raises(task_files.StorageError):
        list(zip_io.read_blocks([archives], {"stops": "stops.txt"}, block_bytes=64))


def test_multipart_export_round_trips_values(spark, mixed, tmp_path):
    feed = {
        table: df.repartition(2) for table, df in Dataset(spark, mixed).feed().items()
    }
    assert export_feed(feed, str(tmp_path / "a feed")) == 8
    reloaded = import_feed(spark, str(tmp_path / "a feed"))

    def normalize_nulls(value):
        becomes_null = value in ("", *NULL_MARKERS) or (
            isinstance(value, float) and not math.isfinite(value)
        )
        return None if becomes_null else value

    for table in FEED_TABLES:
        rows = [
            tuple(map(normalize_nulls, row[:-1]))
            for row in read_table(mixed, f"raw_{table}")
        ]
        assert_same_rows(reloaded[table], [row for row in rows if set(row) != {None}])
    latitudes = {normalize_nulls(row[2]) for row in read_table(mixed, "raw_stops")}
    assert {row.stop_lat for row in reloaded["stops"].collect()} == latitudes


def test_export_writes_all_members_and_never_overwrites(spark, tmp_path):
    feed = {
        table: df.coalesce(1)
        for table, df in generate_synthetic_feed(spark, stops=0).items()
    }
    assert export_feed(feed, str(tmp_path)) == 4
    line_counts = {}
    for path in tmp_path.glob("*.zip"):
        with zipfile.ZipFile(path) as archive:
            line_counts |= {
                name: archive.read(name).count(b"\n") for name in archive.namelist()
            }
    assert line_counts == {
        "routes.txt": 11,
        "stops.txt": 1,
        "trips.txt": 101,
        "stop_times.txt": 1001,
    }
    with pytest.raises(FileExistsError):
        export_feed(feed, str(tmp_path))
    (tmp_path / "cut.zip").write_bytes(path.read_bytes()[:100])
    with pytest.raises(ValueError, match="damaged"):
        import_feed(spark, str(tmp_path))
