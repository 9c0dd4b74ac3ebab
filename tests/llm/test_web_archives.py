"""Tests for ARC and WARC handling. All crawl files are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tripweave.llm.arc import read_arc
from tripweave.llm.warc import convert_arc_record, read_warc
from tripweave.llm.web_archives import convert_arc_files, read_warc_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *records) -> bytes:
    version_block = make_arc_record(
        version, "filedesc://crawl.arc", b"%d 0 test\nURL ...\n" % version
    )
    return version_block + b"".join(
        make_arc_record(version, *fields) for fields in records
    )


@given(
    st.sampled_from([1, 2]),
    st.lists(st.binary() | st.just(make_arc_file(1) + b"\r\n\r\nWARC/1.1\r\n")),
)
def test_conversion_preserves_arbitrary_payloads(version, payloads):
    content = make_arc_file(
        version,
        *[("http://example.org/", HTTP_HEADER + payload) for payload in payloads],
    )
    converted = [
        convert_arc_record(r, "a.arc", n)
        for n, r in enumerate(read_arc(io.BytesIO(content)))
    ]
    records = list(read_warc(io.BytesIO(b"".join(r.to_bytes() for r in converted))))
    assert [(r.head, r.payload) for r in records[1:]] == [
        (HTTP_HEADER, p) for p in payloads
    ]
    assert len({r.fields["warc-record-id"] for r in records}) == len(payloads) + 1


def test_parses_v1_and_v2_headers_with_spaces_in_fields():
    fields = (
        "http://example.org/a b 12345678",
        b"x",
        "200102030405",
        "text/html; charset=utf-8",
    )
    records = list(
        read_arc(io.BytesIO(make_arc_file(1, fields) + make_arc_file(2, fields)))
    )
    expected = (fields[0], "192.0.2.7", datetime(2001, 2, 3, 4, 5), fields[3], b"x")
    assert records[1] == records[3] == expected


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (make_arc_record(1, "http://example.org/", b"x"), "no known version"),
        (make_arc_file(3), "no known version"),
        (
            make_arc_file(2) + make_arc_record(1, "http://example.org/", b"x"),
            "fields of version 2",
        ),
        (make_arc_file(1, ("http://example.org/", b"12345"))[:-3], "shorter than"),
        (
            make_arc_file(1, ("http://example.org/", b"12345")).replace(
                b" 5\n", b" 3\n"
            ),
            "does not end",
        ),
        (make_arc_file(1) + b"stray text\n", "no length"),
    ],
)
def test_rejects_corrupt_arc_files(content, problem):
    with pytest.raises(ValueError, match=problem):
        list(read_arc(io.BytesIO(content)))


def test_rejects_warc_block_with_digest_mismatch():
    *_, record = read_arc(
        io.BytesIO(make_arc_file(1, ("http://example.org/", HTTP_HEADER + b"hello")))
    )
    content = (
        convert_arc_record(record, "a.arc", 1).to_bytes().replace(b"hello", b"jello")
    )
    with pytest.raises(ValueError, match="digest"):
        list(read_warc(io.BytesIO(content)))


def test_converts_crawl_with_revisit_records_across_files(cramped_spark, tmp_path):
    source = tmp_path / "old crawl"
    target = tmp_path / "new"
    large_payload = bytes(range(256)) * 20_000
    (source / "2001").mkdir(parents=True)
    duplicates = [
        (f"http://example.org/{n}", HTTP_HEADER + b"same", f"200{n % 3}0101000000")
        for n in range(90)
    ]
    edge_cases = [
        ("dns:example.org", b"same", "19990101000000", "text/dns"),
        ("http://e.org/ x", HTTP_HEADER),
    ]
    (source / "a.arc").write_bytes(make_arc_file(1, *duplicates[1:45], *edge_cases))
    (source / "2001" / "b.arc.gz").write_bytes(
        gzip.compress(make_arc_file(2, *duplicates[46::3], duplicates[46]))
    )
    (source / "cut.arc").write_bytes(
        make_arc_file(
            2, ("http://e.org/large", HTTP_HEADER + large_payload), duplicates[0]
        )[:-4]
    )
    (source / "empty.arc").touch()

    report_df = convert_arc_files(cramped_spark, str(source), str(target))
    assert sorted(map(tuple, report_df.collect())) == [
        ("2001/b.arc.gz", 17, 16, None),
        ("a.arc", 47, 43, None),
        ("cut.arc", 2, 0, "a record is shorter than its declared length"),
    ]
    rows = read_warc_files(cramped_spark, str(target)).collect()
    rows_by_url = {row.url: row for row in rows}
    original = rows_by_url["http://example.org/3"]
    assert (original.record_type, original.date) == ("response", "2000-01-01T00:00:00Z")
    assert (original.payload, original.address) == (b"same", "192.0.2.7")
    assert original.payload_digest[5:].encode() == base64.b32encode(
        hashlib.sha1(b"same").digest()
    )
    revisits = {
        (row.refers_to, row.payload_digest, row.payload_bytes, row.http_head)
        for row in rows
        if row.record_type == "revisit"
    }
    assert revisits == {
        (original.record_id, original.payload_digest, 0, HTTP_HEADER.decode())
    }
    assert rows_by_url["dns:example.org"].record_type == "resource"
    assert rows_by_url["http://e.org/%20x"].payload == b""
    assert rows_by_url["http://e.org/large"].payload == large_payload

    output_bytes = (target / "a.arc.warc.gz").read_bytes()
    first_member = zlib.decompressobj(31).decompress(output_bytes)
    assert [r.fields["warc-type"] for r in read_warc(io.BytesIO(first_member))] == [
        "warcinfo"
    ]
    convert_arc_files(cramped_spark, str(source), str(tmp_path / "again"))
    assert (tmp_path / "again" / "a.arc.warc.gz").read_bytes() == output_bytes
    with pytest.raises(FileExistsError):
        convert_arc_files(cramped_spark, str(source), str(target))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        make_arc_file(1, *[("http://example.org/", HTTP_HEADER + b"tiny")] * 2)
    )
    report_df = convert_arc_files(
        spark, str(tmp_path), str(tmp_path / "new"), min_revisit_bytes=5
    )
    assert report_df.first().n_revisits == 0


def test_directory_without_archives_returns_no_rows(spark, tmp_path):
    assert convert_arc_files(spark, str(tmp_path), str(tmp_path / "new")).count() == 0
    assert read_warc_files(spark, str(tmp_path / "new")).count() == 0
