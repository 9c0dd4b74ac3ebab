"""Pure-Python reference implementations of the archive jobs, processing archives sequentially."""

from __future__ import annotations

import copy
import csv
import io
import math
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise

from tripweave.functions.csv_text import NULL_MARKERS
from tripweave.schemas import FEED_COLUMNS, FEED_TABLES

ID_COLUMN_BY_TABLE = {
    "routes": "route_id",
    "stops": "stop_id",
    "trips": "trip_id",
    "stop_times": "trip_id",
}


@dataclass
class ArchiveMember:
    status: str
    header: list[str] | None = None
    rows: list[dict] = field(default_factory=list)
    dropped: int = 0
    faults: list[tuple] = field(default_factory=list)


class Archive:
    def __init__(self, row: tuple):
        self.id, self.feed, self.published, _, content = row
        self.zip = None
        if zipfile.is_zipfile(io.BytesIO(content)):
            self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.members = {table: self._read(table) for table in FEED_TABLES}

    def has(self, *tables: str) -> bool:
        return all(self.members[table].status == "loaded" for table in tables)

    def _read(self, table: str) -> ArchiveMember:
        if self.zip is None:
            return ArchiveMember("invalid_archive")
        if f"{table}.txt" not in self.zip.namelist():
            return ArchiveMember("absent")
        # Remove the CRC to skip checksum validation, so a corrupt member's header can still be read.
        entry = copy.copy(self.zip.getinfo(f"{table}.txt"))
        checksum = entry.CRC
        del entry.CRC
        content = self.zip.read(entry)
        text = content.decode("utf-8-sig", "replace")
        checksum_ok = zlib.crc32(content) == checksum
        *records, sentinel = filter(
            None, csv.reader(io.StringIO(text + "\nEND", newline=""))
        )
        header = records[0] if records and "\ufffd" not in "".join(records[0]) else None
        is_readable = (
            checksum_ok and header and sentinel == ["END"] and "\ufffd" not in text
        )
        if not is_readable or not set(header) & set(FEED_COLUMNS[table]):
            return ArchiveMember("malformed", header)
        member = ArchiveMember("loaded", header)
        for row_number, record in enumerate(records[1:], 1):
            raw_values = dict(reversed(list(zip(header, record + [""] * len(header)))))
            row = dict.fromkeys(FEED_COLUMNS[table])
            for column, data_type in FEED_COLUMNS[table].items():
                value = raw_values.get(column, "")
                if value in NULL_MARKERS:
                    member.faults.append((row_number, column, "null_word", value))
                elif value:
                    row[column] = _parse_value(value, data_type)
                    if row[column] is None:
                        member.faults.append((row_number, column, "bad_number", value))
                        member.status = "malformed"
            if set(row.values()) == {None}:
                member.dropped += 1
            else:
                member.rows.append(row)
        return member


def _parse_value(text: str, data_type: str) -> object:
    if data_type == "string":
        return text
    try:
        number = int(text) if data_type == "int" else float(text)
    except ValueError:
        return None
    in_range = (
        -(2**31) <= number < 2**31 if data_type == "int" else math.isfinite(number)
    )
    return number + 0 if in_range and set(text) <= set("0123456789+-.eE ") else None


def _nulls_last_key(values: tuple) -> list:
    return [(value is None, value) for value in values]


def _left_join(left_rows: list[dict], right_rows: list[dict], key: str) -> list[dict]:
    index = defaultdict(list)
    for right in right_rows:
        index[right[key]].append(right)
    index.pop(None, None)
    return [
        {**right, **left}
        for left in left_rows
        for right in index.get(left.get(key), [{}])
    ]


def _group_by(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(key) for key in keys)].append(row)
    return groups


def _count_distinct(rows: list[dict], key: str) -> int:
    return len({row.get(key) for row in rows} - {None})


def _stage_rows(table: str, rows: list[dict]) -> list[dict]:
    required_keys = (
        ["trip_id", "stop_id"] if table == "stop_times" else [ID_COLUMN_BY_TABLE[table]]
    )
    return [row for row in rows if all(row[key] is not None for key in required_keys)]


class ReferenceJobs:
    """Reference implementations whose public methods yield the corresponding job's expected rows."""

    def __init__(self, rows: list[tuple]):
        self.archives = sorted(
            map(Archive, rows), key=lambda a: (a.feed, a.published, a.id)
        )

    def _feeds(self, *tables: str):
        for feed, archives in groupby(self.archives, lambda archive: archive.feed):
            yield feed, [archive for archive in archives if archive.has(*tables)]

    def _load(self, archives: list[Archive]) -> tuple[dict, dict]:
        """Return each table's source archive after all loads and after the last successful load."""
        sources, last_successful_sources = {}, {}
        for archive in archives:
            for table, member in archive.members.items():
                if member.status in ("malformed", "invalid_archive"):
                    break
                if member.status == "loaded":
                    sources[table] = archive
            else:
                last_successful_sources = dict(sources)
        return sources, last_successful_sources

    def _backfill(self, table: str):
        for feed, archives in self._feeds(table):
            for archive in archives:
                for row in archive.members[table].rows:
                    yield archive.id, feed, *row.values()

    def load_routes(self):
        return self._backfill("routes")

    def load_stops(self):
        return self._backfill("stops")

    def load_trips(self):
        return self._backfill("trips")

    def load_stop_times(self):
        return self._backfill("stop_times")

    def feed_full_refresh(self):
        for feed, archives in self._feeds():
            sources, _ = self._load(archives)
            for table in FEED_TABLES:
                latest = sources.get(table)
                yield feed, table, latest and latest.id, (
                    len(latest.members[table].rows) if latest else 0
                )

    def rows_by_week(self):
        """Yield the expected rows of `refresh_and_reclaim`."""

        def get_week_start(archive):
            return archive.published.date() - timedelta(
                archive.published.isoweekday() % 7
            )

        previous = {}
        for week in sorted(set(map(get_week_start, self.archives))):
            current = {}
            for feed, archives in self._feeds():
                sources, _ = self._load(
                    [a for a in archives if get_week_start(a) <= week]
                )
                current |= {
                    (feed, table): archive for table, archive in sources.items()
                }
            for table in FEED_TABLES:
                live = [a for (_, t), a in current.items() if t == table]
                reclaimed = [
                    a
                    for (f, t), a in previous.items()
                    if t == table and current[f, t] is not a
                ]
                counts = [
                    sum(len(a.members[table].rows) for a in x)
                    for x in (live, reclaimed, live)
                ]
                yield week, table, *counts
            previous = current

    def weekly_refresh(self):
        for feed, archives in self._feeds():
            _, sources = self._load(archives)
            tables = defaultdict(
                list, {t: _stage_rows(t, a.members[t].rows) for t, a in sources.items()}
            )
            rows = _left_join(tables["routes"], tables["trips"], "route_id")
            rows = _left_join(rows, tables["stop_times"], "trip_id")
            groups = _group_by(
                rows, "route_short_name", "route_long_name", "route_type"
            )
            for group_key, group in groups.items():
                trip_count = _count_distinct(group, "trip_id")
                event_count = sum("stop_id" in row for row in group)
                mean = trip_count and (Decimal(event_count) / trip_count).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                mean = float(mean) if trip_count else None
                yield feed, *group_key, trip_count, _count_distinct(
                    group, "stop_id"
                ), event_count, mean

    def stream_feed_refresh(self):
        for feed, archives in self._feeds(*FEED_TABLES):
            for latest in archives[-1:]:
                rows = _stage_rows("stop_times", latest.members["stop_times"].rows)
                rows = _left_join(rows, latest.members["trips"].rows, "trip_id")
                rows = _left_join(rows, latest.members["routes"].rows, "route_id")
                for group_key, group in _group_by(
                    rows, "route_short_name", "route_long_name"
                ).items():
                    counts = _count_distinct(group, "stop_id"), _count_distinct(
                        group, "trip_id"
                    )
                    yield feed, latest.id, *group_key, *counts

    def archive_load_log(self):
        for archive in self.archives:
            aborted = False
            for table, member in archive.members.items():
                status = "not_reached" if aborted else member.status
                counts = (
                    (len(member.rows), member.dropped)
                    if status == "loaded"
                    else (None, None)
                )
                yield archive.id, archive.feed, table, status, *counts
                aborted |= status == "malformed"

    def validated_publish(self):
        required_columns = {
            "routes": ["route_short_name", "route_long_name"],
            "stops": ["stop_name", "stop_lat", "stop_lon"],
            "trips": ["route_id"],
            "stop_times": ["stop_sequence"],
        }

        def is_valid(archive: Archive, table: str) -> bool:
            rows = _stage_rows(table, archive.members[table].rows)
            is_unique = table == "stop_times" or _count_distinct(
                rows, ID_COLUMN_BY_TABLE[table]
            ) == len(rows)
            is_complete = all(
                row[column] is not None
                for row in rows
                for column in required_columns[table]
            )
            return archive.has(table) and is_unique and is_complete

        for feed, archives in self._feeds():
            valid = [
                a for a in archives if all(is_valid(a, table) for table in FEED_TABLES)
            ]
            rows = (
                _stage_rows("stop_times", valid[-1].members["stop_times"].rows)
                if valid
                else []
            )
            published_id = valid[-1].id if valid else None
            yield feed, published_id, len(valid), len(archives) - len(valid), len(rows)

    def archive_members(self):
        expected_files = [f"{table}.txt" for table in FEED_TABLES]
        for archive in self.archives:
            for name in set(archive.zip.namelist() if archive.zip else []) or [None]:
                size = name and archive.zip.getinfo(name).file_size
                yield archive.id, archive.feed, bool(
                    archive.zip
                ), name, size, name in expected_files

    def archive_header_drift(self):
        previous_headers = {}
        for archive in self.archives:
            for table, member in archive.members.items():
                if member.header:
                    expected = set(FEED_COLUMNS[table])
                    actual = set(member.header)
                    previous_header = previous_headers.get((archive.feed, table))
                    drift = sorted(expected - actual), sorted(actual - expected)
                    changed = previous_header and previous_header != member.header
                    yield archive.id, archive.feed, f"{table}.txt", *drift, changed
                    previous_headers[archive.feed, table] = member.header

    def load_value_faults(self):
        for archive in self.archives:
            for table, member in archive.members.items():
                yield from (
                    (archive.id, f"{table}.txt", *fault) for fault in member.faults
                )

    def release_diff(self):
        for table, key in ID_COLUMN_BY_TABLE.items():
            for feed, archives in self._feeds(table):
                for previous, current in pairwise(archives):
                    old, new = (
                        _group_by(a.members[table].rows, key)
                        for a in (previous, current)
                    )
                    for record_key in (set(old) | set(new)) - {(None,)}:
                        old_rows, new_rows = (
                            {tuple(r.values()) for r in groups[record_key]}
                            for groups in (old, new)
                        )
                        if old_rows != new_rows:
                            change_type = (
                                "changed"
                                if old_rows and new_rows
                                else "added" if new_rows else "removed"
                            )
                            yield feed, current.id, previous.id, table, *record_key, change_type

    def release_volume_alerts(self):
        for table in FEED_TABLES:
            for feed, archives in self._feeds(table):
                for previous, current in pairwise(archives):
                    old_count, new_count = (
                        len(a.members[table].rows) for a in (previous, current)
                    )
                    if abs(new_count - old_count) > old_count / 4:
                        pct_change = (
                            100 * (new_count - old_count) / old_count
                            if old_count
                            else None
                        )
                        yield feed, current.id, previous.id, table, new_count, old_count, pct_change

    def _least(self, archive: Archive, table: str) -> dict[str, tuple]:
        """Deduplicate by ID, keeping the smallest tuple of non-key values (nulls last)."""
        key = ID_COLUMN_BY_TABLE[table]
        groups = _group_by(_stage_rows(table, archive.members[table].rows), key)
        return {
            record_id: min(
                (tuple(v for k, v in r.items() if k != key) for r in rows),
                key=_nulls_last_key,
            )
            for (record_id,), rows in groups.items()
        }

    def stop_history(self):
        for feed, archives in self._feeds("stops"):
            snapshots = [self._least(archive, "stops") for archive in archives]
            publish_times = [archive.published for archive in archives] + [None]
            for stop_id in set().union(*snapshots):
                start = version = 0
                for attributes, run in groupby(
                    snapshot.get(stop_id) for snapshot in snapshots
                ):
                    end = start + len(list(run))
                    if attributes:
                        version += 1
                        yield feed, stop_id, version, *attributes, publish_times[
                            start
                        ], publish_times[end]
                    start = end

    def trip_catalog_upsert(self):
        for feed, archives in self._feeds("trips"):
            history_by_trip = defaultdict(list)
            for archive in archives:
                for trip_id, values in self._least(archive, "trips").items():
                    history_by_trip[trip_id].append((archive, values))
            for trip_id, history in history_by_trip.items():
                (first, _), (last, values) = history[0], history[-1]
                is_active = last is archives[-1]
                yield feed, trip_id, *values, first.published, last.published, len(
                    history
                ), is_active

    def route_service_trend(self):
        for feed, archives in self._feeds("trips", "stop_times"):
            route_snapshots = []
            for archive in archives:
                trips = _stage_rows("trips", archive.members["trips"].rows)
                rows = _left_join(trips, archive.members["stop_times"].rows, "trip_id")
                route_snapshots.append(_group_by(rows, "route_id"))
            for route_key in set().union(*route_snapshots) - {(None,)}:
                previous_trips = None
                for archive, groups in zip(archives, route_snapshots):
                    trips, stops = (
                        _count_distinct(groups[route_key], key)
                        for key in ("trip_id", "stop_id")
                    )
                    trip_delta = (
                        None if previous_trips is None else trips - previous_trips
                    )
                    yield feed, archive.id, *route_key, trips, stops, trip_delta
                    previous_trips = trips
