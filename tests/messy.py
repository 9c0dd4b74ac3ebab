"""Small test tables with a high rate of nulls, duplicates, conflicts and extreme values.

All data is synthetic, including the deliberately corrupt archives.
"""

from __future__ import annotations

import csv
import io
import math
import random
import warnings
import zipfile
from datetime import date, datetime, timedelta

from tests.support import format_time
from tripweave.schemas import FEED_COLUMNS

NAMES = [
    "Main",
    "main",
    " Main ",
    'A, "B"',
    "l\nf",
    "cr\r\nlf",
    "c:\\x",
    "é😀",
    "",
    "NA",
    None,
]
ROUTES = ["R1", "R2", "R3", "R4", "r1", "R1 ", "", None]
STOPS = [*[f"S{i}" for i in range(14)], "S1 ", "", None]
TRIPS = [*[f"T{i}" for i in range(30)], "", None]
SERVICES = ["WKD", "WKD", "WKD", "DAILY", "SAT", "nowhere", None]
EDGE_CASE_TIMES = [
    "99:59:59",
    "25:00:00",
    "0:00:00",
    "8:00:00\n",
    " 8:00:00",
    "8:60:00",
    "",
    None,
    None,
]
SEQUENCES = [*range(-1, 9), -(2**31), 2**31 - 1, None]
DATES = [
    date(2026, 2, 9),
    date(2026, 2, 10),
    date(2026, 2, 10),
    date(2026, 2, 17),
    None,
]
DELAYS = [-61, -60, 0, 45, 300, 301, 400, 700, 900, 1200, 2**31 - 1, -(2**31), None]
RELATIONSHIPS = [*["SCHEDULED"] * 8, None, "SKIPPED", "CANCELED", "canceled"]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def random_stop_time(sequence: int | None) -> str | None:
        time_str = format_time(
            8 * 3600 + 60 * (3 * ((sequence or 0) % 10) + rng.randrange(12))
        )
        return (
            choice(EDGE_CASE_TIMES)
            if rng.random() < 0.25
            else choice([time_str, f"0{time_str}"])
        )

    def random_coordinate(centre: float) -> float | None:
        edge_cases = [None, 0.0, -0.0, math.nan, math.inf, 1e-300, 44.5, -80.0]
        return (
            choice(edge_cases)
            if rng.random() < 0.2
            else centre + rng.uniform(-0.001, 0.001)
        )

    def random_trip_update(update_id: int) -> tuple:
        reported_at = datetime(2026, 2, 10, 23) + timedelta(
            minutes=15 * rng.randrange(90), microseconds=choice([0, 0, 1])
        )
        received_at = reported_at + timedelta(
            seconds=choice([-5, 2, 300, 300.000001, 90_000])
        )
        trip_stop_key = (
            choice(TRIPS[-12:]),
            choice(DATES),
            choice(STOPS[-6:]),
            choice(SEQUENCES),
        )
        vehicle_id = choice([*"ABCDEFGH", "", None])
        return (
            update_id,
            *trip_stop_key,
            vehicle_id,
            choice(RELATIONSHIPS),
            choice(DELAYS),
            reported_at,
            received_at,
        )

    sequences = [choice(SEQUENCES) for _ in range(400)]
    stop_times = [
        (
            choice(TRIPS),
            random_stop_time(n),
            random_stop_time(n),
            choice([*STOPS, "lost"]),
            n,
        )
        for n in sequences
    ]
    duplicate_trip_stop_times = [
        (f"twin{n}", "07:00:00"[n % 2 :], "x", "S1", n) for n in range(3)
    ]
    base_tables = {
        "raw_routes": [
            (
                choice(ROUTES[1:]),
                choice(NAMES),
                choice(NAMES),
                choice(NAMES),
                choice(["3", "03", "6", None]),
            )
            for _ in range(12)
        ],
        "raw_stops": [
            (
                choice(STOPS),
                choice(NAMES),
                random_coordinate(43.5),
                random_coordinate(-79.5),
            )
            for _ in range(40)
        ]
        + [(None, "null", math.nan, None)],
        "raw_trips": [
            (
                choice(ROUTES),
                choice(SERVICES),
                choice(TRIPS),
                choice(NAMES),
                choice(["0", "1", "2", None]),
            )
            for _ in range(60)
        ]
        + [("R2", "WKD", row[0], None, "0") for row in duplicate_trip_stop_times],
        "raw_stop_times": stop_times + duplicate_trip_stop_times,
        "service_calendar": [
            ("nowhere", *"1111111", date(2026, 3, 1), date(2026, 2, 1))
        ],
        "service_exceptions": [("SAT", date(2026, 2, 6), "1"), (None, None, "1")],
        "trip_updates": [random_trip_update(update_id) for update_id in range(700)],
    }
    with_duplicates = {
        name: rows + rng.choices(rows, k=len(rows) // 5)
        for name, rows in base_tables.items()
    }
    for name in ("raw_stops", "raw_trips"):
        with_duplicates[name] += base_tables[name][:1] * 7
    return {
        **with_duplicates,
        "corridor_updates": with_duplicates["trip_updates"],
        "feed_archives": archives(),
    }


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def archives() -> list[tuple]:
    """Generate eight releases for each of twelve small feeds, received out of publication order."""
    rng = random.Random(11)
    contents = [_random_feed_archive(rng) for _ in range(88)] + _edge_case_archives()
    rows = []
    for archive_id, content in enumerate(contents):
        published_at = datetime(2026, 1, 4) + timedelta(weeks=rng.randrange(7))
        received_at = published_at + timedelta(days=rng.randrange(30))
        rows.append(
            (archive_id, f"feed/{archive_id // 8}", published_at, received_at, content)
        )
    non_zip_row = (
        len(rows),
        "",
        datetime(2026, 1, 4),
        datetime(2026, 1, 4),
        b"<html>busy</html>",
    )
    return [*rows, non_zip_row]


def _random_feed_archive(rng: random.Random) -> bytes:
    is_clean = rng.random() < 0.5
    column_values = {
        "route_id": ["R1", "R2", "R3"],
        "stop_id": ["S1", "S2", "S3"],
        "trip_id": ["T1", "T2", "T3"],
        "stop_lat": ["43.5", "43.50", " +4.35e1 "],
        "stop_lon": ["0", "-0.0", "0.", ".0", "-79"],
        "stop_sequence": ["1", " +01 ", "2"],
    }
    members = []
    for table, columns in FEED_COLUMNS.items():
        header = rng.sample(
            [*columns, "extra"], len(columns) + (1 if is_clean else rng.randrange(2))
        )
        records = []
        for key_index in rng.sample(range(3), rng.choice([0, 2, 3, 3, 3])):
            record = {
                name: rng.choice(column_values.get(name, ['A, "B"\nC']))
                for name in header
            }
            record |= {
                name: column_values[name][key_index]
                for name in header
                if name in list(column_values)[:3]
            }
            records.append(list(record.values()))
            if not is_clean:
                records.append(
                    [rng.choice([v, v, "", "NULL"]) for v in record.values()]
                )
        csv_buffer = io.StringIO()
        csv.writer(csv_buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [header, *records]
        )
        corruption_draw = rng.random()
        if corruption_draw > 0.08:
            members.append(
                (
                    f"{table}.txt",
                    csv_buffer.getvalue() + ('"open' if corruption_draw > 0.93 else ""),
                )
            )
    return make_zip(*members)


def _edge_case_archives() -> list[bytes]:
    valid_zip = make_zip(("stops.txt", "stop_id\nS1\n"), ("trips.txt", "trip_id\nT1\n"))
    return [
        b"",
        make_zip(),
        valid_zip[:-10],
        valid_zip.replace(b"S1", b"S2"),
        make_zip(
            ("x/", ""), ("x/stops.txt", "stop_id\nS9\n"), ("Stops.txt", "stop_id\nS9\n")
        ),
        make_zip(
            ("routes.txt", "route_id\nfirst\n"),
            (
                "routes.txt",
                '\ufeff"route_id",route_id,route_type\r\n\r\na,b,3,surplus\r\n""\r\n5" pipe',
            ),
            (
                "stops.txt",
                'stop_lat,stop_id\n"43,65",S1\n43.5d,NA \n1e999,n/a\nInfinity,\n \nnan',
            ),
            ("stop_times.txt", "stop_sequence\n1.0\n2147483648\n-2147483648\n１\n"),
        ),
        make_zip(
            ("routes.txt", ""),
            ("stops.txt", "other\n1\n"),
            ("trips.txt", b"trip_id\nNA\n\xff"),
        ),
        make_zip(
            ("stops.txt", "\n\nstop_id,stop_name\nS1\n \nS2,a\\\n"),
            ("trips.txt", b"\xfftrip_id\n"),
        ),
    ]
