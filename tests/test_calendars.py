"""Tests for loading a zipped feed with its service calendars."""

from datetime import date

import pytest

from tests.messy import make_zip
from tests.support import assert_same_rows, read_table, collect_rows
from tripweave.plans.jobs import load_service_calendars
from tripweave.schemas import WEEKDAYS
from tripweave.sources.dataset import Dataset
from tripweave.sources.export import export_feed
from tripweave.timetable.jobs import daily_route_service

HEADER = f"service_id,{','.join(WEEKDAYS)},start_date,end_date\n"
MEMBERS = {
    "trips.txt": "route_id,service_id,trip_id\nR,WKD,T\nR,WKD,T\nR,WKD,idle\n",
    "stop_times.txt": "trip_id,stop_id,stop_sequence\nT,A,1\nT,B,2\nT,C,2\nT,NA,3\n",
    "calendar.txt": f"{HEADER}WKD,1,1,0,0,0,0,0,20260209,20260215\nWKD,1,1,1,1,1,1,1,20260209,\n",
    "calendar_dates.txt": "date,service_id,exception_type\n20260209,WKD,1\n20260210,WKD,2\n"
    "20260214,FAIR,1\n",
}
EXPECTED_SERVICES = [
    (date(2026, 2, 9), "WKD", False, 2, 2),
    (date(2026, 2, 14), "FAIR", True, 0, 0),
]


@pytest.fixture
def load(spark, tmp_path):
    """Return a feed loader that accepts archive member overrides. Pass None to omit a member."""

    def load_feed(**overrides):
        members = MEMBERS | {f"{name}.txt": text for name, text in overrides.items()}
        content = make_zip(
            *[(name, text) for name, text in members.items() if text is not None]
        )
        (tmp_path / "feed.zip").write_bytes(content)
        return load_service_calendars(
            spark, str(tmp_path / "feed.zip"), tmp_path / "out"
        )

    return load_feed


def test_daily_route_service_runs_on_loaded_feed(spark, load, tmp_path):
    assert_same_rows(load(), EXPECTED_SERVICES)
    service_df = daily_route_service(spark, str(tmp_path / "out"))
    assert collect_rows(service_df) == [(date(2026, 2, 9), "R", 2, 2)]


@pytest.mark.parametrize("bad_date", ["2026-02-09", "20260230"])
def test_reports_malformed_or_missing_calendar_and_preserves_existing_data(
    spark, load, tmp_path, bad_date
):
    load()
    calendar = f"{HEADER}NEW,1,1,1,1,1,1,1,20260101,{bad_date}\n"
    assert_same_rows(load(calendar=calendar, calendar_dates=None), EXPECTED_SERVICES)
    report = dict(collect_rows(Dataset(spark, tmp_path / "out").table("member_report")))
    assert (report["calendar.txt"], report["calendar_dates.txt"]) == (
        "malformed",
        "absent",
    )


def test_load_raises_on_malformed_stop_times(load):
    with pytest.raises(ValueError, match="stop_times.txt is damaged"):
        load(stop_times="stop_sequence\nfirst\n")


def test_calendar_export_round_trip(spark, mixed, tmp_path):
    source = Dataset(spark, mixed)
    exceptions_df = source.exceptions.withColumnRenamed("service_date", "date")
    export_feed(
        {"calendar": source.calendar, "calendar_dates": exceptions_df},
        str(tmp_path / "feed"),
    )
    load_service_calendars(spark, str(tmp_path / "feed"), tmp_path / "out")
    for name in ("service_calendar", "service_exceptions"):
        loaded_df = Dataset(spark, tmp_path / "out").table(name)
        assert loaded_df.schema == source.table(name).schema
        assert_same_rows(loaded_df, read_table(mixed, name))
