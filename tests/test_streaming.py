"""Tests for streaming jobs with out-of-order input, restarts and micro-batch replay."""

import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.replay import ReferenceJobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    collect_rows,
    run_checks_concurrently,
    write_table,
)
from tripweave.streaming import jobs
from tripweave.streaming.batches import CheckpointError, TriggerConfig

STREAMED_TABLES = {
    "stream_feed_refresh": "feed_archives",
    "stream_trip_stops": "raw_stop_times",
    "stream_stop_popularity": "raw_stop_times",
    "stream_update_landing": "trip_updates",
    "stream_trip_status": "trip_updates",
    "stream_route_delay_windows": "trip_updates",
    "stream_vehicle_sessions": "trip_updates",
    "stream_delay_episodes": "trip_updates",
}


def uncommit_last_batch(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch is written."""
    last_commit = max((output / "_checkpoint" / "commits").glob("[0-9]"))
    for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit_file.unlink()


@pytest.fixture(scope="module")
def outcomes(spark, mixed, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_stream(name):
        table = STREAMED_TABLES[name]
        source = root / name / "in"
        output = root / name / "out"
        shutil.copytree(
            mixed, source, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        rows = read_table(mixed, table)
        random.Random(10).shuffle(rows)

        def write_parts_and_run(*parts):
            for part in parts:
                write_table(source, table, rows[part::3], f"part-{part}")
            return getattr(jobs, name)(
                spark, str(source), str(output), TriggerConfig(files_per_batch=1)
            )

        write_parts_and_run(0, 1)
        uncommit_last_batch(output)
        if table == "feed_archives":
            assert_same_rows(
                write_parts_and_run(2), ReferenceJobs(rows).stream_feed_refresh()
            )
        else:
            assert_matches_sql(write_parts_and_run(2), mixed, name)

    return run_checks_concurrently(STREAMED_TABLES, check_stream)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_resumed_stream_matches_batch_result(outcomes, name):
    outcomes[name].result()


def append_reports(folder: Path, *reports: tuple[int, int]) -> str:
    """Write a file of updates for one trip run, given as (minutes after 08:00, delay) pairs."""
    rows = []
    for minute, delay in reports:
        timestamp = datetime(2026, 2, 10, 8) + timedelta(minutes=minute)
        rows.append(
            (
                minute,
                "T",
                date(2026, 2, 10),
                "S",
                1,
                "V",
                None,
                delay,
                timestamp,
                timestamp,
            )
        )
    write_table(folder, "trip_updates", rows, f"part-{reports[0][0]}")
    return str(folder)


def test_late_arriving_report_retracts_alert(spark, tmp_path):
    source = append_reports(tmp_path, (0, 400), (2, 500), (4, 450))
    output = tmp_path / "out"
    alerts = collect_rows(jobs.stream_delay_episodes(spark, source, output))
    assert [alert[5:] for alert in alerts] == [(3, 500, False)]
    assert jobs.stream_delay_episodes(
        spark, append_reports(tmp_path, (3, 300)), output
    ).isEmpty()


def test_late_arriving_report_merges_two_sessions(spark, tmp_path):
    source = append_reports(tmp_path, (0, 0), (60, 0), (91, 0))
    output = tmp_path / "out"
    assert jobs.stream_vehicle_sessions(spark, source, output).count() == 3
    sessions = jobs.stream_vehicle_sessions(
        spark, append_reports(tmp_path, (30, 0), (0, 0)), output
    )
    spans = [
        (f"{start:%H:%M}", f"{end:%H:%M}", n)
        for _, start, end, n, _ in collect_rows(sessions)
    ]
    assert sorted(spans) == [("08:00", "09:00", 3), ("09:31", "09:31", 1)]


@pytest.mark.parametrize("checkpoint", ["new", "foreign", "outdated"])
def test_rejects_checkpoint_inconsistent_with_output(spark, tmp_path, checkpoint):
    output = tmp_path / "out"
    moved_output = tmp_path / "moved"
    jobs.stream_update_landing(spark, append_reports(tmp_path, (0, 0)), output)
    if checkpoint == "foreign":
        jobs.stream_update_landing(spark, str(tmp_path), tmp_path / "other")
        shutil.copytree(
            tmp_path / "other" / "_checkpoint", moved_output / "_checkpoint"
        )
    if checkpoint == "outdated":
        shutil.copytree(output / "_checkpoint", moved_output / "_checkpoint")
        jobs.stream_update_landing(spark, append_reports(tmp_path, (1, 0)), output)
    shutil.copytree(
        output,
        moved_output,
        ignore=shutil.ignore_patterns("_checkpoint"),
        dirs_exist_ok=True,
    )
    with pytest.raises(CheckpointError):
        jobs.stream_update_landing(
            spark, append_reports(tmp_path, (2, 0)), moved_output
        )
