"""Tests for interrupted, failed and repeated runs."""

import os
from datetime import datetime

import pytest

from tests.messy import make_zip
from tests.replay import ReferenceJobs
from tests.support import assert_same_rows, read_table, collect_rows, write_table
from tripweave.models.staging import read_staged
from tripweave.plans import jobs, weekly
from tripweave.plans.refresh import refresh_raw_tables
from tripweave.releases import catalog, history
from tripweave.sources.archives import unpack
from tripweave.sources.dataset import Dataset
from tripweave.storage.reclaiming import ReclaimingStore
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore
from tripweave.streaming.jobs import stream_feed_refresh


def make_feed_archive(route_name: str, stop_name: str = "Main") -> bytes:
    return make_zip(
        (
            "routes.txt",
            f"route_id,route_short_name,route_long_name\nR,{route_name},Line\n",
        ),
        ("stops.txt", f"stop_id,stop_name,stop_lat,stop_lon\nS,{stop_name},43.5,-79\n"),
        ("trips.txt", "route_id,trip_id\nR,T\n"),
        ("stop_times.txt", "trip_id,stop_id,stop_sequence\nT,S,1\n"),
    )


def raise_storage_error(*_):
    raise OSError("storage went away")


def test_failed_stage_is_retried_once_after_delay(spark, tmp_path, monkeypatch):
    sleep_calls = []
    attempts = iter([raise_storage_error, list])
    monkeypatch.setattr(weekly, "sleep", sleep_calls.append)
    store = TableStore(spark, tmp_path)
    stages = {
        "shaky": lambda: next(attempts)(),
        "broken": raise_storage_error,
        "never": list,
    }
    with pytest.raises(OSError):
        weekly.run_stages(store, stages, weekly.RETRY_DELAY_S)
    assert sleep_calls == [300, 300]
    assert_same_rows(
        store.read(weekly.STAGE_OUTCOMES).select("stage", "attempt", "outcome"),
        [("shaky", 1, "failed"), ("shaky", 2, "succeeded")]
        + [("broken", attempt, "failed") for attempt in (1, 2)],
    )


def test_weekly_refresh_resumes_after_post_load_failure(spark, tmp_path):
    source = tmp_path / "metro" / "feed.zip"
    output = tmp_path / "out"
    source.parent.mkdir()
    source.write_bytes(make_feed_archive("1"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(weekly, "all_marts", raise_storage_error)
        jobs.weekly_refresh(spark, str(source), output, retry_delay_s=0)
    assert "fct_busiest_routes" not in TableStore(spark, output).tables

    mart = jobs.weekly_refresh(spark, str(source), output, retry_delay_s=0)
    assert collect_rows(mart) == [("metro", "1", "Line", None, 1, 1, 1, 1.0)]
    assert spark.table("stg_stops").first().feed_id == "metro"
    rerun_mart = jobs.weekly_refresh(spark, str(source), output, retry_delay_s=0)
    assert rerun_mart.inputFiles() == mart.inputFiles()


PARTIALLY_VALID_ARCHIVE = make_zip(
    ("routes.txt", "route_id\nR2\n"), ("stops.txt", "stop_lat\nnorth\n")
)


@pytest.fixture
def two_feeds(tmp_path):
    for feed in ("metro", "ferry"):
        (tmp_path / "feeds" / feed).mkdir(parents=True)
        (tmp_path / "feeds" / feed / "feed.zip").write_bytes(make_feed_archive(feed))
    return tmp_path / "feeds"


@pytest.mark.parametrize("first_run", [jobs.weekly_refresh, jobs.feed_full_refresh])
def test_no_data_loss_when_zip_is_overwritten_before_models_are_built(
    spark, two_feeds, tmp_path, first_run
):
    first_run(spark, str(two_feeds), tmp_path / "out")
    (two_feeds / "ferry" / "feed.zip").write_bytes(PARTIALLY_VALID_ARCHIVE)
    mart = jobs.weekly_refresh(spark, str(two_feeds), tmp_path / "out")
    assert_same_rows(
        mart, [(f, f, "Line", None, 1, 1, 1, 1.0) for f in ("metro", "ferry")]
    )


def test_feed_missing_last_valid_rows_is_reported_without_blocking_others(
    spark, two_feeds
):
    store = ReclaimingStore(spark)
    refresh_raw_tables(store, Dataset(spark, two_feeds).archives)
    (two_feeds / "ferry" / "feed.zip").write_bytes(PARTIALLY_VALID_ARCHIVE)
    refresh_raw_tables(store, Dataset(spark, two_feeds).archives)
    store.reclaim("raw_routes")
    mart = jobs.weekly_refresh(spark, str(two_feeds), store.root)
    assert collect_rows(mart.select("feed_id")) == [("metro",)]
    models_stage = (
        TableStore(spark, store.root)
        .read(weekly.STAGE_OUTCOMES)
        .filter("stage = 'models'")
    )
    assert (
        models_stage.first().outcome == "incomplete"
        and "ferry" in models_stage.first().error
    )


def test_backlog_does_not_materialize_superseded_archives(spark, tmp_path, monkeypatch):
    days = [datetime(2026, 1, day) for day in (1, 2, 3)]
    write_table(
        tmp_path,
        "feed_archives",
        [(d.day, "metro", d, d, make_feed_archive("1")) for d in days],
    )
    materialized = []

    def materialize_spy(df, *partition_by):
        materialized.append(materialize(df, *partition_by))
        return materialized[-1]

    monkeypatch.setattr("tripweave.sources.archives.materialize", materialize_spy)
    jobs.feed_full_refresh(spark, str(tmp_path))
    assert [collect_rows(records.select("archive_id")) for records in materialized] == [
        [(3,)] * 4
    ]


def test_zip_overwritten_in_place_loads_as_new_release(spark, tmp_path):
    source = tmp_path / "metro" / "feed.zip"
    output = tmp_path / "out"
    source.parent.mkdir()
    for week, route_name in enumerate(["old", "new"], 1):
        source.write_bytes(make_feed_archive(route_name))
        os.utime(source, (week * 604_800,) * 2)
        jobs.feed_full_refresh(spark, str(source.parent), output)
    loaded = {
        name: collect_rows(df)
        for name, df in Dataset(spark, output, feed_id="metro").feed().items()
    }
    assert [row[1:4] for row in loaded["routes"]] == [("R", None, "new")]
    assert len({row[-1] for rows in loaded.values() for row in rows}) == 1
    with pytest.raises(ValueError, match="one feed"):
        Dataset(spark, output).feed()
    with pytest.raises(LookupError, match="no feed tram"):
        Dataset(spark, output, feed_id="tram")


def test_zip_stream_skips_incomplete_release(spark, tmp_path):
    source = tmp_path / "metro"
    output = tmp_path / "out"
    source.mkdir()
    (source / "first.zip").write_bytes(make_feed_archive("1"))
    (source / "second.zip").write_bytes(make_zip(("routes.txt", "route_id\nR\n")))
    mart = stream_feed_refresh(spark, str(source), output)
    assert collect_rows(mart.drop("archive_id")) == [("metro", "1", "Line", 1, 1)]
    assert (
        TableStore(spark, output).read("archive_verdicts").filter("NOT passed").count()
        == 1
    )


def test_missing_source_raises_unless_synthetic_fallback_is_enabled(spark, tmp_path):
    missing_path = str(tmp_path / "absent.zip")
    with pytest.raises(FileNotFoundError):
        jobs.feed_full_refresh(spark, missing_path)
    report = jobs.feed_full_refresh(spark, missing_path, synthetic_fallback=True)
    expected_counts = [
        ("routes", 10),
        ("stops", 50),
        ("trips", 100),
        ("stop_times", 1000),
    ]
    assert_same_rows(report.select("table_name", "row_count"), expected_counts)
    assert not any(tmp_path.iterdir())


def test_rejected_releases_are_recorded_but_not_published(spark, tmp_path):
    contents = [
        make_feed_archive("good"),
        make_feed_archive("nameless", stop_name="NA"),
        make_zip(("routes.txt", '"')),
    ]
    days = [datetime(2026, 1, day) for day in (1, 2, 3)]
    rows = [
        (day.day, "metro", day, day, content) for day, content in zip(days, contents)
    ]
    write_table(tmp_path, "feed_archives", rows)
    jobs.validated_publish(spark, str(tmp_path), tmp_path / "out")
    store = TableStore(spark, tmp_path / "out")
    published = read_staged(spark, Dataset(spark, store.root, feed_id="metro"))
    assert published["routes"].first().route_short_name == "good"
    assert dict(
        collect_rows(store.read("archive_verdicts").select("archive_id", "reasons"))
    ) == {
        1: [],
        2: ["stg_stops:not_null:stop_name"],
        3: ["routes:malformed", "stop_times:absent", "stops:absent", "trips:absent"],
    }


@pytest.mark.parametrize(
    ("apply", "read", "name"),
    [
        (history.merge_stop_history, history.read_stop_history, "stop_history"),
        (catalog.upsert_trips, catalog.read_trip_catalog, "trip_catalog_upsert"),
    ],
)
def test_applying_batch_is_idempotent(spark, mixed, tmp_path, apply, read, name):
    store = TableStore(spark, tmp_path)
    batch = unpack(Dataset(spark, mixed).archives)
    apply(store, batch)
    apply(store, batch)
    assert_same_rows(
        read(store), getattr(ReferenceJobs(read_table(mixed, "feed_archives")), name)()
    )
