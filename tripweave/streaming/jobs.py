"""Streaming jobs.

Each job reads the files of one input table as they arrive and keeps its checkpoint in its own
output folder, so restarting with the same folder resumes it. By default a job stops once it has
processed all available files, and returns its output table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripweave.models.marts import build_trip_stops
from tripweave.models.staging import read_staged, build_staging_model
from tripweave.sources.dataset import Dataset, Source
from tripweave.storage.scratch import scratch_path
from tripweave.streaming import landing, runs, schedule, sessions, windows
from tripweave.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_store,
    run_query,
)


def stream_feed_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh each feed from its latest complete archive as soon as that archive arrives.

    The feed's raw tables and its rows in the stops-per-route mart are updated atomically.
    Incomplete archives are recorded in `archive_verdicts`. Returns the mart.
    """
    archives = Dataset.open(spark, source).stream("feed_archives", pace.files_per_batch)
    store = write_stream_to_store(
        archives, output_dir, schedule.build_feed_changes, pace
    )
    return store.read(schedule.STOPS_PER_ROUTE_TABLE)


def stream_trip_stops(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append to the wide fact table as stop time files arrive.

    The table is a plain Parquet folder, which Spark's file sink appends to exactly once. Routes,
    stops and trips are static snapshots taken at startup.
    """
    raw_stop_times = Dataset.open(spark, source).stream(
        "raw_stop_times", pace.files_per_batch
    )
    static_tables = read_staged(spark, source, "routes", "stops", "trips")
    fact = build_trip_stops(
        **static_tables, stop_times=build_staging_model("stop_times", raw_stop_times)
    )
    root = output_dir or scratch_path(spark)
    table_path = f"{root}/fct_trip_stops"
    writer = fact.writeStream.format("parquet").options(
        path=table_path, compression="zstd"
    )
    run_query(spark, writer, root, pace)
    return spark.read.schema(fact.schema).parquet(table_path)


def stream_stop_popularity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the stop popularity mart as stop time files arrive.

    Only the stops that appear in a batch are rewritten, and earlier files are never reprocessed.
    """
    raw_stop_times = Dataset.open(spark, source).stream(
        "raw_stop_times", pace.files_per_batch
    )
    build_changes = partial(
        schedule.build_popularity_changes,
        **read_staged(spark, source, "stops", "trips"),
    )
    return write_stream_to_store(raw_stop_times, output_dir, build_changes, pace).read(
        schedule.STOP_POPULARITY_TABLE
    )


def stream_update_landing(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest realtime reports, deduplicating repeated deliveries.

    Valid reports go to `trip_updates`, which the batch jobs can read, and invalid ones to
    `quarantined_updates`. Returns counts of both, and of late arrivals, per service date.
    """
    updates = Dataset.open(spark, source).stream("trip_updates", pace.files_per_batch)
    return landing.build_landing_report(
        write_stream_to_store(updates, output_dir, landing.build_landing_changes, pace)
    )


def stream_trip_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per trip run with its last reported stop and delay.

    An out-of-order report is counted, but does not overwrite a newer one.
    """
    dataset = Dataset.open(spark, source)
    updates = dataset.stream("trip_updates", pace.files_per_batch)
    build_changes = partial(runs.build_status_changes, trips=dataset.trips)
    return runs.read_status(
        write_stream_to_store(updates, output_dir, build_changes, pace)
    )


def stream_route_delay_windows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain delay metrics per route over one-hour windows that slide every 15 minutes.

    The metrics show delays as they develop. A late-arriving report updates all four of its windows.
    """
    dataset = Dataset.open(spark, source)
    updates = dataset.stream("trip_updates", pace.files_per_batch)
    build_changes = partial(windows.build_window_changes, trips=dataset.trips)
    return windows.read_windows(
        write_stream_to_store(updates, output_dir, build_changes, pace)
    )


def stream_vehicle_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per vehicle session, in which reports are at most 30 minutes apart.

    Sessions show hours in service, and the gaps between them indicate layovers or failed equipment.
    """
    updates = Dataset.open(spark, source).stream("trip_updates", pace.files_per_batch)
    store = write_stream_to_store(
        updates, output_dir, sessions.build_session_changes, pace
    )
    return store.read(sessions.SESSIONS_TABLE)


def stream_delay_episodes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for trip runs with sustained delays.

    An alert covers at least three consecutive reports with a delay over five minutes, and indicates
    whether the run has `recovered`. A late-arriving report can update or retract it.
    """
    updates = Dataset.open(spark, source).stream("trip_updates", pace.files_per_batch)
    return write_stream_to_store(
        updates, output_dir, runs.build_episode_changes, pace
    ).read(runs.EPISODES_TABLE)
