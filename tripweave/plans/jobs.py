"""Jobs that load feed archives into stored tables, and export tables as archives."""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tripweave.functions.clock import load_time
from tripweave.plans import publish, reclaim, refresh, weekly, whole_feed
from tripweave.plans.backfill import backfill
from tripweave.plans.pending import find_unprocessed_archives
from tripweave.quality.profile import profile_feed_columns
from tripweave.schemas import raw_name
from tripweave.sources.archives import inspect_members, list_members, read_zip_files
from tripweave.sources.dataset import Dataset, Source
from tripweave.sources.export import export_feed, import_feed
from tripweave.sources.synthetic import generate_synthetic_feed
from tripweave.storage.reclaiming import ReclaimingStore
from tripweave.storage.scratch import scratch_path
from tripweave.storage.store import TableStore, append, replace
from tripweave.timetable.service_days import services_by_date

logger = logging.getLogger(__name__)


def feed_full_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    synthetic_fallback: bool = False,
) -> DataFrame:
    """Load feed archives into the four raw tables, and report on their contents.

    Each table independently keeps every feed's latest successfully loaded release. The result has
    one row per feed and table. `load_log` records loaded row counts, invalid archives, and missing
    or malformed members.

    A missing source is an error unless `synthetic_fallback` is set, which loads a small synthetic
    feed whenever there is no readable zip file.
    """
    dataset = Dataset.open(spark, source)
    store = TableStore(spark, output_dir)
    archives = (
        _get_archives_or_synthetic(dataset) if synthetic_fallback else dataset.archives
    )
    refresh.refresh_raw_tables(store, archives)
    return refresh.build_raw_table_report(store)


def weekly_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    retry_delay_s: float = weekly.RETRY_DELAY_S,
) -> DataFrame:
    """Load new archives, rebuild the marts of their feeds, and return the busiest routes.

    This is the entry point for schedulers. A feed's marts always reflect its latest error-free
    load. A stage that crashes is retried once after `retry_delay_s`, and the `stage_outcomes` table
    records every attempt.
    """
    store = TableStore(spark, output_dir)
    weekly.run_weekly(store, Dataset.open(spark, source).archives, retry_delay_s)
    return store.read("fct_busiest_routes")


def refresh_and_reclaim(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Refresh the raw tables one week of archives at a time, reclaiming space from replaced rows.

    Storage stays at one week's worth regardless of how many weeks are processed. The result has one
    row per week and table, with counts of live, reclaimed and physically stored rows. Only files
    written by this run are deleted, so it is intended for a new output directory.
    """
    archives = Dataset.open(spark, source).archives
    return reclaim.refresh_by_week(ReclaimingStore(spark, output_dir), archives)


def load_service_calendars(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load one zipped feed with its calendar files, and list the services that run on each date.

    The output directory can then be the source for jobs that need dates, and its `member_report`
    lists missing or malformed members. Each result row gives a service's trips and stop events on
    a date, and whether that date was `added` only by a calendar exception.
    """
    store = TableStore(spark, output_dir)
    whole_feed.load_whole_feed(store, Dataset.open(spark, source).archives)
    loaded = Dataset(spark, store.root)
    return services_by_date(
        loaded.trips, loaded.stop_times, loaded.calendar, loaded.exceptions
    )


def validated_publish(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish only complete releases that have passed the staging tests.

    Unlike a refresh, this never leaves a feed with tables from different releases. It writes the
    four `stg_` tables, and `archive_verdicts` with the reasons for every rejection. The result has
    one row per feed, with its published archive and its passed and rejected archive counts.
    """
    store = TableStore(spark, output_dir)
    publish.publish_validated(store, Dataset.open(spark, source).archives)
    return publish.build_publication_report(store)


def archive_load_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Log the load outcome for each table of each new archive, and return the full log.

    Each row gives the status and, for a loaded member, the counts of kept and dropped records. No
    feed data is stored, so this is a cheap way to validate a backlog.
    """
    store = TableStore(spark, output_dir)
    unprocessed = find_unprocessed_archives(
        Dataset.open(spark, source).archives, store, "archive_load_log"
    )
    if unprocessed is not None:
        store.commit(
            {
                "archive_load_log": append(
                    refresh.compute_load_outcomes(inspect_members(unprocessed))
                )
            }
        )
    return store.read("archive_load_log").drop("published_at", "received_at")


def load_routes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill `all_routes` with the routes from every release, not just the latest.

    Each row identifies its archive and feed. `archives_without_routes` lists the archives that had
    no usable member.
    """
    return backfill(
        TableStore(spark, output_dir), Dataset.open(spark, source).archives, "routes"
    )


def load_stops(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill `all_stops` with the stops from every release, not just the latest.

    Each row identifies its archive and feed. `archives_without_stops` lists the archives that had
    no usable member.
    """
    return backfill(
        TableStore(spark, output_dir), Dataset.open(spark, source).archives, "stops"
    )


def load_trips(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill `all_trips` with the trips from every release, not just the latest.

    Each row identifies its archive and feed. `archives_without_trips` lists the archives that had
    no usable member.
    """
    return backfill(
        TableStore(spark, output_dir), Dataset.open(spark, source).archives, "trips"
    )


def load_stop_times(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill `all_stop_times` with the stop times from every release, not just the latest.

    Each row identifies its archive and feed. `archives_without_stop_times` lists the archives that
    had no usable member.
    """
    archives = Dataset.open(spark, source).archives
    return backfill(TableStore(spark, output_dir), archives, "stop_times")


def feed_export_roundtrip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables as zipped CSV, re-import them, and profile the imported data.

    The result has one row per column, with counts to reconcile against the source before delivering
    the export. Each run writes its zip files to a new directory under `exports` in the output
    directory.
    """
    store = TableStore(spark, output_dir)
    export_dir = f"{store.root}/exports/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    num_files = export_feed(Dataset.open(spark, source).feed(), export_dir)
    logger.info("wrote %d zip files to %s", num_files, export_dir)
    loaded_at = load_time()
    store.commit(
        {
            raw_name(table): replace(df.withColumn("loaded_at", loaded_at))
            for table, df in import_feed(spark, export_dir).items()
        }
    )
    profile = profile_feed_columns(Dataset(spark, store.root).feed())
    return profile.select(
        "table_name",
        "column_name",
        "row_count",
        "filled",
        "distinct_values",
        "text_bytes",
    )


def _get_archives_or_synthetic(dataset: Dataset) -> DataFrame:
    """Return the archives if any is a zip, otherwise a synthetic feed. Never modifies the source."""
    with suppress(FileNotFoundError):
        if not list_members(dataset.archives).filter("is_zip").isEmpty():
            return dataset.archives
    logger.warning(
        "no readable archive in %s, so a synthetic feed is loaded", dataset.folders
    )
    synthetic_dir = f"{scratch_path(dataset.spark)}/synthetic"
    export_feed(
        {t: df.coalesce(1) for t, df in generate_synthetic_feed(dataset.spark).items()},
        synthetic_dir,
    )
    return read_zip_files(dataset.spark, synthetic_dir)
