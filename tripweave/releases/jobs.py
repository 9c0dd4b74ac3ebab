"""Jobs that track and monitor feeds across releases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripweave.plans.pending import find_unprocessed_archives
from tripweave.releases import catalog, changes, history, monitoring
from tripweave.releases.sequence import batch_by_received_time
from tripweave.sources.archives import unpack
from tripweave.sources.dataset import Dataset, Source
from tripweave.storage.store import TableStore


def release_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Report the record-level changes in each feed release.

    Each row identifies a route, stop or trip that was added, removed or changed since the table's
    previous usable release. Stop times are compared per trip. Row order and duplicates are ignored.
    """
    return changes.detect_record_changes(unpack(Dataset.open(spark, source).archives))


def route_service_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Track each route's trip and stop counts across its feed's releases.

    Each release has a row for every route that has ever appeared in the feed, so a removed route
    shows zero trips and a negative `trip_change`.
    """
    archives = Dataset.open(spark, source).archives
    return changes.compute_service_trend(unpack(archives, ["trips", "stop_times"]))


def feed_freshness(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    max_age_days: int = 7,
) -> DataFrame:
    """Report which feeds are overdue for a release, and how regularly each has been delivered.

    A missed delivery causes no load failure, so tables can go stale unnoticed. Returns one row per
    feed. `as_of` defaults to the latest delivery date across all feeds.
    """
    return monitoring.compute_freshness(
        Dataset.open(spark, source).archives, as_of, max_age_days
    )


def release_volume_alerts(
    spark: SparkSession, source: Source, max_change_percent: int = 25
) -> DataFrame:
    """Flag tables whose row count changes sharply between consecutive releases.

    This catches truncated exports that are still well-formed CSV. Each row contains the archive,
    the table, and the current and previous row counts.
    """
    return monitoring.detect_volume_anomalies(
        Dataset.open(spark, source).archives, max_change_percent
    )


def stop_history(
    spark: SparkSession, source: Source, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Record when each stop was renamed, moved, removed or reinstated.

    Each row is one version of a stop with its validity period (SCD Type 2). New archives are merged
    into the stored table in `batches` steps, in arrival order, so an interrupted run keeps its
    progress. A late-arriving archive corrects the surrounding periods.
    """
    store = TableStore(spark, output_dir)
    unprocessed = find_unprocessed_archives(
        Dataset.open(spark, source).archives, store, history.MERGED_ARCHIVES
    )
    if unprocessed is not None:
        for batch in batch_by_received_time(unpack(unprocessed, ["stops"]), batches):
            history.merge_stop_history(store, batch)
    return history.read_stop_history(store)


def trip_catalog_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a catalog of every trip a feed has published, so historical ids can be looked up.

    Each row holds the trip's latest values, when it was first and last seen, and whether it is
    still `active`. New archives are upserted in `batches` steps, in arrival order, so an
    interrupted run keeps its progress.
    """
    store = TableStore(spark, output_dir)
    unprocessed = find_unprocessed_archives(
        Dataset.open(spark, source).archives, store, catalog.APPLIED_ARCHIVES
    )
    if unprocessed is not None:
        for batch in batch_by_received_time(unpack(unprocessed, ["trips"]), batches):
            catalog.upsert_trips(store, batch)
    return catalog.read_trip_catalog(store)
