"""A persistent catalog of every trip that a feed has ever published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.ordering import fields, min_struct_nulls_last
from tripweave.operators.joins import lookup_join
from tripweave.releases.sequence import exclude_applied_archives
from tripweave.sources.archives import (
    RELEASE_ORDER,
    UnpackedArchives,
    get_latest_releases,
)
from tripweave.storage.store import TableStore, append, upsert

CATALOG = "trip_catalog"
APPLIED_ARCHIVES = "trip_catalog_archives"

_TRIP_KEYS = ("feed_id", "trip_id")
_VALUE_COLUMNS = ("route_id", "service_id", "trip_headsign", "direction_id")


def upsert_trips(store: TableStore, batch: UnpackedArchives) -> None:
    """Upsert the trips from a batch of archives into the catalog.

    Applied archives are recorded in the same commit, which makes the upsert idempotent. Values come
    from the latest release, so a late-arriving older archive adds to the counts but does not
    overwrite newer values.
    """
    applied_archives = store.read_or_empty(APPLIED_ARCHIVES, batch.members.schema)
    batch = exclude_applied_archives(batch, applied_archives)
    new_releases = batch.usable("trips")
    affected_feeds = new_releases.select("feed_id").distinct()
    entries = _build_catalog_entries(batch.rows("trips", new_releases))
    if CATALOG in store.tables:
        existing_entries = lookup_join(
            store.read(CATALOG), affected_feeds, "feed_id", "left_semi"
        )
        entries = entries.unionByName(existing_entries.drop("active"))
    releases = (
        applied_archives.filter("status = 'ok'")
        .select(*new_releases.columns)
        .unionByName(new_releases)
    )
    latest_releases = get_latest_releases(releases, "feed_id").select(
        "feed_id", "archive_id"
    )
    catalog = (
        lookup_join(_merge_catalog_entries(entries), latest_releases, "feed_id")
        .withColumn("active", F.col("last_archive_id") == F.col("archive_id"))
        .drop("archive_id")
    )
    store.commit(
        {
            CATALOG: upsert(catalog, affected_feeds),
            APPLIED_ARCHIVES: append(batch.members.filter("table_name = 'trips'")),
        }
    )


def read_trip_catalog(store: TableStore) -> DataFrame:
    """Return every trip ever published, with its latest values and `active` flag."""
    return store.read(CATALOG).drop("last_archive_id")


def _build_catalog_entries(trips: DataFrame) -> DataFrame:
    """Build one catalog row per trip and release."""
    grouped_trips = trips.filter("trip_id IS NOT NULL").groupBy(
        *_TRIP_KEYS, *RELEASE_ORDER
    )
    return grouped_trips.agg(
        min_struct_nulls_last(*_VALUE_COLUMNS).alias("trip")
    ).select(
        *_TRIP_KEYS,
        *fields("trip", *_VALUE_COLUMNS),
        F.col("published_at").alias("first_seen"),
        F.col("published_at").alias("last_seen"),
        F.col("archive_id").alias("last_archive_id"),
        F.lit(1).cast("bigint").alias("releases"),
    )


def _merge_catalog_entries(entries: DataFrame) -> DataFrame:
    merged = entries.groupBy(*_TRIP_KEYS).agg(
        F.max(F.struct("last_seen", "last_archive_id", *_VALUE_COLUMNS)).alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.sum("releases").alias("releases"),
    )
    return merged.select(
        *_TRIP_KEYS,
        *fields("last", *_VALUE_COLUMNS),
        "first_seen",
        *fields("last", "last_seen", "last_archive_id"),
        "releases",
    )
