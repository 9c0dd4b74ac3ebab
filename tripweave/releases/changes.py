"""Change detection between consecutive releases of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.fingerprint import fingerprint
from tripweave.operators.joins import lookup_join, sum_across_tables, union_by_name
from tripweave.releases.sequence import with_adjacent_releases
from tripweave.schemas import FEED_COLUMNS
from tripweave.sources.archives import UnpackedArchives
from tripweave.storage.scratch import materialize

# The comparison key for each table. All stop times of a trip are compared as a single record.
RECORD_IDS = {
    "routes": "route_id",
    "stops": "stop_id",
    "trips": "trip_id",
    "stop_times": "trip_id",
}


def detect_record_changes(unpacked: UnpackedArchives) -> DataFrame:
    """Return the records added, removed or changed in each release of each table.

    A record's distinct rows are aggregated into one fingerprint per release. Only fingerprints are
    compared: each is the new value for its own release and the old value for the next.
    """
    valid_members = unpacked.members.filter("status = 'ok'")
    releases = materialize(with_adjacent_releases(valid_members, ["table_name"]))
    member_keys = ["archive_id", "table_name"]
    row_hashes = union_by_name(
        _hash_rows(unpacked, table) for table in RECORD_IDS
    ).distinct()
    fingerprints = row_hashes.groupBy(*member_keys, "record_id").agg(
        fingerprint("row_hash")
    )
    stacked = lookup_join(fingerprints, releases, member_keys).selectExpr(
        "table_name",
        "record_id",
        "stack(2, archive_id, fingerprint, NULL, next_archive_id, NULL, fingerprint)"
        " AS (archive_id, new, old)",
    )
    change_type = F.expr(
        "CASE WHEN max(old) IS NULL THEN 'added' WHEN max(new) IS NULL THEN 'removed' "
        "WHEN max(old) <> max(new) THEN 'changed' END AS change_type"
    )
    diff = (
        stacked.filter("archive_id IS NOT NULL")
        .groupBy(*member_keys, "record_id")
        .agg(change_type)
    )
    releases_with_previous = releases.filter("previous_archive_id IS NOT NULL")
    return lookup_join(
        diff.filter("change_type IS NOT NULL"), releases_with_previous, member_keys
    ).select(
        "feed_id",
        "archive_id",
        "previous_archive_id",
        "table_name",
        "record_id",
        "change_type",
    )


def _hash_rows(unpacked: UnpackedArchives, table: str) -> DataFrame:
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    hash_inputs = [
        part for name in FEED_COLUMNS[table] for part in (F.isnull(name), name)
    ]
    keyed_rows = unpacked.parsed(table).withColumn(
        "record_id", F.col(RECORD_IDS[table])
    )
    return keyed_rows.filter("record_id IS NOT NULL").select(
        "archive_id",
        F.lit(table).alias("table_name"),
        "record_id",
        F.xxhash64(*hash_inputs).alias("row_hash"),
    )


def compute_service_trend(unpacked: UnpackedArchives) -> DataFrame:
    """Count trips and stops per release for every route that has ever appeared in the feed."""
    usable_releases = unpacked.usable("trips").join(
        unpacked.usable("stop_times"), "archive_id", "left_semi"
    )
    releases = materialize(
        with_adjacent_releases(usable_releases).drop("published_at", "received_at")
    )
    trips = (
        unpacked.rows("trips", releases.select("archive_id"))
        .select("archive_id", "route_id", "trip_id")
        .dropna()
        .distinct()
    )
    keys = ["archive_id", "route_id"]
    trip_counts = materialize(
        lookup_join(
            trips.groupBy(*keys).agg(F.count("*").alias("total_trips")),
            releases,
            "archive_id",
        )
    )
    stop_times = unpacked.rows("stop_times", releases.select("archive_id"))
    visits = lookup_join(stop_times, trips, ["archive_id", "trip_id"])
    routes = trip_counts.select("feed_id", "route_id").distinct()
    counts = sum_across_tables(
        keys,
        lookup_join(routes, releases, "feed_id").select(*keys),
        trip_counts.select(*keys, "total_trips"),
        trip_counts.select("next_archive_id", "route_id", "total_trips").toDF(
            *keys, "before"
        ),
        visits.groupBy(*keys).agg(F.count_distinct("stop_id").alias("unique_stops")),
    )
    return lookup_join(counts, releases, "archive_id").selectExpr(
        "feed_id",
        *keys,
        "total_trips",
        "unique_stops",
        "if(previous_archive_id IS NULL, NULL, total_trips - before) AS trip_change",
    )
