"""SCD Type 2 history of each stop's name and location, with support for out-of-order releases.

Only validity periods are stored, not per-release snapshots. A merge splits existing periods
wherever a new release falls inside them, adds a period for each new release, and then combines
adjacent periods with equal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.ordering import fields, min_struct_nulls_last
from tripweave.operators.joins import lookup_join, semi_join
from tripweave.operators.ordered import (
    SkewAwareGroups,
    next_non_null,
    row_number,
    running_sum,
)
from tripweave.releases.sequence import exclude_applied_archives
from tripweave.sources.archives import RELEASE_ORDER, UnpackedArchives
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, append, upsert

HISTORY = "stop_history"
MERGED_ARCHIVES = "stop_history_archives"

_STOP_KEYS = ("feed_id", "stop_id")
_TRACKED_COLUMNS = ("stop_name", "stop_lat", "stop_lon")


def merge_stop_history(store: TableStore, batch: UnpackedArchives) -> None:
    """Merge a batch of archives into the stop history, skipping those already merged."""
    merged_archives = store.read_or_empty(MERGED_ARCHIVES, batch.members.schema)
    batch = exclude_applied_archives(batch, merged_archives)
    new_releases = batch.usable("stops")
    existing_releases = semi_join(
        merged_archives.filter("status = 'ok'"), new_releases, "feed_id"
    )
    releases = materialize(
        _number_releases(existing_releases.select(*new_releases.columns), new_releases)
    )
    periods = _build_new_periods(batch, releases)
    if HISTORY in store.tables:
        periods = periods.unionByName(_split_periods(store.read(HISTORY), releases))
    store.commit(
        {
            HISTORY: upsert(
                _merge_periods(periods), releases.select("feed_id").distinct()
            ),
            MERGED_ARCHIVES: append(batch.members.filter("table_name = 'stops'")),
        }
    )


def read_stop_history(store: TableStore) -> DataFrame:
    """Return one row per `version` of each stop. `valid_to` is null for the current version."""
    return store.read(HISTORY).drop("first_archive_id", "last_archive_id")


def _number_releases(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Number each feed's releases in order. Consecutive existing releases share a `stretch` id."""
    releases = existing.withColumn("is_new", F.lit(0)).unionByName(
        new.withColumn("is_new", F.lit(1))
    )
    numbered = SkewAwareGroups(releases, "feed_id").scan(
        releases,
        RELEASE_ORDER,
        number=row_number(),
        stretch=running_sum(F.col("is_new")),
        replaced_at=next_non_null(F.col("published_at")),
    )
    release = F.struct("number", "archive_id", "published_at", "replaced_at").alias(
        "release"
    )
    return numbered.select("feed_id", "archive_id", "is_new", "stretch", release)


def _build_new_periods(batch: UnpackedArchives, releases: DataFrame) -> DataFrame:
    new_releases = releases.filter("is_new = 1").select(
        "archive_id", "feed_id", "release"
    )
    stops = batch.rows("stops", new_releases).filter("stop_id IS NOT NULL")
    snapshots = stops.groupBy(*_STOP_KEYS, "release").agg(
        min_struct_nulls_last(*_TRACKED_COLUMNS).alias("state")
    )
    bounds = [F.col("release").alias("first"), F.col("release").alias("last")]
    return snapshots.select(*_STOP_KEYS, *fields("state", *_TRACKED_COLUMNS), *bounds)


def _split_periods(history: DataFrame, releases: DataFrame) -> DataFrame:
    """Split stored periods of the feeds in `releases` into one row per overlapping `stretch`."""
    existing_releases = releases.filter("is_new = 0")
    for bound in ("first", "last"):
        bound_releases = existing_releases.selectExpr(
            f"archive_id AS {bound}_archive_id", f"release AS {bound}"
        )
        history = lookup_join(history, bound_releases, f"{bound}_archive_id")
    release_ranges = existing_releases.groupBy("feed_id", "stretch").agg(
        F.min("release").alias("opens"), F.max("release").alias("closes")
    )
    clipped_periods = lookup_join(history, release_ranges, "feed_id").selectExpr(
        *_STOP_KEYS,
        *_TRACKED_COLUMNS,
        "greatest(first, opens) AS first",
        "least(last, closes) AS last",
    )
    return clipped_periods.filter("first.number <= last.number")


def _merge_periods(periods: DataFrame) -> DataFrame:
    # A stop has at most one period per release of its feed, which bounds the window partition size.
    stop_window = Window.partitionBy(*_STOP_KEYS).orderBy("number")
    is_same_version = F.lag("last.number").over(stop_window) == F.col("number") - 1
    for column in _TRACKED_COLUMNS:
        is_same_version &= F.lag(column).over(stop_window).eqNullSafe(F.col(column))
    versions = (
        periods.withColumn("number", F.col("first.number"))
        .withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(stop_window).cast("int"))
    )
    return versions.groupBy(*_STOP_KEYS, "version", *_TRACKED_COLUMNS).agg(
        F.min("first")["published_at"].alias("valid_from"),
        F.max("last")["replaced_at"].alias("valid_to"),
        F.min("first")["archive_id"].alias("first_archive_id"),
        F.max("last")["archive_id"].alias("last_archive_id"),
    )
