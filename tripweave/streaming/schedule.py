"""Incremental table updates for micro-batches of feed archives or stop times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripweave.models import marts
from tripweave.models.staging import build_staging_model, build_staging_models
from tripweave.operators.joins import lookup_join, semi_join
from tripweave.plans.pending import find_unprocessed_archives
from tripweave.plans.publish import RELEASE_SCOPE, VALIDATION_RESULTS, select_releases
from tripweave.schemas import raw_name
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, append, upsert
from tripweave.streaming.batches import TableChanges

STOPS_PER_ROUTE_TABLE = "fct_stops_per_route"
STOP_POPULARITY_TABLE = "fct_stop_popularity"
ROUTE_VISITS_TABLE = "stop_route_visits"


def build_feed_changes(store: TableStore, archives: DataFrame) -> TableChanges:
    """Upsert the raw tables and mart together for each feed that has a newer complete archive."""
    new_archives = find_unprocessed_archives(archives, store, VALIDATION_RESULTS)
    if new_archives is None:
        return {}
    selection = select_releases(store, new_archives, tests={})
    staged = build_staging_models(selection.raw, RELEASE_SCOPE)
    tables = {raw_name(table): df for table, df in selection.raw.items()}
    tables[STOPS_PER_ROUTE_TABLE] = marts.build_stops_per_route(
        staged["routes"], staged["trips"], staged["stop_times"], RELEASE_SCOPE
    )
    upserts = {name: upsert(df, selection.feeds) for name, df in tables.items()}
    return {**upserts, VALIDATION_RESULTS: append(selection.verdicts)}


def build_popularity_changes(
    store: TableStore, stop_times: DataFrame, stops: DataFrame, trips: DataFrame
) -> TableChanges:
    """Merge raw stop times into the visits per stop and route, and recompute affected mart rows.

    The first batch also writes rows for stops that have no visits yet.
    """
    stop_times = build_staging_model("stop_times", stop_times)
    visits = marts.aggregate_stop_visits(
        semi_join(trips, stop_times, "trip_id"), stop_times
    )
    affected_stop_ids = stop_times.select("stop_id").distinct()
    if ROUTE_VISITS_TABLE in store.tables:
        stored_visits = lookup_join(
            store.read(ROUTE_VISITS_TABLE), affected_stop_ids, "stop_id", "left_semi"
        )
        visits = marts.merge_stop_visits(
            visits.unionByName(stored_visits), ["stop_id", "route_id"]
        )
        stops = lookup_join(stops, affected_stop_ids, "stop_id", "left_semi")
    visits = materialize(visits)
    return {
        ROUTE_VISITS_TABLE: upsert(visits, affected_stop_ids),
        STOP_POPULARITY_TABLE: upsert(
            marts.build_popularity_from_visits(stops, visits), affected_stop_ids
        ),
    }
