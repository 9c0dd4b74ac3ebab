"""Build the six marts from the staging tables.

Each mart is defined by left joins that fan out on duplicate IDs. The aggregate marts avoid that
fan-out: duplicate routes, stops and trips are collapsed to one row with a `copies` count, and stop
times are pre-aggregated by route and stop before names are joined.

`scope` lists the columns, such as `feed_id`, that namespace the IDs. They are part of every join
key and grouping key, so one query plan builds the marts for any number of feeds.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.models.timings import pack_timings, unpack_timings
from tripweave.operators.joins import (
    deduplicate_with_counts,
    count_distinct_across_tables,
    is_large,
    lookup_join,
    avoid_broadcast_if_large,
    union_by_name,
)
from tripweave.operators.skew import skew_left_join, find_skewed_keys
from tripweave.schemas import FEED_TABLES
from tripweave.session import run_concurrently
from tripweave.storage.scratch import materialize

MARTS = (
    "fct_trip_stops",
    "fct_stops_per_route",
    "fct_busiest_routes",
    "fct_stop_popularity",
    "fct_route_type_summary",
    "fct_direction_analysis",
)

# Labels for the GTFS route_type and direction_id codes.
TRANSIT_TYPES = {
    "0": "Tram / Streetcar",
    "1": "Subway / Metro",
    "2": "Rail",
    "3": "Bus",
    "4": "Ferry",
    "5": "Cable Car",
    "7": "Funicular",
}
DIRECTIONS = {"0": "Outbound", "1": "Inbound"}
UNKNOWN = "Unknown"

ROUTE_NAME = ("route_short_name", "route_long_name")
ROUTE_NAME_AND_TYPE = (*ROUTE_NAME, "route_type")
_STOP_DETAILS = ("stop_name", "stop_lat", "stop_lon")
_TRIP_DETAILS = ("route_id", "trip_headsign", "direction_id")
_STOP_TIME_COLUMNS = (
    "trip_id",
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "departure_time",
)


def all_marts(
    staged: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the six marts by name, eagerly materializing their shared stop visit aggregate."""
    trips = staged["trips"]
    stop_times = staged["stop_times"]
    if is_large(trips):
        variants, trip_variants = _build_trip_variants(trips, scope)
        variant_visits = aggregate_stop_visits(
            trip_variants, stop_times, scope, ["variant"]
        )
        visits = materialize(
            lookup_join(variant_visits, variants.drop(*scope), "variant", "left")
        )
    else:
        visits = materialize(
            aggregate_stop_visits(trips, stop_times, scope, _TRIP_DETAILS)
        )
    return {name: build_mart(name, staged, scope, visits) for name in MARTS}


def build_mart(
    name: str,
    staged: Mapping[str, DataFrame],
    scope: Sequence[str] = (),
    visits: DataFrame | None = None,
) -> DataFrame:
    """Build the DataFrame for the mart called `name`."""
    routes, stops, trips, stop_times = (staged[table] for table in FEED_TABLES)
    match name:
        case "fct_trip_stops":
            return build_trip_stops(routes, stops, trips, stop_times, scope)
        case "fct_stops_per_route":
            return build_stops_per_route(routes, trips, stop_times, scope, visits)
        case "fct_busiest_routes":
            return busiest_routes(routes, trips, stop_times, scope, visits)
        case "fct_stop_popularity":
            return build_stop_popularity(stops, trips, stop_times, scope, visits)
        case "fct_route_type_summary":
            return build_route_type_summary(routes, scope)
        case "fct_direction_analysis":
            return build_direction_analysis(routes, trips, stop_times, scope, visits)
    raise LookupError(f"there is no mart called {name}")


def aggregate_stop_visits(
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
    trip_cols: Sequence[str] = ("route_id",),
) -> DataFrame:
    """Compute visit count, earliest arrival and latest departure by stop and `trip_cols`.

    `trip_cols` are null for unmatched trips. The aggregate marts use this summary of the largest
    table: each accepts it as `visits`, at its own grain or finer, or computes it if omitted.
    """
    trip_lookup = avoid_broadcast_if_large(
        deduplicate_with_counts(trips, *scope, "trip_id", *trip_cols), trips
    )
    visits = lookup_join(stop_times, trip_lookup, [*scope, "trip_id"], "left").select(
        *scope,
        "stop_id",
        *trip_cols,
        F.coalesce("copies", F.lit(1)).alias("visits"),
        F.col("arrival_time").alias("earliest_arrival"),
        F.col("departure_time").alias("latest_departure"),
    )
    return merge_stop_visits(visits, [*scope, "stop_id", *trip_cols])


def merge_stop_visits(
    visits: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up rows in the `aggregate_stop_visits` format by `keys`, adding any `extra_aggs`."""
    return visits.groupBy(*keys).agg(
        F.sum("visits").alias("visits"),
        F.min("earliest_arrival").alias("earliest_arrival"),
        F.max("latest_departure").alias("latest_departure"),
        *extra_aggs,
    )


def build_trip_stops(
    routes: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left join stop times to their stop, trip and route attributes.

    A small trips table is joined to route names first, saving one join on stop times. A large one
    needs a shuffle by trip, which would scatter each stop's and route's rows and hurt compression
    of the names. In that case stop times take only a variant ID from the trip and end up clustered
    by it. Sequence numbers and times are packed into one integer to reduce shuffle size.
    """
    route_keys, stop_keys, trip_keys = (
        [*scope, key] for key in ("route_id", "stop_id", "trip_id")
    )
    skewed_routes, skewed_stops, skewed_trips = run_concurrently(
        routes.sparkSession,
        lambda: find_skewed_keys(routes, route_keys),
        lambda: find_skewed_keys(stops, stop_keys),
        lambda: find_skewed_keys(trips, trip_keys),
    )
    route_names = routes.select(*route_keys, *ROUTE_NAME)
    stop_details = stops.select(*stop_keys, *_STOP_DETAILS)
    visits = stop_times.select(*scope, *_STOP_TIME_COLUMNS)
    if not is_large(trips):
        trip_details = skew_left_join(
            trips.select(*trip_keys, *_TRIP_DETAILS),
            route_names,
            route_keys,
            skewed_routes,
        )
        with_stops = skew_left_join(visits, stop_details, stop_keys, skewed_stops)
        return skew_left_join(with_stops, trip_details, trip_keys, skewed_trips)
    variants, trip_variants = _build_trip_variants(trips, scope)
    variant_details = skew_left_join(
        variants, route_names, route_keys, skewed_routes
    ).drop(*scope)
    with_variants = skew_left_join(
        pack_timings(visits), trip_variants, trip_keys, skewed_trips
    )
    with_stops = skew_left_join(with_variants, stop_details, stop_keys, skewed_stops)
    enriched = unpack_timings(
        lookup_join(with_stops, variant_details.hint("merge"), "variant", "left")
    )
    return enriched.select(
        *scope, *_STOP_TIME_COLUMNS, *_STOP_DETAILS, *_TRIP_DETAILS, *ROUTE_NAME
    )


def _build_trip_variants(
    trips: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a `variant` ID per route, headsign and direction, and a trip-to-variant mapping."""
    variant_keys = [*scope, *_TRIP_DETAILS]
    # Materialize the nondeterministic IDs so they stay stable across task retries.
    variants = materialize(
        trips.select(*variant_keys)
        .distinct()
        .withColumn("variant", F.monotonically_increasing_id())
    )
    trip_variants = lookup_join(trips, variants, variant_keys, match_nulls=True)
    return variants, materialize(trip_variants.select(*scope, "trip_id", "variant"))


def count_trip_stop_values(
    staged: Mapping[str, DataFrame],
    columns: Collection[str],
    null_check_cols: Collection[str] = (),
) -> DataFrame:
    """Return the distinct values of `columns` in `fct_trip_stops`, with row counts as `copies`.

    Only nulls matter in `null_check_cols`, so their non-null values become true. Rows are
    aggregated after every join, so the trips join usually sees one row per trip and the routes
    join one row per route.
    """
    df, pending_keys = staged["stop_times"].withColumn("copies", F.lit(1)), {
        "trip_id",
        "route_id",
    }
    for table, key, detail_cols in (
        ("stops", "stop_id", _STOP_DETAILS),
        ("trips", "trip_id", _TRIP_DETAILS),
        ("routes", "route_id", ROUTE_NAME),
    ):
        pending_keys -= {key}
        required_cols = [
            name for name in detail_cols if name in (*columns, *pending_keys)
        ]
        lookup = staged[table].groupBy(key, *required_cols).count()
        if required_cols:
            lookup = avoid_broadcast_if_large(lookup, staged[table])
        joined = lookup_join(
            df, lookup if required_cols else lookup.filter("count > 1"), key, "left"
        )
        group_cols = [
            (
                F.when(F.col(name).isNotNull(), True).alias(name)
                if name in null_check_cols and name not in pending_keys
                else name
            )
            for name in joined.columns
            if name in (*columns, *pending_keys)
        ]
        df = joined.groupBy(*group_cols).agg(
            F.expr("sum(copies * coalesce(count, 1)) AS copies")
        )
    return df


def build_stops_per_route(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
    visits: DataFrame | None = None,
) -> DataFrame:
    """Count distinct stops and trips per route name, based on stop times.

    Stop times with no matching trip or route are grouped under null names.
    """
    keys = [*scope, *ROUTE_NAME]
    trip_keys = [*scope, "trip_id"]
    trip_lookup = avoid_broadcast_if_large(
        trips.select(*trip_keys, "route_id").distinct(), trips
    )
    if visits is None:
        stack_expr = (
            "stack(2, stop_id, NULL, NULL, trip_id) AS (total_stops, total_trips)"
        )
        with_routes = lookup_join(stop_times, trip_lookup, trip_keys, "left")
        ids_to_count = with_routes.selectExpr(*scope, "route_id", stack_expr).distinct()
    else:
        route_trips = lookup_join(
            stop_times.select(*trip_keys).distinct(), trip_lookup, trip_keys, "left"
        )
        route_stops = visits.selectExpr(*scope, "route_id", "stop_id AS total_stops")
        ids_to_count = union_by_name(
            [route_stops, route_trips.withColumnRenamed("trip_id", "total_trips")]
        )
    counts = count_distinct_across_tables(
        keys, _join_route_names(ids_to_count, routes, scope)
    )
    return _sort_partitions_desc(counts, "total_trips", scope)


def busiest_routes(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
    visits: DataFrame | None = None,
) -> DataFrame:
    """Compute trip, stop and stop event counts and average stops per trip by route name and type.

    Trips without stop times are included. Routes without trips get zero counts and a null average.
    """
    if visits is None:
        visits = aggregate_stop_visits(trips, stop_times, scope)
    keys = [*scope, *ROUTE_NAME_AND_TYPE]
    route_keys = [*scope, "route_id"]
    count_inputs = [
        routes.select(*route_keys),
        trips.selectExpr(*route_keys, "trip_id AS total_trips"),
        visits.selectExpr(*route_keys, "stop_id AS unique_stops", "visits"),
    ]
    with_names = lookup_join(
        union_by_name(count_inputs),
        deduplicate_with_counts(routes, *route_keys, *ROUTE_NAME_AND_TYPE),
        route_keys,
    )
    events_expr = "visits * copies AS total_stop_events"
    counts = count_distinct_across_tables(
        keys,
        with_names.selectExpr(*keys, "total_trips", "unique_stops", events_expr),
        summed=["total_stop_events"],
    )
    # Round half up with integer arithmetic: 201 / 200 must give 1.01, which doubles would miss.
    hundredths = F.expr(
        "(200 * total_stop_events + total_trips) DIV nullif(2 * total_trips, 0)"
    )
    with_average = counts.withColumn("avg_stops_per_trip", hundredths / 100)
    return _sort_partitions_desc(with_average, "total_trips", scope)


def rank_top_routes(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` routes of the busiest-routes mart by trip count, ranked from 1.

    Ranking needs only trip counts, so stops are counted for the top routes only.
    """
    keys = ROUTE_NAME_AND_TYPE
    sort_cols = [F.desc("total_trips"), *map(F.asc_nulls_last, keys)]
    route_trips = union_by_name(
        [routes.select("route_id"), trips.select("route_id", "trip_id")]
    )
    with_names = lookup_join(
        route_trips, routes.select("route_id", *keys).distinct(), "route_id"
    )
    trip_counts = with_names.groupBy(*keys).agg(
        F.count_distinct("trip_id").alias("total_trips")
    )
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("route_rank")
    top_routes = materialize(
        trip_counts.orderBy(*sort_cols).limit(count).select(rank, "*")
    )
    top_route_trips = (
        lookup_join(with_names, top_routes, keys, match_nulls=True)
        .select("route_rank", "trip_id")
        .distinct()
    )
    stop_times_by_rank = lookup_join(stop_times, top_route_trips, "trip_id").groupBy(
        "route_rank"
    )
    stop_counts = stop_times_by_rank.agg(
        F.count_distinct("stop_id").alias("unique_stops")
    )
    return top_routes.join(stop_counts, "route_rank", "left").fillna(
        {"unique_stops": 0}
    )


def build_stop_popularity(
    stops: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
    visits: DataFrame | None = None,
) -> DataFrame:
    """Compute the visit count, route count, earliest arrival and latest departure per stop.

    Times are compared as strings, so `10:00:00` sorts before `7:00:00`.
    """
    if visits is None:
        visits = aggregate_stop_visits(trips, stop_times, scope)
    return build_popularity_from_visits(stops, visits, scope)


def build_popularity_from_visits(
    stops: DataFrame, visits: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the stop popularity mart from the output of `aggregate_stop_visits`."""
    keys = [*scope, "stop_id"]
    stop_metrics = merge_stop_visits(
        visits, keys, F.count_distinct("route_id").alias("routes")
    )
    popularity = lookup_join(
        deduplicate_with_counts(stops, *keys, *_STOP_DETAILS),
        stop_metrics,
        keys,
        "left",
    ).select(
        *keys,
        *_STOP_DETAILS,
        F.coalesce(F.col("visits") * F.col("copies"), F.lit(0)).alias("total_visits"),
        F.coalesce("routes", F.lit(0)).alias("routes_serving_stop"),
        "earliest_arrival",
        "latest_departure",
    )
    return _sort_partitions_desc(popularity, "total_visits", scope)


def build_route_type_summary(routes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count distinct routes and route names per route type. Each unmapped code gets its own row."""
    counts = routes.groupBy(*scope, "route_type").agg(
        F.count_distinct("route_id").alias("total_routes"),
        F.count_distinct("route_short_name").alias("unique_route_names"),
    )
    label = _map_code_to_label("route_type", TRANSIT_TYPES).alias("transit_type")
    labelled = counts.select(*scope, label, "total_routes", "unique_route_names")
    return _sort_partitions_desc(labelled, "total_routes", scope)


def build_direction_analysis(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    scope: Sequence[str] = (),
    visits: DataFrame | None = None,
) -> DataFrame:
    """Count distinct trips and stops per route name, direction and headsign."""
    if visits is None:
        visits = aggregate_stop_visits(trips, stop_times, scope, _TRIP_DETAILS)
    keys = [*scope, *ROUTE_NAME, "direction_id", "trip_headsign"]
    count_inputs = [
        trips.selectExpr(*scope, *_TRIP_DETAILS, "trip_id AS total_trips"),
        visits.selectExpr(*scope, *_TRIP_DETAILS, "stop_id AS unique_stops"),
    ]
    with_direction = union_by_name(count_inputs).filter("direction_id IS NOT NULL")
    labelled = count_distinct_across_tables(
        keys, _join_route_names(with_direction, routes, scope)
    ).select(
        *scope,
        *ROUTE_NAME,
        "direction_id",
        _map_code_to_label("direction_id", DIRECTIONS).alias("direction_label"),
        "trip_headsign",
        "total_trips",
        "unique_stops",
    )
    return _sort_partitions_desc(labelled, "total_trips", scope)


def _sort_partitions_desc(
    df: DataFrame, measure: str, scope: Sequence[str]
) -> DataFrame:
    """Sort within partitions for readable output files. A global sort would require a shuffle."""
    return df.sortWithinPartitions(*scope, F.desc(measure))


def _join_route_names(
    df: DataFrame, routes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace `route_id` with route names: one row per distinct name, or nulls if unmatched."""
    route_names = routes.select(*scope, "route_id", *ROUTE_NAME).distinct()
    return lookup_join(df, route_names, [*scope, "route_id"], "left").drop("route_id")


def _map_code_to_label(column: str, labels: Mapping[str, str]) -> Column:
    cases = [F.when(F.col(column) == code, label) for code, label in labels.items()]
    return F.coalesce(*cases, F.lit(UNKNOWN))
