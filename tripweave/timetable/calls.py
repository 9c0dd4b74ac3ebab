"""Build calls: stop times deduplicated to one row per trip and stop sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import is_valid_time, time_to_seconds
from tripweave.functions.geo import DEFAULT_REGION, Region, distance_m, point
from tripweave.models.staging import drop_null_ids
from tripweave.operators.joins import lookup_join, avoid_broadcast_if_large
from tripweave.operators.ordered import SkewAwareGroups, Scan, next_non_null
from tripweave.operators.sizing import make_repartitioner


def get_stop_visits(stop_times: DataFrame) -> DataFrame:
    """Return stop times with non-null IDs, parsing valid times into `arrival_s` and `departure_s`."""
    return _with_times_in_seconds(drop_null_ids("stop_times", stop_times))


def get_departures(stop_times: DataFrame) -> DataFrame:
    """Return distinct (`trip_id`, `stop_id`, `departure_s`) rows with a valid departure time."""
    valid_departures = get_stop_visits(stop_times).filter(
        is_valid_time("departure_time")
    )
    return valid_departures.select("trip_id", "stop_id", "departure_s").distinct()


def count_calls_per_trip(stop_times: DataFrame) -> DataFrame:
    """Count each trip's non-null (`numbered_rows`) and distinct (`calls`) stop sequence numbers.

    Sequence numbers are aggregated into 64-bit masks, which reduces the shuffle from one row per
    call to roughly one row per trip.
    """
    bitmasks = stop_times.groupBy("trip_id", F.shiftright("stop_sequence", 6)).agg(
        F.count("stop_sequence").alias("numbered_rows"),
        F.expr("bit_or(shiftleft(1L, stop_sequence & 63)) AS mask"),
    )
    return bitmasks.groupBy("trip_id").agg(
        F.sum("numbered_rows").alias("numbered_rows"),
        F.expr("coalesce(sum(bit_count(mask)), 0) AS calls"),
    )


def get_stop_positions(stops: DataFrame, region: Region = DEFAULT_REGION) -> DataFrame:
    """Return one `position` per stop, taking its minimum coordinate pair within `region`."""
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    stops_in_region = stops.filter(
        F.col("stop_id").isNotNull() & region.contains(lat, lon)
    )
    return stops_in_region.groupBy("stop_id").agg(
        F.min(point(lat, lon)).alias("position")
    )


def with_distance(links: DataFrame, positions: DataFrame) -> DataFrame:
    """Add both stop positions and `distance_m` to each link, dropping links missing a position."""
    for side in ("from", "to"):
        links = lookup_join(
            links,
            positions.toDF(f"{side}_stop_id", f"{side}_position"),
            f"{side}_stop_id",
        )
    return links.withColumn(
        "distance_m", distance_m(F.col("from_position"), F.col("to_position"))
    )


def trip_routes(trips: DataFrame) -> DataFrame:
    """Return the minimum `route_id` for each trip, or null if it has none."""
    valid_trips = trips.filter("trip_id IS NOT NULL")
    trip_routes = valid_trips.groupBy("trip_id").agg(
        F.min("route_id").alias("route_id")
    )
    return avoid_broadcast_if_large(trip_routes, trips)


def get_distinct_trip_records(trips: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations of `trip_id`, `route_id` and `columns` where both IDs are set."""
    valid_trips = trips.filter("trip_id IS NOT NULL AND route_id IS NOT NULL")
    return avoid_broadcast_if_large(
        valid_trips.select("trip_id", "route_id", *columns).distinct(), trips
    )


def deduplicate_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Keep each trip's minimum record by `columns`, ignoring records with a null in any of them."""
    complete_trips = trips.dropna(subset=["trip_id", *columns])
    deduplicated = complete_trips.groupBy("trip_id").agg(
        F.min(F.struct(*columns)).alias("listing")
    )
    return deduplicated.select("trip_id", "listing.*")


class Calls:
    """Deduplicated stop times, with skew-aware joins and ordered scans by trip.

    Rows are deduplicated on trip and stop sequence, keeping the minimum by stop and times. `rows`
    has `trip_id`, `stop_sequence` and `stop_id`. If `timed` is set, it also has arrival and
    departure times, as strings and in seconds. `of_trips` filters the calls to the `trip_id`s in
    another table. `positions` adds each stop's `position` before the rows are sorted by trip, which
    avoids a second sort. `max_rows` is the input row count, an upper bound on the number of calls.
    """

    def __init__(
        self,
        stop_times: DataFrame,
        timed: bool = True,
        of_trips: DataFrame | None = None,
        positions: DataFrame | None = None,
    ):
        self.max_rows = stop_times.count()
        self._trips = SkewAwareGroups(
            stop_times.filter("trip_id IS NOT NULL"), "trip_id"
        )
        valid_rows = drop_null_ids("stop_times", stop_times).filter(
            "stop_sequence IS NOT NULL"
        )
        if of_trips is not None:
            trip_ids = avoid_broadcast_if_large(
                of_trips.select("trip_id").distinct(), of_trips
            )
            valid_rows = self._trips.join(valid_rows, trip_ids, "left_semi")
        value_cols = (
            ["stop_id", "arrival_time", "departure_time"] if timed else ["stop_id"]
        )
        if positions is not None:
            valid_rows = lookup_join(valid_rows, positions, "stop_id", "left")
            value_cols = [*value_cols, "position"]
        if self._trips.oversized is None:
            valid_rows = make_repartitioner(stop_times.sparkSession, self.max_rows)(
                valid_rows, "trip_id"
            )
        deduplicated = self._trips.least_rows(valid_rows, "stop_sequence", value_cols)
        self.rows = _with_times_in_seconds(deduplicated) if timed else deduplicated

    def join_trips(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Join `df`, which must derive from these calls, to `other` on `trip_id`."""
        return self._trips.join(df, other)

    def along_trips(
        self, df: DataFrame, split_by: Sequence[str] = (), **scans: Scan
    ) -> DataFrame:
        """Scan `df`, which must derive from these calls, per trip in `stop_sequence` order."""
        return self._trips.scan(df, ["stop_sequence"], split_by, **scans)

    def hops(self) -> DataFrame:
        """Pair consecutive calls of each trip as `from_stop_id`, `to_stop_id` and `run_s`.

        Requires `timed=True`. The run time is null if either time is missing or the arrival
        precedes the departure.
        """
        with_next = self.along_trips(
            self.rows, next=next_non_null(F.struct("stop_id", "arrival_s"))
        )
        return with_next.filter("next IS NOT NULL").selectExpr(
            "trip_id",
            "stop_sequence",
            "stop_id AS from_stop_id",
            "next.stop_id AS to_stop_id",
            "if(next.arrival_s >= departure_s, next.arrival_s - departure_s, NULL) AS run_s",
        )


def _with_times_in_seconds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "arrival_s": time_to_seconds("arrival_time"),
            "departure_s": time_to_seconds("departure_time"),
        }
    )
