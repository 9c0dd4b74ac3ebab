"""Schedule adherence metrics computed from realtime trip updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.clock import HOUR_S
from tripweave.operators import quantiles
from tripweave.operators.joins import lookup_join, semi_join, sum_across_tables
from tripweave.operators.ordered import (
    SkewAwareGroups,
    next_non_null,
    previous_non_null,
)
from tripweave.operators.sizing import make_repartitioner
from tripweave.realtime.observations import (
    EARLY_THRESHOLD_S,
    LATE_THRESHOLD_S,
    RUN_KEYS,
    observations,
    filter_reported_dates,
    get_reported_runs,
    get_run_calls,
)
from tripweave.timetable.calls import (
    Calls,
    deduplicate_trips,
    trip_routes,
    get_stop_visits,
)
from tripweave.timetable.service_days import daily_totals


def compute_punctuality(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute early, on-time and late arrival counts and delay statistics per route and day."""
    route_observations = lookup_join(
        observations(updates), trip_routes(trips), "trip_id", "left"
    )
    delay = F.col("value")
    on_time_count = quantiles.count(delay.between(EARLY_THRESHOLD_S, LATE_THRESHOLD_S))
    group_keys = ["route_id", "service_date"]
    repartition = make_repartitioner(updates.sparkSession, updates.count())
    return quantiles.distribution(
        route_observations, group_keys, F.col("arrival_delay"), repartition
    ).agg(
        quantiles.count().alias("observations"),
        quantiles.count(delay < EARLY_THRESHOLD_S).alias("early"),
        on_time_count.alias("on_time"),
        quantiles.count(delay > LATE_THRESHOLD_S).alias("late"),
        (on_time_count / quantiles.count()).alias("on_time_share"),
        (quantiles.total() / quantiles.count()).alias("mean_delay_s"),
        quantiles.percentile(50).cast("int").alias("p50_delay_s"),
        quantiles.percentile(90).cast("int").alias("p90_delay_s"),
    )


def compute_segment_delays(calls: Calls, updates: DataFrame) -> DataFrame:
    """Compute the delay added between consecutive stops, using runs observed at both."""
    calls_with_next = calls.along_trips(
        get_run_calls(calls, updates),
        ["service_date"],
        next=next_non_null(F.struct("stop_id", "arrival_delay")),
    )
    segment_delays = calls_with_next.selectExpr(
        "stop_id AS from_stop_id",
        "next.stop_id AS to_stop_id",
        "bigint(next.arrival_delay) - arrival_delay AS gain_s",
    ).filter("gain_s IS NOT NULL")
    return quantiles.distribution(
        segment_delays, ["from_stop_id", "to_stop_id"], F.col("gain_s")
    ).agg(
        quantiles.count().alias("passages"),
        quantiles.total().alias("total_gain_s"),
        quantiles.median().alias("median_gain_s"),
    )


def compute_running_time_overruns(
    trips: DataFrame, calls: Calls, updates: DataFrame, percentile: int
) -> DataFrame:
    """Compute running time overruns per route and start hour, for runs observed at both terminals.

    `advised_change_s` is the adjustment to the scheduled running time that would have covered
    `percentile` percent of those runs. It is negative when the schedule has slack.
    """
    call = F.struct("stop_sequence", "departure_s", "arrival_delay")
    calls_by_run = get_run_calls(calls, updates).groupBy(*RUN_KEYS)
    endpoints = calls_by_run.agg(F.min(call).alias("first"), F.max(call).alias("last"))
    overruns = (
        lookup_join(endpoints, trip_routes(trips), "trip_id")
        .filter("first.stop_sequence < last.stop_sequence")
        .selectExpr(
            "route_id",
            f"int(first.departure_s DIV {HOUR_S}) AS start_hour",
            "bigint(last.arrival_delay) - first.arrival_delay AS overrun_s",
        )
        .dropna()
    )
    return quantiles.distribution(
        overruns, ["route_id", "start_hour"], F.col("overrun_s")
    ).agg(
        quantiles.count().alias("runs"),
        quantiles.count(F.col("value") > 0).alias("slow_runs"),
        quantiles.median().alias("median_overrun_s"),
        quantiles.percentile(percentile).alias("advised_change_s"),
    )


def rank_stops_by_delay(
    stops: DataFrame,
    trips: DataFrame,
    updates: DataFrame,
    top_n: int,
    min_observations: int,
) -> DataFrame:
    """Return the `top_n` stops with the highest median delay on each route."""
    route_observations = lookup_join(
        observations(updates), trip_routes(trips), "trip_id"
    )
    keys = ["route_id", "stop_id"]
    medians = quantiles.distribution(
        route_observations.dropna(subset=keys), keys, F.col("arrival_delay")
    ).agg(
        quantiles.count().alias("observations"),
        quantiles.median().alias("median_delay_s"),
    )
    # Spark applies the rank limit in each task before the shuffle, so large routes cause no skew.
    rank_window = Window.partitionBy("route_id").orderBy(
        F.desc("median_delay_s"), "stop_id"
    )
    most_delayed = (
        medians.filter(F.col("observations") >= min_observations)
        .withColumn("stop_rank", F.row_number().over(rank_window))
        .filter(F.col("stop_rank") <= top_n)
    )
    stop_names = stops.groupBy("stop_id").agg(F.min("stop_name").alias("stop_name"))
    return lookup_join(most_delayed, stop_names, "stop_id", "left").select(
        "route_id",
        "stop_rank",
        "stop_id",
        "stop_name",
        "observations",
        "median_delay_s",
    )


def compute_bunching(
    trips: DataFrame, stop_times: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count consecutive arrivals at a stop with under half the scheduled headway, and overtakes."""
    visit_keys = ["trip_id", "stop_sequence", "stop_id"]
    route_keys = ["route_id", "direction_id"]
    tracked_visits = semi_join(get_stop_visits(stop_times), updates, "trip_id")
    scheduled_arrivals = (
        tracked_visits.groupBy(*visit_keys)
        .agg(F.min("arrival_s").alias("planned_s"))
        .dropna()
    )
    matched_observations = lookup_join(
        observations(updates), scheduled_arrivals, visit_keys
    )
    arrivals = lookup_join(
        matched_observations, deduplicate_trips(trips, *route_keys), "trip_id"
    )
    arrival_pairs = SkewAwareGroups(updates, "service_date", "stop_id").scan(
        arrivals.withColumn("actual_s", F.col("planned_s") + F.col("arrival_delay")),
        ["actual_s", "planned_s", "trip_id", "stop_sequence"],
        split_by=route_keys,
        ahead=previous_non_null(F.struct("trip_id", "planned_s", "actual_s")),
    )
    is_bunched = "2 * (actual_s - ahead.actual_s) < abs(planned_s - ahead.planned_s)"
    return (
        arrival_pairs.filter("ahead.trip_id <> trip_id")
        .groupBy(*route_keys, "service_date")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.expr(is_bunched)).alias("bunched"),
            F.count_if(F.expr("planned_s < ahead.planned_s")).alias("overtaken"),
        )
    )


def compute_coverage(
    trips: DataFrame, dates: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count the scheduled trips that were tracked, cancelled or unreported, per day and route."""
    dates = filter_reported_dates(dates, updates)
    trip_services = trips.select("trip_id", "service_id").distinct()
    trip_lookup = lookup_join(trip_services, trip_routes(trips), "trip_id")
    matched_runs = lookup_join(get_reported_runs(updates), trip_lookup, "trip_id")
    reported = (
        lookup_join(matched_runs, dates, ["service_id", "service_date"], "left_semi")
        .select(*RUN_KEYS, "route_id", "cancelled")
        .distinct()
        .selectExpr(
            "service_date",
            "route_id",
            "int(NOT cancelled) AS tracked",
            "int(cancelled) AS cancelled",
        )
    )
    scheduled = daily_totals(trip_lookup, dates).withColumnRenamed("trips", "scheduled")
    counts = sum_across_tables(["service_date", "route_id"], scheduled, reported)
    return counts.withColumn("silent", F.expr("scheduled - tracked - cancelled"))
