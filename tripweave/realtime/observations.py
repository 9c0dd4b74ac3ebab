"""Derive the final state of each run (a trip on a service date) and its calls from realtime updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import interval, local_time
from tripweave.operators.joins import lookup_join, semi_join
from tripweave.operators.ordered import next_non_null, previous_non_null
from tripweave.operators.sizing import make_repartitioner, skew_aware_group_by
from tripweave.timetable.calls import Calls

RUN_KEYS = ("service_date", "trip_id")
REPORT_ORDER = ("reported_at", "update_id")

# A vehicle is on time from a minute early to five minutes late.
EARLY_THRESHOLD_S = -60
LATE_THRESHOLD_S = 300

# Matches updates that have a delay for a stop the vehicle actually served.
HAS_OBSERVED_DELAY = "arrival_delay IS NOT NULL AND coalesce(schedule_relationship, 'SCHEDULED') = 'SCHEDULED'"


def observations(updates: DataFrame) -> DataFrame:
    """Return the latest update for each call of each run, if it has an observed delay.

    Taking the latest update lets corrections supersede earlier values.
    """
    call_keys = [*RUN_KEYS, "stop_sequence"]
    update_struct = F.struct(
        *REPORT_ORDER, "stop_id", "schedule_relationship", "arrival_delay"
    )
    latest_df = skew_aware_group_by(updates.dropna(subset=call_keys), *call_keys).agg(
        F.max(update_struct).alias("report")
    )
    observed_df = latest_df.select(*call_keys, "report.*").filter(HAS_OBSERVED_DELAY)
    return observed_df.select(*call_keys, "stop_id", "arrival_delay", "reported_at")


def get_reported_runs(updates: DataFrame) -> DataFrame:
    """Return each reported run with a `cancelled` flag based on its latest update."""
    latest_status = F.max_by("schedule_relationship", F.struct(*REPORT_ORDER))
    is_cancelled = latest_status.eqNullSafe("CANCELED").alias("cancelled")
    return updates.dropna(subset=list(RUN_KEYS)).groupBy(*RUN_KEYS).agg(is_cancelled)


def filter_reported_dates(dates: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter `dates` to rows whose `service_date` has at least one update."""
    return semi_join(dates, updates, "service_date")


def get_run_calls(calls: Calls, updates: DataFrame) -> DataFrame:
    """Return all calls of every reported run, with `arrival_delay` where it was observed."""
    scheduled_calls = lookup_join(
        calls.rows, get_reported_runs(updates).select(*RUN_KEYS), "trip_id"
    )
    call_keys = [*RUN_KEYS, "stop_sequence"]
    delays = observations(updates).select(*call_keys, "arrival_delay")
    repartition = make_repartitioner(
        updates.sparkSession, calls.max_rows + updates.count()
    )
    return repartition(scheduled_calls, *call_keys).join(
        repartition(delays, *call_keys), call_keys, "left"
    )


def compute_realized_calls(calls: Calls, updates: DataFrame) -> DataFrame:
    """Compute the scheduled and realized arrival times for every call of each observed run.

    Missing delays are forward-filled from the nearest preceding observed call.
    """
    delay = F.col("arrival_delay")
    calls_with_delays = calls.along_trips(
        get_run_calls(calls, updates),
        ["service_date"],
        before=previous_non_null(delay),
        after=next_non_null(delay),
    )
    delay_source = F.when(delay.isNotNull(), "observed").when(
        F.col("before").isNotNull(), "carried"
    )
    return (
        calls_with_delays.filter("coalesce(arrival_delay, before, after) IS NOT NULL")
        .select(
            *RUN_KEYS,
            "stop_sequence",
            "stop_id",
            local_time(F.col("service_date"), F.col("arrival_s")).alias("scheduled_at"),
            F.coalesce(delay, "before").alias("delay_s"),
            delay_source.otherwise("none").alias("delay_source"),
        )
        .withColumn(
            "realized_at", F.col("scheduled_at") + F.col("delay_s") * interval(1)
        )
    )
