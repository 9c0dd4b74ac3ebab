"""Validate raw stop times and split them into clean and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import has_malformed_time
from tripweave.models.staging import STAGED_COLUMNS
from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import SkewAwareGroups, previous_non_null
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, replace

CLEAN = "clean_stop_times"
QUARANTINE = "quarantined_stop_times"


def with_quarantine_reason(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Tag each raw stop time with the first matching quarantine `reason`, or null if it is valid.

    Among otherwise valid rows with the same trip and stop sequence, only the first stays clean,
    ordered by stop ID, arrival time and departure time with nulls last.
    """

    def build_key_lookup(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.lit(True).alias(f"known_{key}")).distinct()

    columns = STAGED_COLUMNS["stop_times"]
    trip_groups = SkewAwareGroups(stop_times, "trip_id")
    joined_df = lookup_join(
        stop_times.select(*columns),
        build_key_lookup(stops, "stop_id"),
        "stop_id",
        "left",
    )
    joined_df = trip_groups.join(joined_df, build_key_lookup(trips, "trip_id"), "left")
    row_level_reason = (
        F.when(
            F.expr("trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL"),
            "null_key",
        )
        .when(F.col("known_trip_id").isNull(), "unknown_trip")
        .when(F.col("known_stop_id").isNull(), "unknown_stop")
        .when(has_malformed_time(), "bad_time")
    )
    ordered_df = trip_groups.scan(
        joined_df.select(*columns, row_level_reason.alias("reason")),
        [
            "stop_sequence",
            *map(F.asc_nulls_last, ("stop_id", "arrival_time", "departure_time")),
        ],
        last_sound=previous_non_null(
            F.when(F.col("reason").isNull(), F.col("stop_sequence"))
        ),
    )
    duplicate_reason = F.when(
        F.col("last_sound") == F.col("stop_sequence"), "repeated_key"
    )
    return ordered_df.select(
        *columns, F.coalesce("reason", duplicate_reason).alias("reason")
    )


def split_stop_times(
    store: TableStore, stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> None:
    """Write the clean and quarantine tables after reconciling their row counts with the input."""
    validated_df = materialize(with_quarantine_reason(stops, trips, stop_times))
    clean_count, quarantined_count = validated_df.selectExpr(
        "count_if(reason IS NULL)", "count(reason)"
    ).first()
    input_count = stop_times.count()
    if clean_count + quarantined_count != input_count:
        raise RuntimeError(
            f"{clean_count} clean and {quarantined_count} quarantined rows came from {input_count}"
        )
    store.commit(
        {
            CLEAN: replace(validated_df.filter("reason IS NULL").drop("reason")),
            QUARANTINE: replace(validated_df.filter("reason IS NOT NULL")),
        }
    )
