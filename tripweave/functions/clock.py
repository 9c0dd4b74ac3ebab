"""Expressions for GTFS times such as `7:05:00` or `25:10:00`, relative to the service date."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Hours have at most two digits, so there are 360,000 possible times. Jobs that pre-aggregate
# a group to one row per second before sorting it rely on this bound.
_VALID_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def is_valid_time(column: str) -> Column:
    """Return whether the string is a well-formed time, or null for null input."""
    return F.col(column).rlike(_VALID_TIME_PATTERN)


def has_malformed_time() -> Column:
    """Return whether the arrival or departure time is non-null but malformed."""
    both_valid = is_valid_time("arrival_time") & is_valid_time("departure_time")
    return both_valid.eqNullSafe(False)


def time_to_seconds(column: str) -> Column:
    """Convert a time string to seconds after midnight as a bigint, or null if invalid."""
    hours = f"bigint(substring_index({column}, ':', 1))"
    minutes, seconds = (
        f"bigint(substring({column}, {start}, 2))" for start in (-5, -2)
    )
    return F.when(
        is_valid_time(column),
        F.expr(f"{hours} * {HOUR_S} + {minutes} * 60 + {seconds}"),
    )


def hour_of_day(time_s: Column) -> Column:
    """Return the hour of day (0-23), wrapping around at 24:00:00."""
    return F.pmod(F.floor(time_s / HOUR_S), F.lit(24)).cast("int")


def local_time(service_date: Column, time_s: Column) -> Column:
    """Return the local timestamp `time_s` seconds after midnight on the date, ignoring DST."""
    return service_date.cast("timestamp_ntz") + time_s * interval(1)


def interval(duration_s: int) -> Column:
    return F.expr(f"INTERVAL {duration_s:d} SECONDS")


def load_time() -> Column:
    """Return the current UTC time as a literal, so all rows in a load share the same value."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat()).cast("timestamp_ntz")
