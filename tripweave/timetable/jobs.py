"""Timetable validation and analysis jobs for a single feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.geo import DEFAULT_REGION, Region
from tripweave.models.staging import read_staged
from tripweave.schemas import literal_table, raw_name
from tripweave.sources.dataset import Dataset, Source
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, replace, upsert
from tripweave.timetable import faults, frequency, rollup, sampling, service_days, trips
from tripweave.timetable.calls import Calls, get_stop_positions


def timetable_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each trip's stop times and return one row per call and fault.

    The faults are `bad_time`, `untimed_end`, `departs_before_arrival`, `runs_backwards` and
    `single_call`. Any of them can mislead a journey planner.
    """
    return faults.find_time_faults(Calls(Dataset.open(spark, source).stop_times))


def implausible_speeds(
    spark: SparkSession,
    source: Source,
    max_speed_kmh: float = 150.0,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """List hops whose scheduled speed exceeds `max_speed_kmh`.

    These indicate an incorrect stop position or time. Speeds use straight-line distance and a
    minimum run time of one minute.
    """
    dataset = Dataset.open(spark, source)
    positions = get_stop_positions(dataset.stops, region)
    return faults.find_speed_violations(
        Calls(dataset.stop_times), positions, max_speed_kmh
    )


def duplicate_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips with different IDs but the same route, service and timetable.

    Duplicates inflate a route's trip count. Returns one row per trip in a duplicate group, with the
    trip ID to keep and the group size.
    """
    dataset = Dataset.open(spark, source)
    return faults.find_duplicate_trips(dataset.trips, Calls(dataset.stop_times))


def interpolate_stop_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each call's times in seconds, interpolating missing values.

    Many feeds provide times only for their main stops. Intermediate calls are spaced evenly, and
    `time_source` marks each time as provided, interpolated or unknown.
    """
    return trips.interpolated_calls(Calls(Dataset.open(spark, source).stop_times))


def trip_summary(
    spark: SparkSession, source: Source, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Return one row per trip with its first and last stops, start and end times, and length.

    The length is the sum of straight-line distances between stops that have a position.
    """
    dataset = Dataset.open(spark, source)
    return trips.summaries(
        Calls(dataset.stop_times, positions=get_stop_positions(dataset.stops, region))
    )


def route_stop_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct stop patterns for each route and direction.

    Rank 1 has the most trips and is the pattern to show on a map. The others are branches, short
    turns or data errors.
    """
    dataset = Dataset.open(spark, source)
    return trips.stop_patterns(dataset.trips, Calls(dataset.stop_times, timed=False))


def segment_run_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, median and maximum scheduled run time between consecutive stops.

    A wide spread indicates a segment where the timetable allows for congestion. Hops without valid
    times contribute only to the `hops` count.
    """
    return trips.run_times(Calls(Dataset.open(spark, source).stop_times))


def route_stop_spacing(
    spark: SparkSession,
    source: Source,
    short_m: int = 200,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Compute stop spacing for each route and count the links shorter than `short_m`.

    Closely spaced stops slow a route down and are candidates for consolidation.
    """
    dataset = Dataset.open(spark, source)
    positions = get_stop_positions(dataset.stops, region)
    return trips.stop_spacing(
        dataset.trips, Calls(dataset.stop_times, timed=False), positions, short_m
    )


def stop_service_span(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the service span and trip count for each stop.

    Times are compared in seconds, so `7:00:00` comes before `10:00:00`. Every stop in the stops
    table has a row, even if no trip serves it.
    """
    dataset = Dataset.open(spark, source)
    return frequency.compute_service_spans(dataset.stops, dataset.stop_times)


def stop_headways(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the frequency and regularity of scheduled service.

    Returns one row per stop, route, direction and service, with headway statistics and the mean
    wait for a rider arriving at random.
    """
    dataset = Dataset.open(spark, source)
    return frequency.compute_headways(dataset.trips, dataset.stop_times)


def route_hourly_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Count the trips that start in each hour, per route and service.

    Every hour from the first start to the last has a row, so service gaps appear as zeros.
    Hours after midnight continue from 24.
    """
    dataset = Dataset.open(spark, source)
    return frequency.count_hourly_departures(dataset.trips, dataset.stop_times)


def peak_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a lower bound on the number of vehicles needed per route and service.

    Each row has the peak number of concurrent trips, the first second at which that peak occurs,
    and the total vehicle hours.
    """
    dataset = Dataset.open(spark, source)
    return frequency.compute_peak_vehicles(dataset.trips, dataset.stop_times)


def service_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct routes, trips and stops at network, mode, route and direction level.

    `grain` identifies each row's aggregation level. Routes share stops, so the counts are not
    additive and dashboards cannot derive totals by summing finer-grained rows.
    """
    return rollup.compute_service_totals(
        **read_staged(spark, source, "routes", "trips", "stop_times")
    )


def daily_route_service(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips and stop events per route and calendar date.

    The marts count every trip regardless of when it runs. This job applies the calendar and its
    exceptions, so the counts reflect weekends and holidays.
    """
    dataset = Dataset.open(spark, source)
    dates = service_days.service_dates(dataset.calendar, dataset.exceptions)
    return service_days.daily_service(dataset.trips, dataset.stop_times, dates)


def stop_departure_board(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    day: date = service_days.DEFAULT_DAY,
) -> DataFrame:
    """Upsert each stop's departures for one calendar day into the `departure_board` table.

    Includes trips from earlier service dates that run past midnight. Rows stored for other days
    are unchanged.
    """
    dataset = Dataset.open(spark, source)
    store = TableStore(spark, output_dir)
    start_date = service_days.first_date_reaching(day)
    dates = service_days.service_dates(
        dataset.calendar, dataset.exceptions, start_date, day
    )
    board = service_days.departure_board(dataset.trips, dataset.stop_times, dates, day)
    upsert_keys = literal_table(spark, [(day,)], "day date")
    store.commit(
        {"departure_board": upsert(board.withColumn("day", F.lit(day)), upsert_keys)}
    )
    return store.read("departure_board").filter(F.col("day") == day).drop("day")


def sample_feed(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a small development feed by sampling one in `one_in` trips from each route.

    Sampled trips keep all their stop times, stops and routes, so other jobs can use the output
    directory as a source. Returns every trip with a `sampled` flag.
    """
    dataset = Dataset.open(spark, source)
    flagged_trips = materialize(
        sampling.flag_sampled_trips(dataset.trips, dataset.stop_times, one_in, seed)
    )
    sampled_feed = sampling.filter_feed_by_trips(
        dataset.feed(), flagged_trips.filter("sampled")
    )
    writes = {raw_name(table): replace(df) for table, df in sampled_feed.items()}
    TableStore(spark, output_dir).commit(writes)
    return flagged_trips
