import math
from collections import Counter
from datetime import date

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    collect_rows,
    run_reference_sql,
    make_stop_times,
    write_dataset,
)
from tripweave.sources.dataset import Dataset
from tripweave.storage.store import TableStore
from tripweave.timetable import jobs
from tripweave.timetable.sampling import flag_sampled_trips


def test_sample_keeps_ten_percent_of_trips_per_route_and_related_rows(
    spark, mixed, tmp_path
):
    sample_report = collect_rows(jobs.sample_feed(spark, mixed, tmp_path))
    route_by_trip = dict(run_reference_sql(mixed, "trip_routes"))
    trip_counts = Counter(route_by_trip.values())
    stop_time_counts = Counter(row[0] for row in read_table(mixed, "raw_stop_times"))
    expected = [
        (trip, route, trip_counts[route], stop_time_counts[trip])
        for trip, route in route_by_trip.items()
    ]
    assert_same_rows([row[:4] for row in sample_report], expected)
    sampled_ids = {row[0] for row in sample_report if row[4]}
    assert Counter(map(route_by_trip.get, sampled_ids)) == {
        r: math.ceil(n / 10) for r, n in trip_counts.items()
    }

    def filter_rows(table, column_index, ids):
        return [
            row for row in read_table(mixed, table) if row[column_index] in ids - {None}
        ]

    sample = Dataset(spark, tmp_path)
    trips = filter_rows("raw_trips", 2, sampled_ids)
    stop_times = filter_rows("raw_stop_times", 0, sampled_ids)
    assert_same_rows(sample.trips, trips)
    assert_same_rows(sample.stop_times, stop_times)
    assert_same_rows(
        sample.routes, filter_rows("raw_routes", 0, {row[0] for row in trips})
    )
    assert_same_rows(
        sample.stops, filter_rows("raw_stops", 0, {row[3] for row in stop_times})
    )


def test_sampling_is_uniform_and_depends_on_seed_not_row_order(spark):
    trips = spark.range(20_000).selectExpr("string(id) AS trip_id", "'R' AS route_id")

    def sample_trip_ids(df, seed):
        return {
            int(row[0])
            for row in collect_rows(
                flag_sampled_trips(df, df, 10, seed).filter("sampled")
            )
        }

    baseline_ids = sample_trip_ids(trips, 1)
    assert baseline_ids == sample_trip_ids(trips.repartition(5), 1)
    assert 150 < len(baseline_ids & sample_trip_ids(trips, 2)) < 250
    assert all(
        150 < n < 250 for n in Counter(trip // 2000 for trip in baseline_ids).values()
    )


def test_departure_board_overwrites_only_target_day(spark, mixed, tmp_path):
    monday = date(2026, 2, 9)
    monday_rows = collect_rows(
        jobs.stop_departure_board(spark, mixed, tmp_path, monday)
    )
    jobs.stop_departure_board(spark, mixed, tmp_path)
    board = jobs.stop_departure_board(spark, mixed, tmp_path)
    assert_matches_sql(board, mixed, "stop_departure_board")
    stored_df = TableStore(spark, tmp_path).read("departure_board").drop("day")
    assert_same_rows(stored_df, monday_rows + collect_rows(board))


def test_stop_spacing_counts_each_route_link_once(spark, tmp_path):
    # A thousandth of a degree of latitude is 111 m.
    stops = [
        (name, None, 43.5 + n / 1000, -79.0) for name, n in zip("ABCD", (0, 1, 4, 14))
    ]
    schedule = [
        ("A", "8:00"),
        ("B", "8:01"),
        ("B", "8:02"),
        ("C", "8:03"),
        ("D", "8:09"),
    ]
    folder = write_dataset(
        tmp_path,
        raw_stops=stops,
        raw_trips=[("R", None, trip, None, None) for trip in ("long", "short")],
        raw_stop_times=make_stop_times("long", *schedule)
        + make_stop_times("short", *schedule[:2], ("?", "9:00")),
    )
    assert_same_rows(
        jobs.route_stop_spacing(spark, folder), [("R", 3, 1, 111, 334.0, 1112)]
    )
