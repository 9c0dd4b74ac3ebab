import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_dataset,
)
from tripweave.functions.clock import load_time
from tripweave.models import jobs
from tripweave.models.marts import busiest_routes
from tripweave.models.staging import read_staged
from tripweave.quality.jobs import expectation_suite_summary
from tripweave.quality.suites import SizeBounds
from tripweave.sources.dataset import Dataset
from tripweave.sources.synthetic import generate_synthetic_feed
from tripweave.storage.store import TableStore


@pytest.fixture(scope="module")
def synthetic(spark):
    feed = generate_synthetic_feed(spark).items()
    return Dataset(
        spark,
        **{
            f"raw_{table}": df.withColumn("loaded_at", load_time())
            for table, df in feed
        },
    )


def test_builds_marts_from_synthetic_feed_and_overwrites_on_rebuild(
    spark, synthetic, mixed, tmp_path
):
    jobs.build_models(spark, synthetic, tmp_path)
    store = TableStore(spark, tmp_path)
    marts = {name: collect_rows(store.read(name)) for name in store.tables}
    assert spark.sql("SELECT * FROM stg_stop_times").count() == 1000
    assert len(marts["fct_trip_stops"]) == 1000
    assert not any(None in row for row in marts["fct_trip_stops"])
    assert [row[2:] for row in marts["fct_stops_per_route"]] == [(10, 10)] * 10
    assert [row[3:] for row in marts["fct_busiest_routes"]] == [
        (10, 10, 100, 10.0)
    ] * 10
    assert marts["fct_route_type_summary"] == [("Bus", 10, 10)]
    directions = sorted((row[3], *row[5:]) for row in marts["fct_direction_analysis"])
    assert directions == [("Inbound", 1, 10)] * 50 + [("Outbound", 1, 10)] * 50
    stops = {row[0]: row[4:] for row in marts["fct_stop_popularity"]}
    assert stops["S1"] == (100, 10, "7:00:00", "7:01:00")
    assert stops["S50"] == (0, 0, None, None)

    jobs.build_models(spark, mixed, tmp_path)
    for name in marts:
        assert_matches_sql(TableStore(spark, tmp_path).read(name), mixed, name)


def test_synthetic_feed_fails_only_row_count_expectations(spark, synthetic):
    assert_same_rows(
        expectation_suite_summary(spark, synthetic, SizeBounds(route_rows=(10, 10))),
        [
            ("routes", 5, 5, True, []),
            ("stops", 7, 8, False, ["row_count:*"]),
            ("trips", 4, 5, False, ["row_count:*"]),
            ("busiest_routes", 5, 5, True, []),
        ],
    )


def test_busiest_routes_average_rounds_half_up(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        raw_routes=[("R1", None, "1", "One", "3"), ("R2", None, "2", "Idle", None)],
        raw_trips=[("R1", "WKD", f"T{n}", None, None) for n in range(200)],
        raw_stop_times=[("T0", None, None, "S1", n) for n in range(201)],
    )
    assert_same_rows(
        jobs.fct_busiest_routes(spark, data_dir),
        [("1", "One", "3", 200, 1, 201, 1.01), ("2", "Idle", None, 0, 0, 0, None)],
    )


def test_busiest_routes_scans_stop_times_once_with_column_pruning(spark, mixed, capsys):
    staged = read_staged(spark, mixed, "routes", "trips", "stop_times")
    busiest_routes(**staged).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("raw_stop_times.parquet") == 1
    assert "ReadSchema: struct<trip_id:string,stop_id:string>" in plan
    assert "PushedFilters: [IsNotNull(trip_id), IsNotNull(stop_id)]" in plan
    assert "Expand" not in plan
