"""Check that large feeds are processed in small tasks with narrow rows. All data is synthetic."""

import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_dataset,
)
from tripweave.learning import delays, late_finish
from tripweave.models import marts
from tripweave.models.staging import read_staged
from tripweave.operators import sizing
from tripweave.sketches import counts
from tripweave.sources.dataset import Dataset


@pytest.fixture(scope="module")
def dealing_spark(spark):
    """Return a session with broadcasts disabled and a task row limit that forces repartitioning."""
    session = spark.newSession()
    session.conf.set("spark.tripweave.maxTaskRows", "1000")
    session.conf.set("spark.tripweave.maxBroadcastRows", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def non_coalescible_shuffle_keys(df) -> list[str]:
    """Return the keys of each shuffle whose partitions AQE cannot coalesce by byte size."""
    shuffles = re.findall(
        r"hashpartitioning\((.*)\), REPARTITION_BY_NUM", get_executed_plan(df)
    )
    return [" ".join(re.findall(r"(\w+)#", keys)) for keys in shuffles]


@pytest.mark.parametrize("count", [10_000, 100_000])
def test_partition_size_stays_bounded_as_input_grows(dealing_spark, count):
    repartitioned_df = sizing.make_repartitioner(dealing_spark, count)(
        dealing_spark.range(count), "id"
    )
    sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == count and max(sizes) < 1200


def test_skewed_group_is_aggregated_across_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.tripweave.maxTaskRows", "10")
    session.conf.set("spark.tripweave.maxGroupRows", "10")
    df = session.range(100).selectExpr("greatest(id, 97) AS key", "string(id) AS text")
    aggregated_df = sizing.skew_aware_group_by(df, "key").agg(
        F.min("text"), F.count("*")
    )
    assert non_coalescible_shuffle_keys(aggregated_df) == ["key _input"]
    assert_same_rows(aggregated_df, [(97, "0", 98), (98, "98", 1), (99, "99", 1)])


def test_delays_are_repartitioned_before_sketching(dealing_spark):
    trips = dealing_spark.range(2).selectExpr(
        "string(id) trip_id", "'R' || id route_id"
    )
    updates = dealing_spark.range(600).selectExpr(
        "id update_id",
        "string(id % 2) trip_id",
        "DATE'2026-02-10' service_date",
        "'A' stop_id",
        "int(id) stop_sequence",
        "'SCHEDULED' schedule_relationship",
        "int(id DIV 2 + 1) arrival_delay",
        "TIMESTAMP_NTZ'2026-02-10 08:00' reported_at",
    )
    percentiles = counts.estimate_delay_percentiles(trips, updates)
    assert any(
        "stop_sequence" in keys for keys in non_coalescible_shuffle_keys(percentiles)
    )
    groups = [("network", None, 600), ("route", "R0", 300), ("route", "R1", 300)]
    assert_same_rows(
        collect_rows(percentiles), [(*group, 150.0, 270.0, 297.0) for group in groups]
    )


def test_wide_fact_packs_times_for_joins_and_restores_them_losslessly(
    dealing_spark, tmp_path
):
    # The malformed times are synthetic test cases.
    times = [
        "00:00:00",
        "08:05:09",
        "25:61:00",
        "99:99:99",
        "8:05:09",
        "108:05:09",
        "-1:00:00",
    ]
    times += ["08:05:09\n", " 08:05:09", "\u0660\u0668:05:09", "080509", "", None]
    stop_sequences = [0, 1, 4095, 4096, -1, 2**31 - 1, None]
    folder = write_dataset(
        tmp_path,
        raw_trips=[("R", "S", "T", "North", "0")],
        raw_stop_times=[
            ("T", a, d, "A", n) for a, d, n in product(times, times, stop_sequences)
        ],
    )
    fact = marts.build_trip_stops(**read_staged(dealing_spark, folder))
    plan = get_executed_plan(fact)
    plan_between_joins = plan[
        plan.index("Join [coalesce(variant") : plan.index("Join [coalesce(trip_id")
    ]
    assert "arrival_time" not in plan_between_joins
    assert_matches_sql(fact, folder, "fct_trip_stops")


def build_observation_features(dataset):
    return delays.described_observations(
        dataset.trips, dataset.stop_times, dataset.updates
    )


def test_observations_and_stop_times_are_repartitioned_on_join_keys(
    spark, dealing_spark, mixed
):
    features = build_observation_features(Dataset(dealing_spark, mixed))
    assert non_coalescible_shuffle_keys(features).count("trip_id stop_sequence") == 2
    assert not re.search("SortMergeJoin .*LeftSemi", get_executed_plan(features))
    assert_same_rows(
        features, collect_rows(build_observation_features(Dataset(spark, mixed)))
    )


def test_observations_are_repartitioned_before_building_run_features(
    spark, dealing_spark, mixed
):
    actual, expected = (
        late_finish.build_run_features(
            build_observation_features(dataset), dataset.stop_times
        )
        for dataset in (Dataset(dealing_spark, mixed), Dataset(spark, mixed))
    )
    assert "service_date trip_id" in non_coalescible_shuffle_keys(actual)
    assert_same_rows(actual, collect_rows(expected))


def test_hub_sketch_join_is_salted_across_tasks(dealing_spark, monkeypatch):
    monkeypatch.setattr(counts, "_TAKERS_PER_COPY", 7, raising=False)
    stops_expr = "explode(array('hub', 'S' || id)) stop_id"
    reach = counts.estimate_stop_reach(
        dealing_spark.range(40).selectExpr("'R' || id route_id", stops_expr)
    )
    assert set(non_coalescible_shuffle_keys(reach)) == {"route_id copy", "stop_id copy"}
    assert_same_rows(
        reach, [("hub", 40, 41, 41), *((f"S{n}", 1, 2, 41) for n in range(40))]
    )
