"""Tests for ML model accuracy on holdout data and for data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.support import (
    assert_same_rows,
    format_time,
    collect_rows,
    run_checks_concurrently,
    run_reference_sql,
    make_stop_times,
    write_dataset,
)
from tripweave.learning import jobs, run_times
from tripweave.sources.dataset import Dataset
from tripweave.storage.store import TableStore

CUTOFF = jobs.DEFAULT_CUTOFF


def expected_observations(data_dir: str) -> list[tuple]:
    return run_reference_sql(
        data_dir, "observations", "service_date, trip_id, stop_sequence, arrival_delay"
    )


def test_delay_forecast_beats_median_baseline_on_holdout(spark, medium, tmp_path):
    rows = collect_rows(jobs.delay_forecast(spark, medium, tmp_path))
    train_median = np.median(
        [row[3] for row in expected_observations(medium) if row[0] < CUTOFF]
    )
    actual, predicted = np.array([row[3:] for row in rows if abs(row[3]) <= 1800]).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - train_median).mean()
    assert len(actual) >= 1000 and mae <= 0.95 * baseline_mae
    (report,) = collect_rows(TableStore(spark, tmp_path).read("delay_forecast_quality"))
    assert report == pytest.approx((len(actual), mae, baseline_mae), rel=0.01)


def test_delay_forecast_handles_edge_cases_without_label_leakage(spark, mixed):
    rows = collect_rows(jobs.delay_forecast(spark, mixed))
    assert_same_rows(
        [row[:4] for row in rows],
        [r for r in expected_observations(mixed) if r[0] >= CUTOFF],
    )
    assert np.isfinite([row[4] for row in rows]).all()
    masked_delay = F.when(F.col("service_date") >= CUTOFF, 0).otherwise(1) * F.col(
        "arrival_delay"
    )
    updates_df = Dataset(spark, mixed).updates.withColumn("arrival_delay", masked_delay)
    masked_forecast_df = jobs.delay_forecast(
        spark, Dataset(spark, mixed, trip_updates=updates_df)
    )
    assert_same_rows(
        masked_forecast_df.drop("arrival_delay"), [(*row[:3], row[4]) for row in rows]
    )


def expected_holdout_runs(data_dir: str) -> list[tuple]:
    runs = group_by_key(
        (row[:2], row[2:])
        for row in expected_observations(data_dir)
        if row[0] >= CUTOFF
    )
    return [
        (*run, min(obs)[1], max(obs)[1] > 300) for run, obs in runs.items() if obs[1:]
    ]


def test_late_finish_risk_meets_auc_threshold_on_holdout(spark, medium, tmp_path):
    rows = collect_rows(jobs.late_finish_risk(spark, medium, tmp_path))
    assert_same_rows([row[:4] for row in rows], expected_holdout_runs(medium))
    risks_by_label = group_by_key(row[3:] for row in rows)
    auc = (
        np.sign(np.subtract.outer(risks_by_label[True], risks_by_label[False])).mean()
        + 1
    ) / 2
    assert auc >= 0.75
    report = TableStore(spark, tmp_path).read("late_finish_quality").first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.01)


def test_late_finish_risk_returns_valid_probabilities_for_edge_cases(spark, mixed):
    rows = collect_rows(jobs.late_finish_risk(spark, mixed))
    assert_same_rows([row[:4] for row in rows], expected_holdout_runs(mixed))
    assert all(0 <= row[4] <= 1 for row in rows)


def test_late_finish_risk_uses_only_first_observation_of_holdout_run(spark, medium):
    holdout_runs = group_by_key(
        (row[:2], row[2]) for row in expected_observations(medium) if row[0] >= CUTOFF
    )
    first_observations = [
        (*run, min(sequences), True) for run, sequences in holdout_runs.items()
    ]
    join_keys = ["service_date", "trip_id", "stop_sequence"]
    updates_df = Dataset(spark, medium).updates
    flagged_df = updates_df.join(
        spark.createDataFrame(first_observations, [*join_keys, "is_first"]),
        join_keys,
        "left",
    )
    is_known = (F.col("service_date") < CUTOFF) | F.col("is_first")
    delay = F.col("arrival_delay") + F.when(is_known, 0).otherwise(5000)
    perturbed_df = flagged_df.withColumn("arrival_delay", delay).select(
        updates_df.columns
    )
    risks_df = jobs.late_finish_risk(spark, medium)
    perturbed_risks_df = jobs.late_finish_risk(
        spark, Dataset(spark, medium, trip_updates=perturbed_df)
    )
    assert (
        perturbed_risks_df.filter("finished_late").count()
        > risks_df.filter("finished_late").count()
    )
    assert_same_rows(
        perturbed_risks_df.drop("finished_late"),
        collect_rows(risks_df.drop("finished_late")),
    )


def test_link_run_time_model_has_no_label_leakage_from_either_direction(
    spark, tmp_path
):
    # Stops are evenly spaced one minute apart, except for one link that takes an hour each way.
    times = [60 * n + 3540 * (n > 20) for n in range(42)]
    outbound = [
        ("out", format_time(time_s), format_time(time_s), f"S{n}", n)
        for n, time_s in enumerate(times)
    ]
    inbound = [
        ("back", *[format_time(9000 - time_s)] * 2, f"S{n}", -n)
        for n, time_s in enumerate(times)
    ]
    stops = [(f"S{n}", None, 43.5 + n / 250, -79.5) for n in range(42)]
    data_dir = write_dataset(
        tmp_path, raw_stops=stops, raw_stop_times=outbound + inbound
    )
    slow_link_predictions = [
        row[3]
        for row in collect_rows(jobs.link_run_time_model(spark, data_dir))
        if row[2] == 3600
    ]
    assert slow_link_predictions == pytest.approx([60, 60], abs=3)


def test_stop_clusters_converge_and_explain_profile_variance(spark, medium, tmp_path):
    departures = run_reference_sql(
        medium, "visits", "DISTINCT trip_id, stop_id, departure_s"
    )
    hours_by_stop = group_by_key(
        (stop, time_s // 3600 % 24)
        for _, stop, time_s in departures
        if time_s is not None
    )
    rows = collect_rows(jobs.stop_profile_clusters(spark, medium, tmp_path))
    eligible_stops = [
        (stop, len(hours)) for stop, hours in hours_by_stop.items() if len(hours) >= 20
    ]
    assert_same_rows([row[:2] for row in rows], eligible_stops)

    profiles = np.array(
        [np.bincount(hours_by_stop[stop], minlength=24) / n for stop, n, _ in rows]
    )
    labels = np.array([row[2] for row in rows])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.85 * profiles.var(
        axis=0
    ).sum() * len(rows)
    saved_profiles = sorted(
        collect_rows(TableStore(spark, tmp_path).read("stop_cluster_profiles"))
    )
    assert [row[1] for row in saved_profiles] == list(np.bincount(labels))
    assert np.allclose([row[2] for row in saved_profiles], centroids)


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, tmp_path, kinds
):
    stop_visits = [(f"S{n}", f"{8 + n % kinds}:00") for n in range(6)]
    stop_times = [
        row for trip in range(20) for row in make_stop_times(str(trip), *stop_visits)
    ]
    data_dir = write_dataset(tmp_path, raw_stop_times=stop_times)
    labels = [
        row[2]
        for row in sorted(collect_rows(jobs.stop_profile_clusters(spark, data_dir)))
    ]
    assert len(set(labels)) == kinds and labels[:3] == labels[3:]


JAM_DURATIONS_S = (900, 3200, 3600, 5400)


@pytest.fixture(scope="module")
def jam_outcomes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("jams")
    return run_checks_concurrently(
        JAM_DURATIONS_S,
        lambda jam_s: assert_jam_detected(spark, root / str(jam_s), jam_s),
    )


@pytest.mark.parametrize("jam_s", JAM_DURATIONS_S)
def test_reports_incident_only_for_jam_affecting_multiple_runs(jam_outcomes, jam_s):
    jam_outcomes[jam_s].result()


def assert_jam_detected(spark, tmp_path, jam_s):
    rng = random.Random(9)
    stops = [(f"S{n}", None, 43.5025 + n / 200, -79.505) for n in range(12)]
    stop_visits = [
        (f"T{t}", n, 28_800 + 300 * t + 60 * n) for t in range(24) for n in range(12)
    ]
    jam_visits = {(12, f"T{t}", n) for t in (6, 7, 8) for n in (4, 5, 6)}
    breakdown_visits = {(10, "T20", n) for n in range(8)}
    # Thirty more vehicles pass a hub one minute apart. On one day, two are late by coincidence.
    stops.append(("S30", None, 44.0, -79.0))
    stop_visits += [(f"H{t}", 30, 50_400 + 60 * t) for t in range(30)]
    extra_delays = dict.fromkeys(
        breakdown_visits | {(11, "H1", 30), (11, "H2", 30)}, 900
    )
    extra_delays |= dict.fromkeys(jam_visits, jam_s)
    # Simulate clock skew on two vehicles: one hour and one day.
    extra_delays |= {
        (day, "T15", n): skew_s
        for day, skew_s in [(9, 3600), (13, 86_400)]
        for n in range(12)
    }
    updates = []
    for day in range(9, 14):
        for trip, n, time_s in stop_visits:
            # The last two stops are always ten minutes late, which must not count as an incident.
            delay = (
                rng.randrange(60)
                + 600 * (n >= 10)
                + extra_delays.get((day, trip, n), 0)
            )
            event_time = datetime(2026, 2, day) + timedelta(seconds=time_s + delay)
            visit_key = (trip, date(2026, 2, day), f"S{n}", n)
            updates.append(
                (len(updates), *visit_key, None, None, delay, event_time, event_time)
            )
    data_dir = write_dataset(
        tmp_path,
        raw_stops=stops,
        raw_trips=[("R", "WKD", f"T{t}", None, None) for t in range(24)],
        raw_stop_times=[
            (trip, format_time(time_s), format_time(time_s), f"S{n}", n)
            for trip, n, time_s in stop_visits
        ],
        trip_updates=updates + updates[::7],
    )
    (incident,) = jobs.disruption_detection(spark, data_dir).collect()
    assert incident.started_at.date() == date(2026, 2, 12)
    assert (incident.runs, incident.stops, incident.observations) == (3, 3, 9)
    assert (incident.south, incident.north) == (stops[4][2], stops[6][2])
    assert incident.duration_s == pytest.approx(720, abs=60)
    assert incident.mean_excess_s == pytest.approx(jam_s, abs=40)
