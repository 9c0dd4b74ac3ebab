"""Jobs that train a model, save it, and evaluate it on held-out data."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.geo import DEFAULT_REGION, Region
from tripweave.learning import delays, disruptions, late_finish, profiles, run_times
from tripweave.sources.dataset import Dataset, Source
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore
from tripweave.timetable import trips
from tripweave.timetable.calls import Calls, get_stop_positions

# Default train/test cutoff: the first service date in the test set.
DEFAULT_CUTOFF = date(2026, 2, 16)

logger = logging.getLogger(__name__)


def delay_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the delay at each call from the timetable and historical delay reports.

    Trains and saves a model on dates before `cutoff`, then returns predicted and actual delays for
    calls observed from that date on. Model and baseline errors go to `delay_forecast_quality`.
    """
    data = Dataset.open(spark, source)
    store = TableStore(spark, output_dir)
    features = delays.described_observations(data.trips, data.stop_times, data.updates)
    train_df, test_df = _train_test_split(materialize(features), cutoff)
    delays.train(store, train_df)
    forecasts = store.save("delay_forecast", delays.forecast(store, test_df))
    _save_and_log_metrics(
        store, "delay_forecast_quality", delays.evaluate_forecasts(forecasts, train_df)
    )
    return forecasts


def late_finish_risk(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict from a run's first report the probability that it ends over five minutes late.

    Predicting early gives dispatchers time to act. Trains and saves a model on dates before
    `cutoff`, then scores the remaining runs. Evaluation metrics go to `late_finish_quality`.
    """
    data = Dataset.open(spark, source)
    store = TableStore(spark, output_dir)
    features = delays.described_observations(data.trips, data.stop_times, data.updates)
    runs = late_finish.build_run_features(materialize(features), data.stop_times)
    train_df, test_df = _train_test_split(materialize(runs), cutoff)
    late_finish.train(store, train_df)
    scored = store.save("late_finish_risk", late_finish.predict_risk(store, test_df))
    _save_and_log_metrics(
        store, "late_finish_quality", late_finish.evaluate_risk(scored)
    )
    return scored


def link_run_time_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Train a model of run times between stops, for drafting the schedule of a new route.

    Returns an out-of-fold prediction for each known link. Error metrics go to
    `link_run_time_quality`. Use `run_times.predict_run_times` to apply the saved model.
    """
    data = Dataset.open(spark, source)
    store = TableStore(spark, output_dir)
    timed_links = trips.run_times(Calls(data.stop_times)).filter("timed_hops > 0")
    links = timed_links.select("from_stop_id", "to_stop_id", "median_run_s")
    features = materialize(
        run_times.build_link_features(links, get_stop_positions(data.stops, region))
    )
    predictions = store.save(
        "link_run_times", run_times.train_and_cross_predict(store, features)
    )
    _save_and_log_metrics(
        store, "link_run_time_quality", run_times.evaluate_predictions(predictions)
    )
    return predictions


def stop_profile_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clusters: int = 6,
    min_departures: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster stops by their hourly departure profiles.

    Assigns a k-means cluster to each stop with at least `min_departures`. Each cluster's size and
    mean profile go to `stop_cluster_profiles` to help with labelling.
    """
    hourly_profiles = profiles.build_hourly_profiles(
        Dataset.open(spark, source).stop_times, min_departures
    )
    clustered = profiles.cluster_profiles(hourly_profiles, clusters, seed)
    TableStore(spark, output_dir).save(
        "stop_cluster_profiles", profiles.summarize_clusters(clustered)
    )
    return clustered.select("stop_id", "departures", "cluster_id")


def disruption_detection(
    spark: SparkSession,
    source: Source,
    rules: disruptions.IncidentRules = disruptions.DEFAULT_RULES,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Model expected delays by location and time of day, and group anomalies into incidents."""
    return _detect_incidents(Dataset.open(spark, source), "trip_updates", rules, region)


def corridor_disruptions(
    spark: SparkSession,
    source: Source,
    rules: disruptions.IncidentRules = disruptions.DEFAULT_RULES,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Detect congestion and blockages on trunk routes, where `corridor_updates` covers every run.

    This is `disruption_detection` on a log dense enough that most incidents affect several vehicles.
    """
    return _detect_incidents(
        Dataset.open(spark, source), "corridor_updates", rules, region
    )


def _detect_incidents(
    data: Dataset, table_name: str, rules: disruptions.IncidentRules, region: Region
) -> DataFrame:
    features = delays.described_observations(
        data.trips, data.stop_times, data.table(table_name)
    )
    scored = disruptions.score_observations(
        features, get_stop_positions(data.stops, region), rules
    )
    return disruptions.detect_incidents(scored, rules)


def _train_test_split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("service_date") < cutoff
    return df.filter(is_train), df.filter(~is_train)


def _save_and_log_metrics(store: TableStore, name: str, metrics: DataFrame) -> None:
    logger.info("%s: %s", name, store.save(name, metrics).first().asDict())
