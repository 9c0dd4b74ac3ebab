"""Per-call delay forecasting from the timetable and historical delay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import hour_of_day
from tripweave.learning.effects import MedianEffects, Term, approx_median
from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import row_number, running_min
from tripweave.operators.sizing import make_repartitioner
from tripweave.realtime.observations import RUN_KEYS, observations
from tripweave.storage.store import TableStore
from tripweave.timetable.calls import Calls, trip_routes

MODEL_NAME = "delay_model"

# Delay accumulates along a trip, faster at peak hours and at a different rate on each route. Delays
# within a run are correlated, so even dozens of rows are weak evidence about a group.
TERMS = (
    Term("stretch", ("stretch",), caution=5),
    Term("route", ("route_id",), caution=30),
    Term("hour", ("weekend", "start_hour", "stretch"), caution=15),
    Term("route_stretch", ("route_id", "stretch"), caution=20),
)

# Larger absolute delays are mostly clock errors and are excluded from the evaluation metrics.
MAX_PLAUSIBLE_DELAY_S = 1800

_STOPS_PER_SEGMENT = 5


def described_observations(
    trips: DataFrame, stop_times: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich observations with timetable features, which are null if the call is not scheduled."""
    calls = Calls(stop_times, of_trips=updates)
    scheduled = calls.along_trips(
        calls.rows,
        nth=row_number(),
        start_s=running_min(F.least("arrival_s", "departure_s")),
    ).select(
        "trip_id",
        "stop_sequence",
        "nth",
        F.expr(f"(nth - 1) DIV {_STOPS_PER_SEGMENT} AS stretch"),
        hour_of_day(F.col("start_s")).alias("start_hour"),
    )
    # A call is observed at most once a day, so the join keys are not skewed.
    keys = ["trip_id", "stop_sequence"]
    observed = observations(updates)
    repartition = make_repartitioner(
        updates.sparkSession, calls.max_rows + updates.count()
    )
    joined = repartition(observed, *keys).join(
        repartition(scheduled, *keys), keys, "left"
    )
    enriched = joined.select(*observed.columns, *scheduled.drop(*keys).columns)
    with_routes = lookup_join(enriched, trip_routes(trips), "trip_id", "left")
    return with_routes.withColumn("weekend", F.weekday("service_date") >= 5)


def train(store: TableStore, features: DataFrame) -> None:
    """Fit the delay model on observation features and save it."""
    store.commit(
        MedianEffects.fit(features, "arrival_delay", TERMS).as_changes(MODEL_NAME)
    )


def forecast(store: TableStore, features: DataFrame) -> DataFrame:
    """Predict the delay of each observed call with the saved model."""
    predictions = MedianEffects.load(store, MODEL_NAME, TERMS).predict(
        features, "expected"
    )
    return predictions.selectExpr(
        *RUN_KEYS,
        "stop_sequence",
        "arrival_delay",
        "double(expected) AS predicted_delay_s",
    )


def evaluate_forecasts(forecasts: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of a training-median baseline."""
    delay = F.col("arrival_delay")
    baseline = approx_median(train_df, "arrival_delay")
    return forecasts.filter(
        delay.between(-MAX_PLAUSIBLE_DELAY_S, MAX_PLAUSIBLE_DELAY_S)
    ).select(
        F.count("*").alias("observations"),
        F.avg(F.abs(delay - F.col("predicted_delay_s"))).alias("mean_error_s"),
        F.avg(F.abs(delay - baseline)).alias("baseline_mean_error_s"),
    )
