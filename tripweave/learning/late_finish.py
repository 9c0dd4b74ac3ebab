"""Prediction of the risk that a run finishes late, based on its first report."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.learning.effects import MedianEffects, Term
from tripweave.operators.joins import lookup_join
from tripweave.operators.sizing import skew_aware_group_by
from tripweave.realtime.observations import LATE_THRESHOLD_S, RUN_KEYS
from tripweave.schemas import literal_table
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, replace
from tripweave.timetable.calls import count_calls_per_trip, get_stop_visits

MODEL_NAME = "late_finish_model"
WEIGHTS_TABLE = f"{MODEL_NAME}_weights"

# Terms for the typical delay gain between a run's first and last report.
GAIN_TERMS = (
    Term("length", ("length_band",), caution=2),
    Term("hour", ("weekend", "start_hour", "length_band"), caution=10),
    Term("route", ("route_id",), caution=10),
)

# Logistic regression features, in minutes. The first delay is clipped, as more extreme values add
# no signal.
FEATURES = {
    "first_delay": "least(greatest(first_delay_s, -300), 900) / 60",
    "usual_gain": "usual_gain_s / 60",
}


def build_run_features(observations: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Build first-observation features and outcome labels for runs with at least two observations."""
    features = F.struct("arrival_delay", "nth", "start_hour", "weekend", "route_id")
    runs = skew_aware_group_by(observations, *RUN_KEYS).agg(
        F.min_by(features, "stop_sequence").alias("first"),
        F.max_by("arrival_delay", "stop_sequence").alias("last_delay_s"),
        F.count("*").alias("observations"),
    )
    call_counts = count_calls_per_trip(get_stop_visits(stop_times))
    return lookup_join(
        runs.filter("observations > 1"), call_counts, "trip_id", "left"
    ).selectExpr(
        *RUN_KEYS,
        "first.arrival_delay AS first_delay_s",
        "first.start_hour",
        "first.weekend",
        "first.route_id",
        "floor(sqrt(calls - first.nth)) AS length_band",
        "bigint(last_delay_s) - first.arrival_delay AS gain_s",
        f"last_delay_s > {LATE_THRESHOLD_S} AS finished_late",
    )


def train(store: TableStore, runs: DataFrame) -> None:
    """Fit and save the delay gain model and a classifier on its output and the first delay."""
    gain_model = MedianEffects.fit(runs, "gain_s", GAIN_TERMS)
    features = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    train_df = gain_model.predict(runs, "usual_gain_s").selectExpr(
        *features, "double(finished_late)"
    )
    # Two synthetic runs, one on time and one late throughout, keep the fit defined on any input.
    ddl = "first_delay double, usual_gain double, label double"
    prior = literal_table(store.spark, [(0, 0, 0), (10, 0, 1)], ddl)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        assembler.transform(materialize(prior.union(train_df)))
    )
    weights = literal_table(
        store.spark,
        [(classifier.intercept, *map(float, classifier.coefficients))],
        ", ".join(f"{name} double" for name in ("intercept", *FEATURES)),
    )
    store.commit({**gain_model.as_changes(MODEL_NAME), WEIGHTS_TABLE: replace(weights)})


def predict_risk(store: TableStore, runs: DataFrame) -> DataFrame:
    """Predict each run's probability of finishing late with the saved model."""
    weights = store.read(WEIGHTS_TABLE).first()
    log_odds = sum(
        (weights[name] * F.expr(expr) for name, expr in FEATURES.items()),
        weights.intercept,
    )
    features = MedianEffects.load(store, MODEL_NAME, GAIN_TERMS).predict(
        runs, "usual_gain_s"
    )
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return features.select(*RUN_KEYS, "first_delay_s", "finished_late", risk)


def evaluate_risk(scored: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC. The AUC uses risks rounded to four decimals."""
    is_late = F.col("finished_late")
    buckets = scored.groupBy(F.round("risk", 4).alias("level")).agg(
        F.count_if(is_late).alias("late"),
        F.count_if(~is_late).alias("timely"),
        F.sum(F.pow(F.col("risk") - is_late.cast("double"), 2)).alias("squared_error"),
    )
    # The unpartitioned window is safe: there are at most 10,001 buckets to sort.
    negatives_below = (
        F.sum("timely").over(Window.orderBy("level")) - F.col("timely") / 2
    )
    return buckets.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(late + timely), 0) AS runs",
        "try_divide(sum(late * outranked), double(sum(late)) * sum(timely)) AS area_under_roc",
        "sum(squared_error) / sum(late + timely) AS brier_score",
    )
