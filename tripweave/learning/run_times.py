"""Run time prediction for unscheduled links, trained on scheduled links.

The model scales a heuristic estimate by factors for the link's length, area and two stops. It is
fitted in log space, where those factors are additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.geo import grid_cell
from tripweave.learning.effects import MedianEffects, Term, approx_median
from tripweave.storage.store import TableStore
from tripweave.timetable.calls import with_distance

MODEL_NAME = "run_time_model"
TERMS = (
    Term("length", ("length_band",), caution=1),
    Term("area", ("cell_y", "cell_x"), caution=5),
    Term("from_stop", ("from_stop_id",), caution=1),
    Term("to_stop", ("to_stop_id",), caution=2),
)
NUM_FOLDS = 5

# Fixed-point scale for natural log ratios, since effects are integers.
_LOG_STEPS = 1000


def build_link_features(links: DataFrame, positions: DataFrame) -> DataFrame:
    """Build model features for links between geolocated stops."""
    return with_distance(links, positions).select(
        *links.columns,
        F.expr("floor(4 * log2(1 + distance_m)) AS length_band"),
        *grid_cell(F.col("from_position"), 20),
        F.expr("15 + distance_m / 7 AS rule_of_thumb_s"),
    )


def train_and_cross_predict(store: TableStore, features: DataFrame) -> DataFrame:
    """Save a model trained on all links and return an out-of-fold prediction for each link.

    Both directions between two stops share a fold. The cross-validation models and the full model
    are fitted together in the same passes.
    """
    stop_pair = F.least("from_stop_id", "to_stop_id"), F.greatest(
        "from_stop_id", "to_stop_id"
    )
    with_fold = features.withColumn(
        "fold", F.pmod(F.xxhash64(*stop_pair), F.lit(NUM_FOLDS)).cast("int")
    )
    train_df = with_fold.selectExpr(
        "*",
        f"round({_LOG_STEPS} * ln((1 + median_run_s) / rule_of_thumb_s)) AS log_ratio",
        f"explode(sequence(0, {NUM_FOLDS})) AS left_out",
    ).filter("left_out <> fold")
    models = MedianEffects.fit(train_df, "log_ratio", TERMS, scope=["left_out"])
    full_model_tables = {
        name: table.filter(F.col("left_out") == NUM_FOLDS).drop("left_out")
        for name, table in models.tables.items()
    }
    store.commit(MedianEffects(full_model_tables).as_changes(MODEL_NAME))
    predictions = models.predict(
        with_fold.withColumnRenamed("fold", "left_out"), "log_ratio"
    )
    return predictions.select(
        "from_stop_id", "to_stop_id", "median_run_s", _predicted_run_s()
    )


def predict_run_times(
    store: TableStore, links: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add `predicted_run_s` from the saved model to (`from_stop_id`, `to_stop_id`) links."""
    model = MedianEffects.load(store, MODEL_NAME, TERMS)
    predictions = model.predict(build_link_features(links, positions), "log_ratio")
    return predictions.select(*links.columns, _predicted_run_s())


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute error of the predictions and of a median run time baseline."""
    actual = F.col("median_run_s")
    baseline = approx_median(predictions, "median_run_s")
    return predictions.select(
        F.count("*").alias("links"),
        F.percentile_approx(F.abs(actual - F.col("predicted_run_s")), 0.5).alias(
            "median_error_s"
        ),
        F.percentile_approx(F.abs(actual - baseline), 0.5).alias(
            "baseline_median_error_s"
        ),
    )


def _predicted_run_s() -> Column:
    seconds_expr = f"greatest(rule_of_thumb_s * exp(log_ratio / {_LOG_STEPS}) - 1, 0D)"
    return F.expr(seconds_expr).alias("predicted_run_s")
