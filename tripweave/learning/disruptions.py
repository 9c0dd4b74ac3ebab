"""Incident detection: anomalous delays affecting several vehicles close in space and time.

The expected delay is learned per route, trip segment, time of day and grid cell. An observation is
anomalous if it exceeds that by much more than the cell's typical dispersion. Observations are
bucketed into boxes of one cell and one time slot, and adjacent boxes containing anomalies are
merged into connected components.

A component is an incident if it has a core box, where several runs are affected and anomalies make
up a large share of all observations. A single delayed vehicle does not trigger an incident, and
neither do two late vehicles at a busy hub.

There is no upper limit on delays. A delay close to a whole number of hours may be a clock error,
so such delays from a single run do not propagate an incident along its route.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import HOUR_S, interval
from tripweave.functions.geo import METRES_PER_DEGREE, grid_cell
from tripweave.learning import delays
from tripweave.learning.effects import MedianEffects, Term
from tripweave.operators import quantiles
from tripweave.operators.components import connected_components, with_component
from tripweave.operators.joins import lookup_join, semi_join
from tripweave.realtime.observations import RUN_KEYS
from tripweave.storage.scratch import materialize

_CELL_KEYS = ("cell_y", "cell_x")
_BOX_KEYS = ("slot", *_CELL_KEYS)
TERMS = (
    *delays.TERMS,
    Term("place", (*_CELL_KEYS, "weekend", "start_hour"), caution=30),
)

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


@dataclass(frozen=True)
class IncidentRules:
    """Thresholds for anomalous delays and core boxes, plus the box dimensions.

    An excess delay within `clock_tolerance_s` of a whole number of hours is trusted only if
    another run confirms it.
    """

    min_excess_s: int = 300
    clock_tolerance_s: int = 300
    min_sigmas: float = 4.0
    min_unusual_share: float = 0.5
    min_runs: int = 2
    cells_per_degree: int = 100
    slot_s: int = 900


DEFAULT_RULES = IncidentRules()


def score_observations(
    features: DataFrame, positions: DataFrame, rules: IncidentRules
) -> DataFrame:
    """Score observations at geolocated stops with residual `excess_s` and an `unusual` flag."""
    located = lookup_join(features, positions, "stop_id")
    located = materialize(
        located.select("*", *grid_cell(F.col("position"), rules.cells_per_degree))
    )
    expected = MedianEffects.fit(located, "arrival_delay", TERMS).predict(
        located, "normal_s"
    )
    residuals = materialize(
        expected.withColumn("excess_s", F.expr("arrival_delay - normal_s"))
    )
    sigmas = quantiles.distribution(residuals, _CELL_KEYS, F.abs("excess_s")).agg(
        (quantiles.median() / _MAD_PER_SIGMA).alias("sigma_s")
    )
    threshold = F.greatest(
        F.lit(rules.min_excess_s), rules.min_sigmas * F.col("sigma_s")
    )
    return lookup_join(residuals, sigmas, _CELL_KEYS).withColumn(
        "unusual", F.col("excess_s") >= threshold
    )


def detect_incidents(scored: DataFrame, rules: IncidentRules) -> DataFrame:
    """Return one row per incident with its time span, bounding box and impact metrics.

    Observations are assigned to time slots by expected arrival time, so vehicles held up together
    are grouped together regardless of the length of the delay. `first_due_at` is the earliest
    expected arrival, and `started_at` is the time of the first late report.
    """
    due = scored.withColumn(
        "due_at", F.col("reported_at") - F.round("excess_s") * interval(1)
    )
    windowed = due.withColumn(
        "slot", F.window("due_at", f"{rules.slot_s:d} seconds").start
    )
    affected_runs = F.count_distinct(F.when(F.col("unusual"), F.struct(*RUN_KEYS)))
    anomaly_rate = F.count_if("unusual") / F.count("*")
    is_core = (affected_runs >= rules.min_runs) & (
        anomaly_rate >= rules.min_unusual_share
    )
    whole_hours = F.greatest(F.round(F.col("excess_s") / HOUR_S), F.lit(1))
    is_credible = (
        F.abs(F.col("excess_s") - whole_hours * HOUR_S) > rules.clock_tolerance_s
    )
    is_trusted = F.bool_or(F.col("unusual") & is_credible) | (affected_runs > 1)
    boxes = materialize(
        windowed.groupBy(*_BOX_KEYS)
        .agg(
            F.expr("any(unusual) AS affected"),
            is_core.alias("is_core"),
            is_trusted.alias("is_sure"),
        )
        .filter("affected")
        .select(
            F.concat_ws(" ", *_BOX_KEYS).alias("box"), *_BOX_KEYS, "is_core", "is_sure"
        )
    )
    components = connected_components(_adjacent_box_pairs(boxes, rules.slot_s))
    labelled = with_component(boxes, "box", components, "incident_id")
    confirmed = semi_join(labelled, labelled.filter("is_core"), "incident_id")
    grouped = lookup_join(windowed.filter("unusual"), confirmed, _BOX_KEYS).groupBy(
        "incident_id"
    )
    cell_km = METRES_PER_DEGREE / rules.cells_per_degree / 1000
    cell_km2 = cell_km * cell_km * F.cos(F.radians(F.min("position.lat")))
    return grouped.agg(
        F.min("reported_at").alias("started_at"),
        F.max("reported_at").alias("ended_at"),
        (F.max("reported_at") - F.min("reported_at"))
        .cast("bigint")
        .alias("duration_s"),
        F.min("position.lat").alias("south"),
        F.max("position.lat").alias("north"),
        F.min("position.lon").alias("west"),
        F.max("position.lon").alias("east"),
        (F.count_distinct(*_CELL_KEYS) * cell_km2).alias("area_km2"),
        F.count_distinct("stop_id").alias("stops"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct(*RUN_KEYS).alias("runs"),
        F.count("*").alias("observations"),
        F.avg("excess_s").alias("mean_excess_s"),
        F.max("arrival_delay").alias("peak_delay_s"),
        F.min("due_at").alias("first_due_at"),
    )


def _adjacent_box_pairs(boxes: DataFrame, slot_s: int) -> DataFrame:
    """Return pairs of boxes adjacent in time and space where at least one has `is_sure` set."""
    offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    exploded = boxes.selectExpr(
        "*", f"inline(array({', '.join(map(str, offsets))})) AS (dt, dy, dx)"
    )
    neighbours = exploded.selectExpr(
        "box AS other_box",
        "is_sure AS other_is_sure",
        f"slot + dt * INTERVAL {slot_s:d} SECONDS AS slot",
        "cell_y + dy AS cell_y",
        "cell_x + dx AS cell_x",
    )
    pairs = boxes.join(neighbours, list(_BOX_KEYS)).filter("is_sure OR other_is_sure")
    return pairs.select("box", "other_box")
