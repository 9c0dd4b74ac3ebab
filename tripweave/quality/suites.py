"""Data quality checks for the models: blocking tests and non-blocking expectations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.geo import DEFAULT_REGION, Region
from tripweave.operators.joins import union_by_name
from tripweave.quality.checks import (
    Check,
    between,
    evaluate,
    in_set,
    not_null,
    row_count,
    unique,
)

ModelTests = Mapping[str, Sequence[Check]]

# Returns the named model's DataFrame, with at least the columns that the checks reference.
ModelReader = Callable[[str, Sequence[Check]], DataFrame]

STAGING_TESTS: ModelTests = {
    "stg_routes": (
        *map(not_null, ("route_id", "route_short_name", "route_long_name")),
        unique("route_id"),
    ),
    "stg_stops": (
        *map(not_null, ("stop_id", "stop_name", "stop_lat", "stop_lon")),
        unique("stop_id"),
    ),
    "stg_trips": (not_null("trip_id"), not_null("route_id"), unique("trip_id")),
    "stg_stop_times": tuple(map(not_null, ("trip_id", "stop_id", "stop_sequence"))),
}
MODEL_TESTS: ModelTests = {
    **STAGING_TESTS,
    "fct_trip_stops": tuple(map(not_null, ("trip_id", "stop_id", "route_id"))),
    "fct_stops_per_route": tuple(
        map(not_null, ("route_short_name", "total_trips", "total_stops"))
    ),
}


class FailedTestsError(Exception):
    """Raised when one or more model tests fail."""


@dataclass(frozen=True)
class Suite:
    """A named set of expectations for one model."""

    name: str
    model: str
    checks: Sequence[Check]


@dataclass(frozen=True)
class SizeBounds:
    """Expected (min, max) counts. The defaults describe the network of one large city."""

    route_rows: tuple[int, int] = (100, 500)
    stop_rows: tuple[int, int] = (5_000, 20_000)
    trip_rows: tuple[int, int] = (50_000, 500_000)
    trips_per_route: tuple[int, int] = (1, 10_000)
    stops_per_trip: tuple[int, int] = (1, 200)


CITY_BOUNDS = SizeBounds()


def build_expectation_suites(
    bounds: SizeBounds = CITY_BOUNDS, region: Region = DEFAULT_REGION
) -> tuple[Suite, ...]:
    """Build the default suites from the staging tests and additional sanity checks."""
    route_checks = [row_count(*bounds.route_rows)]
    stop_checks = [
        between("stop_lat", region.south, region.north),
        between("stop_lon", region.west, region.east),
        row_count(*bounds.stop_rows),
    ]
    trip_checks = [in_set("direction_id", "0", "1"), row_count(*bounds.trip_rows)]
    busiest_route_checks = [
        *map(not_null, ("route_short_name", "total_trips", "unique_stops")),
        between("total_trips", *bounds.trips_per_route),
        between("avg_stops_per_trip", *bounds.stops_per_trip),
    ]
    return (
        Suite("routes", "stg_routes", [*STAGING_TESTS["stg_routes"], *route_checks]),
        Suite("stops", "stg_stops", [*STAGING_TESTS["stg_stops"], *stop_checks]),
        Suite("trips", "stg_trips", [*STAGING_TESTS["stg_trips"], *trip_checks]),
        Suite("busiest_routes", "fct_busiest_routes", busiest_route_checks),
    )


def run_tests(
    read_model: ModelReader, tests: ModelTests, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per test. `failures` counts duplicated values for `unique`, otherwise rows."""
    return union_by_name(
        evaluate(read_model(model, checks), checks, group_cols).select(
            *group_cols,
            F.lit(model).alias("model"),
            F.col("check").alias("test"),
            "column_name",
            F.coalesce("repeated_values", "unexpected_rows").alias("failures"),
            F.col("success").alias("passed"),
        )
        for model, checks in tests.items()
    )


def require_passed(results: DataFrame) -> None:
    """Raise `FailedTestsError` listing the failed tests in a `run_tests` result, if any."""
    failed_tests = results.filter("NOT passed").collect()
    if failed_tests:
        lines = sorted(
            f"{r.model}.{r.column_name} {r.test}: {r.failures}" for r in failed_tests
        )
        raise FailedTestsError("\n".join([f"{len(failed_tests)} tests failed", *lines]))


def run_suites(read_model: ModelReader, suites: Sequence[Suite]) -> DataFrame:
    """Return one row per expectation. For `unique`, all rows sharing a value are unexpected."""
    return union_by_name(
        evaluate(read_model(suite.model, suite.checks), suite.checks).select(
            F.lit(suite.name).alias("suite"),
            F.col("check").alias("expectation"),
            "column_name",
            "model_rows",
            "unexpected_rows",
            "success",
        )
        for suite in suites
    )


def summarize_suites(results: DataFrame) -> DataFrame:
    """Aggregate `run_suites` results into pass counts and failed expectations per suite."""
    failed_check = F.when(
        ~F.col("success"), F.concat_ws(":", "expectation", "column_name")
    )
    return results.groupBy("suite").agg(
        F.count_if("success").alias("passed"),
        F.count("*").alias("total"),
        F.every("success").alias("success"),
        F.sort_array(F.collect_list(failed_check)).alias("failed_checks"),
    )
