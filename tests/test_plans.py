"""Tests for the number of stop times scans and shuffles when broadcast joins are disabled."""

import re

from tripweave.quality.jobs import model_column_tests
from tripweave.timetable.jobs import trip_summary


def pre_aggregation_shuffle_keys(df) -> list[list[str]]:
    """Return the shuffle keys used before the first aggregation for each stop times scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    keys_per_scan, ancestors = [], []
    for indent, node in re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE):
        ancestors = [
            (depth, ancestor) for depth, ancestor in ancestors if depth < len(indent)
        ]
        if node.startswith("FileScan") and "trip_id#" in node and "stop_id#" in node:
            pre_agg_plan = "\n".join(
                ancestor for _, ancestor in reversed(ancestors)
            ).partition("Aggregate(")[0]
            keys_per_scan.append(
                re.findall(
                    r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", pre_agg_plan
                )
            )
        ancestors.append((len(indent), node))
    return sorted(keys_per_scan)


def test_column_tests_shuffle_stop_times_once_per_mart(shuffling_spark, medium):
    results_df = model_column_tests(shuffling_spark, medium)
    assert pre_aggregation_shuffle_keys(results_df) == [[], ["stop_id"], ["trip_id"]]


def test_trip_summary_shuffles_by_trip_id_only_once(shuffling_spark, medium):
    assert pre_aggregation_shuffle_keys(trip_summary(shuffling_spark, medium)) == [
        ["stop_id", "trip_id"]
    ]
