"""Jobs that compute approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.models.staging import read_staged
from tripweave.network.overlap import route_stops
from tripweave.network.pagerank import build_stop_graph
from tripweave.sketches import counts
from tripweave.sketches.betweenness import estimate_betweenness
from tripweave.sources.dataset import Dataset, Source
from tripweave.timetable.calls import Calls


def approx_busiest_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the busiest-routes mart without shuffling every trip and stop.

    Stop event counts are exact. Distinct trip and stop counts are typically within 1% or 2%.
    """
    return counts.estimate_route_counts(
        **read_staged(spark, source, "routes", "trips", "stop_times")
    )


def approx_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of all observed delays.

    Returns one row per route and one for the whole network. The rank error is at most 0.05%.
    """
    dataset = Dataset.open(spark, source)
    return counts.estimate_delay_percentiles(dataset.trips, dataset.updates)


def approx_hot_stops(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find the most visited stops (heavy hitters) in one pass, without counting every stop.

    Every stop with at least `min_share` of the stop times is returned with its estimated visit
    count. Stops with less than half that share are never returned.
    """
    return counts.find_frequent_stops(Dataset.open(spark, source).stop_times, min_share)


def approx_stop_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the connectivity of each stop.

    Each row reports a stop's routes and the stops reachable directly and with one transfer.
    """
    dataset = Dataset.open(spark, source)
    return counts.estimate_stop_reach(route_stops(dataset.trips, dataset.stop_times))


def approx_critical_stops(
    spark: SparkSession, source: Source, pairs: int = 2500, seed: int = 0
) -> DataFrame:
    """Estimate betweenness centrality: the share of shortest paths that pass through each stop.

    A high share indicates a stop whose closure would lengthen or disconnect many journeys.
    Sampling more `pairs` reduces the error.
    """
    stops, edges = build_stop_graph(
        Calls(Dataset.open(spark, source).stop_times, timed=False)
    )
    return estimate_betweenness(stops, edges, pairs, seed)
