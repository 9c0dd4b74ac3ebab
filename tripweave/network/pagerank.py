"""The importance of stops in the flow of scheduled vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import SkewAwareGroups, next_non_null
from tripweave.storage.scratch import iterate_while, materialize
from tripweave.timetable.calls import Calls

# Steps in one plan share a single shuffle or broadcast of the links.
_ITERATIONS_PER_CHECKPOINT = 8


def build_stop_graph(calls: Calls) -> tuple[DataFrame, DataFrame]:
    """The stops with calls, and the links `from_stop_id` to `to_stop_id` weighted by their hops."""
    walked = calls.along_trips(calls.rows, to_stop_id=next_non_null(F.col("stop_id")))
    counted = materialize(
        walked.groupBy("stop_id", "to_stop_id").agg(F.count("*").alias("weight"))
    )
    links = counted.filter("stop_id <> to_stop_id").withColumnRenamed(
        "stop_id", "from_stop_id"
    )
    return counted.select("stop_id").distinct(), links


def pagerank(
    stops: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Each stop's `out_weight` and PageRank `score`, exact to a relative `tolerance`.

    The loop solves rank = 1 + damping * inflow and scales the result to a sum of 1. That equals
    spreading the score of dead ends evenly, and needs no total per step. If a step changes no rank
    by more than d, every rank is within a share d of its limit, which is what ends the loop.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to under 1, and tolerance above 0")
    totals = links.groupBy("from_stop_id").agg(F.sum("weight").alias("out_weight"))
    onward = lookup_join(links, totals, "from_stop_id").selectExpr(
        "from_stop_id AS stop_id", "to_stop_id", "weight / out_weight AS share"
    )
    # Joins imply this filter in some steps only. Stated for all, it lets them share one shuffle.
    flows = materialize(onward).filter("stop_id IS NOT NULL AND to_stop_id IS NOT NULL")
    sources = SkewAwareGroups(flows, "stop_id")
    target = F.col("to_stop_id").alias("stop_id")
    # A stop without inflow has the rank 1, and no row while the loop runs.
    new_rank = (1 + damping * F.expr("sum(coalesce(rank, 1) * share)")).alias("rank")

    def step(ranks: DataFrame) -> DataFrame:
        return sources.join(flows, ranks, "left").groupBy(target).agg(new_rank)

    def advance(ranks: DataFrame) -> DataFrame:
        for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
            ranks = step(ranks)
        return step(ranks).join(
            ranks.withColumnRenamed("rank", "rank_before"), "stop_id"
        )

    even = stops.withColumn("rank", F.lit(1 / (1 - damping)))
    unsettled = F.expr("max(abs(rank - rank_before))") > tolerance / (2 + tolerance)
    ranks = stops.join(
        iterate_while(advance(even), advance, unsettled), "stop_id", "left"
    )
    ranks = ranks.fillna({"rank": 1.0})
    (total,) = ranks.select(F.sum("rank")).first()
    scores = ranks.join(totals.toDF("stop_id", "out_weight"), "stop_id", "left")
    score = (F.col("rank") / F.lit(total)).alias("score")
    return scores.fillna({"out_weight": 0}).select("stop_id", "out_weight", score)
