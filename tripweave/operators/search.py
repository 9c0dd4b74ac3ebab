"""Distributed minimum-cost search over a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.storage.scratch import iterate_while


def compute_min_costs(
    start: DataFrame, keys: Sequence[str], expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum `cost` from `start` to each reachable node, identified by `keys`.

    `expand` receives the best costs so far, with `improved` set on those changed by the last
    iteration, and returns the keys and costs one hop further. The search ends when no cost improves.
    """

    def aggregate_min_costs(candidates: DataFrame) -> DataFrame:
        improved = F.expr("NOT max(known) <=> min(cost) AS improved")
        return candidates.groupBy(*keys).agg(F.min("cost").alias("cost"), improved)

    def to_candidates(df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, "cost", "bigint(NULL) AS known")

    def relax_edges(best_costs: DataFrame) -> DataFrame:
        known_costs = best_costs.selectExpr(*keys, "cost", "cost AS known")
        return aggregate_min_costs(
            known_costs.unionByName(to_candidates(expand(best_costs)))
        )

    return iterate_while(
        aggregate_min_costs(to_candidates(start)), relax_edges, F.bool_or("improved")
    ).drop("improved")
