"""Compute per-source target word counts for a data mixture.

Sources stay in a DataFrame, so there is no limit on their number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.ordered import SkewAwareGroups, row_number
from tripweave.storage.scratch import materialize

# A source-to-weight mapping, or an expression over `source`, `source_size`, `n_docs` and `place`.
Weights = Mapping[str | None, float] | Column


def cyclic_weights(*pattern: float) -> Column:
    """Return a weight expression that cycles through `pattern` in source sort order."""
    return F.array(*map(F.lit, pattern))[(F.col("place") % len(pattern)).cast("int")]


def compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Aggregate `doc_sizes` by `source`, returning `source_size`, `n_docs`, `place` and `weight`.

    `place` is the source's zero-based rank in code point order, with nulls last. Missing or null
    weights default to 0.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.expr("sum(size) source_size"), F.expr("count(*) n_docs")
    )
    totals = materialize(totals.withColumn("corpus", F.lit(0)))
    order_by = [F.col("source").isNull(), "source"]
    ranked = SkewAwareGroups(totals, "corpus").scan(
        totals, order_by, place=row_number()
    )
    ranked = ranked.withColumn("place", F.col("place") - 1).drop("corpus")
    weight = weights if isinstance(weights, Column) else _lookup_weight(weights)
    return ranked.withColumn("weight", F.coalesce(weight.cast("double"), F.lit(0.0)))


def with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a `target` column that allocates `volume * sum(source_size)` words by `weight`.

    Each target is capped at `max_epochs * source_size`, and the excess is redistributed. Each
    iteration runs one aggregation, and the loop ends when no more sources reach their cap.
    """
    if min(volume, max_epochs) < 0:
        raise ValueError("volume and max_epochs must not be negative")
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    allocation = F.lit(0.0)
    prev_n_uncapped = float("inf")
    while True:
        is_capped = allocation >= cap
        stats = sources.agg(
            F.sum(size).alias("words"),
            F.sum(F.when(is_capped, size).otherwise(0)).alias("full_words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
            F.count_if(~is_capped).alias("n_open"),
            F.count_if((weight < 0) | (weight >= float("inf"))).alias("n_invalid"),
        ).first()
        if stats.n_invalid:
            raise ValueError("weights must be finite and not negative")
        if not stats.open_weight or stats.n_open >= prev_n_uncapped:
            return sources.withColumn("target", F.least(allocation, cap))
        remaining_budget = float(volume * stats.words - max_epochs * stats.full_words)
        allocation = weight * remaining_budget / stats.open_weight
        prev_n_uncapped = stats.n_open


def _lookup_weight(weights: Mapping[str | None, float]) -> Column:
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    keys = F.lit([*source_weights]).cast("array<string>")
    values = F.lit([*source_weights.values()])
    mapped_weight = F.try_element_at(F.map_from_arrays(keys, values), "source")
    return F.when(F.col("source").isNull(), weights.get(None)).otherwise(mapped_weight)
