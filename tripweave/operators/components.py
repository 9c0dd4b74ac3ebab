"""Connected components of an undirected graph.

Uses alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). The iteration count is logarithmic in a component's diameter, the edge count
never grows, and a node's neighbours are only ever aggregated to their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import iterate_while


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` to `component`, the minimum node in its connected component.

    `node_pairs` has two columns of the same orderable type. Each component's minimum node has no
    row of its own; `with_component` fills those in.
    """
    edges = (
        node_pairs.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low", "true AS moved")
        .distinct()
    )
    stars = iterate_while(
        edges, lambda edges: _small_star(_large_star(edges)), F.bool_or("moved")
    )
    return stars.selectExpr("high AS node", "low AS component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the component of `node_col`. An isolated node is its own component."""
    joined = lookup_join(df, components.toDF(node_col, "_component"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).toDF("low", "least")
    return lookup_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    reconnected = lookup_join(edges, _min_neighbours(edges), "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return reconnected.groupBy("high", "low").agg(F.max("moved").alias("moved"))
