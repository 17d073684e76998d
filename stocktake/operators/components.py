"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Even long chains converge in at most O(log^2 n) iterations, and the edge count never grows. Every step is a
salted aggregation and join, so even a node with a third of all edges does not cause a skewed task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, least, lit, stack, when

from stocktake.operators.skew import deterministic_salt, with_group_aggregates
from stocktake.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given ``edges`` from a ``node`` to a smaller ``other``.

    The minimum node has no row of its own in the result.
    """
    edges = materialize(edges.select("node", "other").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return ascending_edges.select(
        col("other").alias("node"),
        least("lowest", ascending_edges["node"]).alias("other"),
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("other") < col("node")).alias("has_lower"),
        )
    )
    return nodes.filter(col("has_lower") & (col("degree") > 1)).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], [F.min("other").alias("lowest")], deterministic_salt("other")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )
