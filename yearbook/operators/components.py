"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond", 2014. A chain of n nodes takes about log n iterations, the edge count never grows, and
a node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from yearbook.operators.balance import add_group_aggregate
from yearbook.sources.scratch import stage_as_table


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted, as are isolated nodes.
    """
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    oriented_edges = stage_as_table(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = stage_as_table(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    with_min = add_group_aggregate(
        symmetric, ["node"], F.min("neighbour").alias("first"), ["neighbour"]
    )
    larger_neighbours = with_min.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS high", "least(first, node) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = add_group_aggregate(
        edges, ["high"], F.min("low").alias("first"), ["low"]
    )
    return with_min.selectExpr(
        "IF(low = first, high, low) AS high", "first AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
