"""Connected components by alternating large-star and small-star passes (Kiveris et al., SoCC 2014).

The edge count never grows, and even a long chain converges in a logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import Blocks
from wickline.storage.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum ID among each node and its neighbours, splitting high-degree nodes across tasks to avoid skew."""
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(node, min(neighbour)) AS lowest")
    )
    return Blocks.plan(edges, ["node"], "neighbour").join(edges, min_neighbours)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("lowest < node AND links > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list without self-loops to the minimum ID in its ``component``."""
    edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    while not _has_converged(edges):
        large_star = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            "neighbour > node"
        )
        edges = materialize(
            large_star.selectExpr(
                "neighbour AS node", "lowest AS neighbour"
            ).distinct(),
            "links",
        )
        if _has_converged(edges):
            break
        small_star = _with_min_neighbour(edges).selectExpr(
            "explode(array(node, neighbour)) AS node", "lowest AS neighbour"
        )
        edges = materialize(small_star.filter("node != neighbour").distinct(), "links")
    return edges.selectExpr(
        "explode(array(node, neighbour)) AS node", "neighbour AS component"
    ).distinct()
