"""Connected components of a graph given as an edge list.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Long paths shrink geometrically, and no step needs a node's neighbors in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.skew import with_group_totals
from touchledger.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` has two columns of node IDs, in either order.
    """
    current_edges = _normalize_edges(edges.toDF("node", "other"))
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges.toDF("node", "root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return checkpoint(oriented.where("node != other").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], "other", smallest="min(other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return _normalize_edges(
        larger_neighbors.selectExpr("other", "least(node, smallest) AS node")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    edge_exprs = ["if(other = smallest, node, other) AS node", "smallest AS other"]
    return _normalize_edges(_with_min_neighbor(edges).selectExpr(*edge_exprs))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbor has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = by_node.agg(F.expr("count(*) > 1 AND min(other) < node AS unsettled"))
    return node_status.where("unsettled").isEmpty()
