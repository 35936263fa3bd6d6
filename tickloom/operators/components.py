"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and no step
collects a node's neighbours in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.workspace import materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each `node` with the smallest node in its component as `root`, separately per `group_cols` group.

    `edges` has the columns `node` and `other`. Represent an isolated node with a self-loop.
    """
    node_key = [*group_cols, "node"]
    edges = materialize(
        edges.selectExpr(
            *group_cols, "greatest(node, other) AS node", "least(node, other) AS other"
        )
    )
    oriented_edges = edges.filter("other < node")
    while not _is_star_forest(oriented_edges, group_cols):
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges, group_cols), group_cols)
        )
    nodes = _symmetrize_edges(edges, group_cols).select(node_key).distinct()
    return nodes.join(oriented_edges, node_key, "left").selectExpr(
        *node_key, "coalesce(other, node) AS root"
    )


def _symmetrize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *group_cols, "stack(2, node, other, other, node) AS (node, other)"
    )


def _is_star_forest(oriented_edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    violates_star = expr("count(*) > 1 AND bool_or(other < node) AS tangled")
    return (
        _symmetrize_edges(oriented_edges, group_cols)
        .groupBy(*group_cols, "node")
        .agg(violates_star)
        .filter("tangled")
        .isEmpty()
    )


def _smallest_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "node").agg(
        expr("least(node, min(other)) AS smallest")
    )


def _large_star(oriented_edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = _symmetrize_edges(oriented_edges, group_cols)
    # Spark's skew join handling splits a high-degree node's edges only if both sides are shuffled for the join.
    min_neighbours = materialize(_smallest_neighbours(edges, group_cols))
    joined = edges.filter("other > node").join(min_neighbours, [*group_cols, "node"])
    return joined.selectExpr(
        *group_cols, "other AS node", "smallest AS other"
    ).distinct()


def _small_star(oriented_edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = oriented_edges.join(
        _smallest_neighbours(oriented_edges, group_cols), [*group_cols, "node"]
    )
    return joined.selectExpr(
        *group_cols, "IF(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()
