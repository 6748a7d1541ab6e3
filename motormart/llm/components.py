"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm.skew import with_group_aggregates
from motormart.storage.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), ["node"], "other", least=F.min("other")
        )
        .where("other > node")
        .selectExpr("other AS node", "least(least, node) AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_aggregates(edges, ["node"], "other", least=F.min("other"))
        .selectExpr("if(other = least, node, other) AS node", "least AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.where("least < node AND degree > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's minimum id.

    The minimum nodes themselves are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    The number of iterations is logarithmic in component size, and each is materialized to shared storage.
    """
    valid_edges = edge_list.toDF("a", "b").where("a <> b")
    edges = valid_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    while True:
        edges = materialize(_small_star(_large_star(edges).distinct()))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
