"""Distributed computation of a graph's connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridtide.operators.lookup import attach
from gridtide.workspace import materialize

_EDGES_PER_TASK = 200_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star; the number of iterations is logarithmic in the longest path. Adjacency lists are never
    collected: each node's minimum neighbour comes from a partial aggregate, and is attached by a skew-tolerant join.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    edges = materialize(edges.distinct())
    n_partitions = edges.count() // _EDGES_PER_TASK + 2
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
        node_stats = node_stats.coalesce(n_partitions)
        if node_stats.filter("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "root")

        large_star = attach(
            symmetric_edges.filter("other > node"), node_stats, ["node"], "inner"
        )
        new_edges = large_star.selectExpr(
            "other AS node", "least(least, node) AS other"
        )
        min_neighbours = (
            new_edges.groupBy("node")
            .agg(F.min("other").alias("least"))
            .coalesce(n_partitions)
        )
        small_star = attach(new_edges, min_neighbours, ["node"], "inner")
        new_edges = small_star.selectExpr(
            "IF(other = least, node, other) AS node", "least AS other"
        )
        edges = materialize(new_edges.distinct().coalesce(n_partitions))
