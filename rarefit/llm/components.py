"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm.frames import aggregate_for_skew_join
from rarefit.sources.folders import checkpoint


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given undirected edges between ``node`` and ``root``.

    The minimum node itself gets no row. The number of iterations is logarithmic in the longest path. Each iteration
    is checkpointed to the shared folder, so losing an executor only recomputes part of one iteration.
    """
    oriented = raw_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = checkpoint(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(_small_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True if every node that has a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter("is_leaf AND degree > 1").count() == 0
