"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list
never grows, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = materialize(oriented.distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    return current_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    # Aggregating and joining back allows a map-side combine, which a window function does not.
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    # A giant component's root is a hot key. Spark splits it only if both sides are materialized.
    min_roots = materialize(_min_root_per_node(edges), "least-roots").withColumnRenamed(
        "node", "root"
    )
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.some("points").alias("points")
    )
    return degrees.filter("points AND n > 1").isEmpty()
