"""Distributed connected components of an edge list, without collecting the graph.

Large-star and small-star steps (Kiveris et al., *Connected Components in MapReduce and Beyond*,
2014) turn each component into a star around its smallest node in a logarithmic number of rounds,
and never increase the edge count. Each step is a per-node minimum, partially aggregated before the
shuffle, and a join that Spark can split on skew, so a node with a third of all edges does not
create an oversized task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from platmark.operators.joins import allow_skew_join
from platmark.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``edges`` has two columns of non-null nodes. Direction is ignored and duplicates are allowed.
    """
    endpoints = [col(name) for name in edges.columns]
    stars = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    stars = materialize(stars.where("node != root").distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars


def find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Find the smallest reachable node for each of nodes ``0`` to ``size - 1``, within one task."""
    roots = np.arange(size)
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(root AS node, 0 AS up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("up").alias("up"), count("*").alias("links")
    )
    return degrees.where("up = 1 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = allow_skew_join(edges.groupBy("node").agg(F.min("root"))).toDF(
        "root", "lowest"
    )
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = allow_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(node, "lowest")
        .toDF("node", "root")
        .distinct()
    )
