"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from gristline.operators.joins import skew_aware_join
from gristline.sources.storage import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(left[i], right[i])``."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    n_smaller = count_if(col("other") < col("node"))
    is_violation = ((n_smaller > 0) & (count("*") > 1)).alias("astray")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_violation)
        .filter("astray")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = skew_aware_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges.join(min_neighbours, "node").select(
        source.alias("node"), col("least").alias("root")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's ``root``, given a two-column edge list.

    The root is the smallest node in the component. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converges in a logarithmic number of passes, even on a chain, and never
    increases the edge count. Partial aggregation and salting handle skew at the root of a very
    large component.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
