"""Local and distributed connected components over an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quayside.llm.scratch import store
from quayside.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)``, mapping each non-root node to its component's smallest node.

    ``edges`` has two columns of node ids. Each iteration makes every node's smallest neighbour its
    parent and rewires every edge to the parents of its endpoints. This halves path lengths until
    the graph is a star forest (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Iterations use aggregations and skew-safe joins, so no component has to fit
    in a single task. Each iteration is checkpointed.
    """
    edges = store(_orient_edges(edges))
    while not _is_star_forest(edges):
        parents = store(edges.groupBy("node").agg(F.min("smaller").alias("parent")))
        joined = lookup(edges, parents, "node", "inner")
        joined = lookup(joined, parents.toDF("smaller", "its_parent"), "smaller")
        is_parent_edge = col("smaller") == col("parent")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = store(
            _orient_edges(joined.select(new_src, coalesce("its_parent", "smaller")))
        )
    return edges.toDF("node", "component_id")


def with_component_id(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add ``component_id`` by joining on ``node_col``. Isolated nodes use their own id."""
    joined = lookup(df, components.toDF(node_col, "component_id"), node_col)
    return joined.withColumn("component_id", coalesce("component_id", node_col))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of ``left[i]`` and ``right[i]`` in an in-memory graph.

    ``labels`` maps each node to the smallest node in its component and is updated in place.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping duplicates and self-loops."""
    endpoints = edges.toDF("one", "other").filter("one != other")
    larger = greatest("one", "other")
    smaller = least("one", "other")
    return endpoints.select(larger.alias("node"), smaller.alias("smaller")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("node", "smaller")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter("end = 0 AND links > 1").count() == 0
