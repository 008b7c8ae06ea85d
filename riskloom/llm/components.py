"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.llm.frames import Materializer


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with its `component`, the smallest reachable node id.

    The smallest node of each component is omitted. In each iteration, every node takes its smallest neighbour as its
    parent. Edges to a parent are redirected to the grandparent, and all others to the parents of both endpoints
    (based on Liu and Tarjan). Path lengths halve on each iteration, and the edge count never grows.
    """
    current_edges = checkpoint(
        _orient_edges(edges, col("a"), col("b")).filter("node != other").distinct()
    )
    while True:
        parents = checkpoint(
            current_edges.groupBy("node").agg(F.min("other").alias("component"))
        )
        other_parents = parents.select(
            col("node").alias("other"), col("component").alias("other_parent")
        )
        joined = current_edges.join(parents, "node").join(
            other_parents, "other", "left"
        )
        is_parent_edge = col("other") == col("component")
        new_source = when(is_parent_edge, col("node")).otherwise(col("component"))
        has_moved = (~is_parent_edge | col("other_parent").isNotNull()).alias(
            "has_moved"
        )
        new_edges = _orient_edges(
            joined, new_source, coalesce("other_parent", "other"), has_moved
        ).filter("node != other")
        current_edges = checkpoint(
            new_edges.groupBy("node", "other").agg(
                F.max("has_moved").alias("has_moved")
            )
        )
        if current_edges.filter("has_moved").count() == 0:
            return parents


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of `node_col` as `output_col`, defaulting to the node's own id."""
    joined = df.join(
        components.select("node", "component").toDF(node_col, output_col),
        node_col,
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def local_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each zero-indexed node by edges (`src`, `dst`). Runs within a task."""
    roots = np.arange(node_count)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    return edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other"), *extra_cols
    )
