"""Group verified duplicate pairs into clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.operators.components import connected_components
from martwright.operators.lookup import join_lookup
from martwright.sources.scratch import SaveFn


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to fewer than `num_nodes` edges with the same connected components.

    Nodes are numbered 0 to `num_nodes` - 1. Tasks emit these edges instead of every verified pair.
    """
    nodes = np.arange(num_nodes)
    roots = nodes.copy()
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return nodes[roots != nodes], roots[roots != nodes]


def find_connected_components(edges_df: DataFrame, save: SaveFn) -> DataFrame:
    """Return `id` and `component_id` (the smallest reachable id) for every edge endpoint."""
    components_df = connected_components(edges_df)
    labels_df = save(
        components_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labeled_df = join_lookup(components_df, labels_df, ["component"])
    return labeled_df.select(col("node").alias("id"), "component_id")
