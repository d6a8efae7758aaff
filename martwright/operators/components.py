"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the node with the lowest hash among itself and its neighbours.
The graph shrinks by a constant factor per pass regardless of topology. A chain of a million nodes
takes about twenty passes, each cheaper than the last, while label propagation would take a million.

The first passes compare node ids instead of hashes. Most real graphs consist of shallow stars
centred on their smallest node, and these contract immediately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from martwright.operators.lookup import Lookup, join_lookup, join_lookups
from martwright.sources.scratch import Scratch, materialize

_UNHASHED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph, given as two non-null columns of the same type.

    Returns `node` and `component` for every node that has an edge to another node. Each component
    is identified by one of its node ids.
    """
    with Scratch(edges.sparkSession) as scratch:
        mappings = []
        edges = scratch.save(_simplify_edges(edges))
        while not edges.isEmpty():
            mappings.append(
                scratch.save(_choose_merges(edges, pass_number=len(mappings)))
            )
            edges = scratch.save(_contract_edges(edges, mappings[-1]))
        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = join_lookup(
                mapping, labels.toDF("component", "later"), ["component"], "left"
            )
            labels = labels.select(
                "node", coalesce("later", "component").alias("component")
            )
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = edges.toDF("x", "y").filter(col("x") != col("y"))
    return endpoints.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, pass_number: int) -> DataFrame:
    def get_priority(node: str) -> Column:
        if pass_number < _UNHASHED_PASSES:
            return col(node)
        return xxhash64(lit(pass_number), node)

    min_endpoint = when(get_priority("a") <= get_priority("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", get_priority("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookups = [
        Lookup(mapping.toDF(endpoint, f"merged_{endpoint}"), [endpoint])
        for endpoint in ("a", "b")
    ]
    return _simplify_edges(join_lookups(edges, lookups).select("merged_a", "merged_b"))
