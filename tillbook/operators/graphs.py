"""Connected components of a large undirected graph, using only joins and aggregations.

Adjacency lists are never collected, and each iteration is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from tillbook.session import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions. The first two columns become ``node, other``; the rest are preserved."""
    src, dst, *attributes = edges.columns
    return edges.select(
        stack(lit(2), src, dst, dst, src).alias("node", "other"), *attributes
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size`` for a two-column edge list. ``group_id`` is the component's smallest node.

    Each iteration maps every node to a representative: the first among itself and its neighbours in a changing
    pseudo-random order. This shrinks any graph geometrically, including long chains (randomised contraction;
    Bögeholz, Brand and Todor 2020).
    """
    edges = materialize(edges.toDF("node", "other"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        min_neighbour = min_by("other", _node_priority("other", len(mappings))).alias(
            "other"
        )
        neighbour_has_priority = _node_priority(
            "other", len(mappings)
        ) < _node_priority("node", len(mappings))
        representative = (
            when(neighbour_has_priority, col("other"))
            .otherwise(col("node"))
            .alias("leader")
        )
        mappings.append(
            materialize(
                symmetrize_edges(edges)
                .groupBy("node")
                .agg(min_neighbour)
                .select("node", representative)
            )
        )
        contracted_edges = _relabel_edges(edges, mappings[-1]).filter(
            col("node") != col("other")
        )
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        edges = materialize(contracted_edges.select(*endpoints).distinct())
    return label_components(_resolve_roots(mappings))


def _node_priority(node_column: str, iteration: int) -> Column:
    """Return a node's sort key for an iteration: initially its ID, then a salted hash.

    Each ordering is reused for three iterations so that a hub can propagate the minimum label and then merge with all
    of its neighbours.
    """
    return (
        xxhash64(lit(iteration // 3), node_column)
        if iteration >= 3
        else col(node_column)
    )


def _relabel_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives."""
    for endpoint in ("node", "other"):
        edges = (
            edges.join(representatives.toDF(endpoint, "leader"), endpoint)
            .withColumn(endpoint, col("leader"))
            .select(*edges.columns)
        )
    return edges


def _resolve_roots(mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's root by composing the per-iteration mappings in reverse, from smallest to largest."""
    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(roots.toDF("leader", "final"), "leader", "left")
        roots = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return roots


def label_components(roots: DataFrame) -> DataFrame:
    """Convert ``node, leader`` to ``node, group_id, group_size``. ``group_id`` is the component's smallest node."""
    components = roots.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return roots.join(materialize(components), "leader").drop("leader")
