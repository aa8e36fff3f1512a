"""Connected components of a graph given as a table of edges.

Each round joins every node to the smallest node it knows, first through its
larger neighbours, then through its smaller ones, so whole trees merge at
their roots and the number of rounds grows with the logarithm of the longest
path. The loop ends when a round changes nothing. Edges are written to the
checkpoint folder every round, so the plan never grows and a lost executor
costs one round at most. Hot nodes are joined by broadcast, so a component of
any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.operators.skew import join_key_stats, materialize


def _with_smallest(links: DataFrame) -> DataFrame:
    """`links` (node, other) with the smallest other of each node."""
    stats = materialize(links.groupBy("node").agg(F.min("other").alias("smallest"), F.count(F.lit(1)).alias("degree")))
    return join_key_stats(links, stats, "node", "degree").drop("degree")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    total = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of the undirected edges; component is its smallest node."""
    edges = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
    )
    edges = materialize(edges.distinct())
    loops = edges.where(F.col("node") == F.col("other"))
    edges = edges.where(F.col("node") != F.col("other"))
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        # Larger neighbours move to the smallest node in reach.
        large = _with_smallest(_both_ways(edges)).where(F.col("other") > F.col("node"))
        edges = materialize(
            large.select(F.col("other").alias("node"), F.least("node", "smallest").alias("other")).distinct()
        )
        # A node and its smaller neighbours move to the smallest of them.
        small = _with_smallest(edges)
        moved = small.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        own = small.select("node", F.col("smallest").alias("other"))
        edges = materialize(moved.unionByName(own).where(F.col("node") != F.col("other")).distinct())
    # Every edge now links a node to the smallest of its component.
    labels = edges.select("node", F.col("other").alias("component"))
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return labels.unionByName(roots).unionByName(
        loops.select("node", F.col("other").alias("component")).join(_both_ways(edges).select("node"), "node", "anti")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``term, component, size`` for every term of the undirected edges ``term_a, term_b``.

    component is the smallest term of the term's component in code-point order.
    """
    labels = materialize(component_labels(edges, "term_a", "term_b"))
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return join_key_stats(labels, sizes, "component", "size").select(F.col("node").alias("term"), "component", "size")
