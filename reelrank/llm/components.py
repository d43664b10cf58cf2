"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import materialize


def _ends(steps: DataFrame) -> DataFrame:
    """Follow every `next` to a node that points at itself, doubling the distance each time."""
    while True:
        after = steps.select(F.col("node").alias("next"), F.col("next").alias("end"))
        longer = materialize(steps.join(after, "next").select("node", "next", "end"))
        if longer.where("next <> end").isEmpty():
            return steps
        steps = longer.select("node", F.col("end").alias("next"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    `edges` holds two integer columns `a` and `b`; direction, repeats and self
    loops do not matter. Returns `node` and `component`, one row per node.

    Each pass sends every node to its smallest neighbour, follows these steps
    to their end, and contracts the graph to the ends. Stars take two passes and
    a chain one, with as many joins as the logarithm of its length. All work is
    joins and partial aggregates: a node with millions of links is combined
    before the shuffle.
    """
    edges = materialize(edges.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        target = _ends(materialize(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next"))))
        if labels is None:
            labels = target.withColumnRenamed("next", "component")
        else:
            moved = target.select(F.col("node").alias("component"), "next")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component"))
        labels = materialize(labels)
        left = target.select(F.col("node").alias("a"), F.col("next").alias("x"))
        right = target.select(F.col("node").alias("b"), F.col("next").alias("y"))
        edges = materialize(edges.join(left, "a").join(right, "b").where("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
