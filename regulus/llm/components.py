"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the (a, b) links; the component is its smallest node.

    Each round points every node at its smallest neighbour and contracts the
    links accordingly, until none is left.  Neighbours are combined before any
    shuffle, so a node with very many links is no single task's work.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("low")), "lowest")
        if labels is None:
            labels = low.select("node", F.col("low").alias("component"))
        else:
            step = low.select(F.col("node").alias("component"), "low")
            labels = stored(labels.join(step, "component", "left").select("node", F.coalesce("low", "component").alias("component")), "labels")
        at = lambda side: low.select(F.col("node").alias(side), F.col("low").alias(f"low_{side}"))
        edges = stored(edges.join(at("a"), "a").join(at("b"), "b").where("low_a <> low_b")
                       .select(F.col("low_a").alias("a"), F.col("low_b").alias("b")).distinct(), "links")
    return labels
