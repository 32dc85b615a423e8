"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its least node.

    Each step gives a node the least label among its neighbours' and then that
    label's own label, so long chains shrink by more than a link a step.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("component"),
            F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        moved = stored(lower.join(jump, "component", "left").select(
            "node", F.least("component", "far").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
