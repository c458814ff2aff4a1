"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Every node takes the smallest label among its own, its neighbours' and that of its label,
    until none changes; following labels of labels keeps the number of steps near the logarithm
    of the longest path. Each step reads stored tables, so a hot node's joins can be split.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a != b").distinct(), "edges")
    first = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = stored(first.select("node", F.least("node", "b").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        known = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = edges.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        step = labels.drop("moved").join(above, "component").join(nearest, "node")
        least = F.least("component", "above", "near")
        labels = stored(step.select("node", least.alias("component"), (least < F.col("component")).alias("moved")), "labels")
    return labels.drop("moved")
