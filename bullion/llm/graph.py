"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node that ``links`` (a, b) names.

    Each round gives every node the smallest label among its own, its neighbours' and that of the
    node its label names; the last part halves the way left, so long chains take few rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = written(both, "components")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jump = labels.join(jump, "component").select("node", F.col("next").alias("component"))
        least = near.union(jump).groupBy("node").agg(F.min("component").alias("least"))
        moved = labels.join(least, "node").select(
            "node", F.least("component", "least").alias("component"), (F.col("least") < F.col("component")).alias("moved")
        )
        moved = written(moved, "components")
        labels = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return labels
