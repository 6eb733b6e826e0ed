"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every end of ``links`` (a, b).

    Each round hands every node, and the node it points to, the smallest label
    among its neighbours, then lets nodes point to their label's label. The
    number of rounds grows with the logarithm of the longest path."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        left = labels.select(F.col("node").alias("a"), F.col("component").alias("top"))
        right = labels.select(F.col("node").alias("b"), F.col("component").alias("low"))
        near = both.join(left, "a").join(right, "b").where("low < top").select(
            F.explode(F.array("a", "top")).alias("node"), F.col("low").alias("component")
        )
        lower = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        next_up = lower.select(F.col("node").alias("component"), F.col("component").alias("top"))
        after = saved(lower.join(next_up, "component").select("node", F.col("top").alias("component")))
        changed = after.join(labels.withColumnRenamed("component", "before"), "node").where("component != before")
        done = changed.isEmpty()
        labels = after
        if done:
            return labels
