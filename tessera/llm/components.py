"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages


def components(links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; ``label`` is the smallest node reachable.

    Each round gives a node the smallest label among its neighbours and then
    follows that label one step, so chains shorten by more than half.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = stages.store(both, f"{name}-links")
    labels = stages.store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        after = lower.join(labels.select(F.col("node").alias("low"), "label"), "low")
        after = stages.store(after.select("node", F.least("low", "label").alias("label"), (F.col("old") != F.least("low", "label")).alias("moved")), f"{name}-{turn}")
        labels = after.select("node", "label")
        if after.filter("moved").isEmpty():
            return labels
