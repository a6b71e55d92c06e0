"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.llm.cluster import stored


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every end of a link in columns ``a`` and ``b``.

    ``component`` is the smallest node that can be reached.  Each step takes the smallest label
    among a node's neighbours and then the label of that label, so long chains shrink quickly;
    it stops when no label changes.  An empty link table gives an empty result.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        closer = stored(
            labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        )
        jump = closer.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = stored(closer.join(jump, "component").select("node", "before", F.least("component", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            return labels
