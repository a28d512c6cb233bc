"""Connected components of a links table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.plans.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node) for every node in ``links`` (``a, b`` long).

    Each round, every node takes the smallest label among its neighbours, then that label's
    own label, so long chains shorten quickly. It ends when no label changes.
    """
    both = materialize(links.union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        old = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("new"))
        onward = old.select(F.col("node").alias("via"), F.col("new").alias("further"))
        moved = old.join(onward, old.new == onward.via, "left")
        new = moved.select("node", "component", F.least("new", "further").alias("new"))
        new = materialize(new, "labels")
        labels = new.select("node", F.col("new").alias("component"))
        if new.filter("new != component").isEmpty():
            return labels
