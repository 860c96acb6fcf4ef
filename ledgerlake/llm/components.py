"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Warehouse


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    In each round every node takes the smallest label among its own, its
    neighbours' and its label's label, so long chains shrink by half.  Rounds are
    written, and only the number of changes reaches the driver.
    """
    store = Warehouse.for_session(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = store.replace(both, "silver", "links")
    labels = store.replace(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "silver", "labels")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        jump = labels.select("node", F.col("component").alias("via")).join(
            labels.select(F.col("node").alias("via"), "component"), "via").select("node", "component")
        lower = near.union(jump).groupBy("node").agg(F.min("component").alias("lower"))
        after = labels.join(lower, "node").select("node", F.least("component", "lower").alias("component"), (F.col("lower") < F.col("component")).alias("changed"))
        after = store.replace(after, "silver", f"labels_{turn}")
        labels = after.select("node", "component")
        if not after.where("changed").limit(1).count():
            return labels
