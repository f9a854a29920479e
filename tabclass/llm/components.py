"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.runtime import write_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its
    smallest node.

    In each pass a node takes the smallest label among its neighbours, then the
    label that this label's node has by now, which halves long chains. Labels are
    written to ``folder`` after each pass, and the passes end when none changes.
    Minima are taken before the shuffle, so a node with many links is no hot spot.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    labels = write_table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), f"{folder}/pass-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = nearest.join(jump, "via").select("node", F.least("via", "beyond").alias("component"), (F.least("via", "beyond") < F.col("old")).alias("moved"))
        labels = write_table(moved, f"{folder}/pass-{turn}")
        if not labels.where("moved").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
