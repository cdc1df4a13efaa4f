"""Connected components of links between rows, kept as a table of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import materialize


def least_reachable(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable from each node of ``links(a, b)``.

    Every pass takes the least label among neighbours and then the label of
    that label, so long chains shrink quickly.  Each pass is a written table.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        of_b = labels.select(F.col("node").alias("b"), F.col("label").alias("near"))
        near = both.join(of_b, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        own = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        jumped = own.join(further, "label").select("node", "old", F.least("label", "far").alias("label"))
        jumped = materialize(jumped, "labels")
        labels = jumped.select("node", "label")
        if jumped.where("old <> label").isEmpty():
            return labels


def relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels(node, label)`` after joining the groups that ``links(a, b)`` connect."""
    of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"of_{side}"))
    between = links.join(of("a"), "a").join(of("b"), "b").where("of_a <> of_b")
    merged = least_reachable(between.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    moved = labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("new")), "label", "left")
    return materialize(moved.select("node", F.coalesce("new", "label").alias("label")), "labels")
