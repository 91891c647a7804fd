"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvarn.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (two columns of one type, any direction).

    Every round a node takes the smallest label among its neighbours and then the
    label of that label, so labels travel twice as far each time.  Only nodes with
    a link appear.
    """
    one, other = links.columns
    both = links.select(F.col(one).alias("node"), F.col(other).alias("near"))
    both = cut_lineage(both.union(both.select("near", "node")).where("node != near").distinct())
    labels = cut_lineage(both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        heard = both.join(labels.select(F.col("node").alias("near"), F.col("component").alias("label")), "near")
        told = labels.join(heard.groupBy("node").agg(F.min("label").alias("label")), "node").select(
            "node", F.col("component").alias("was"), F.least("component", "label").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = cut_lineage(told.join(jump, "component", "left").select("node", "was", F.least("component", "further").alias("component")))
        labels = new.select("node", "component")
        if new.where("was != component").isEmpty():
            return labels
