"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.tables import cut


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected to, for each node of ``links``.

    ``links`` has long columns ``a`` and ``b``. In each step a node takes the smallest label among
    itself and its neighbours, then the label of that label, so labels travel twice as far each
    time. Nothing but a sum reaches the driver; each step's labels are checkpointed.
    """
    ways = cut(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = cut(ways.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    total = None
    while True:
        near = (ways.join(labels, ways.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        nearer = (labels.join(near, labels.node == near.a)
                  .select("node", F.least("label", "near").alias("label")))
        far = nearer.select(F.col("node").alias("label"), F.col("label").alias("far"))
        labels = cut(nearer.join(far, "label").select("node", F.least("label", "far").alias("label")))
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total or now is None:
            return labels
        total = now
