"""Connected components of a graph held as an edge DataFrame.

Order-dependent work (a store's competing carts, a product's change history)
only couples records that share something: a product, a barcode. Splitting
the records into the connected components of that sharing lets each
component be processed on its own, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, cut) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``edges`` has columns a and b (undirected, of one type). Every round a node
    takes the smallest label among its neighbours, and then the label that this
    label's own node has, so that labels travel ever longer distances and a
    chain of n nodes settles in about log n rounds. Rounds go on until no label
    changes. ``cut`` materialises the labels so the plan does not grow.
    """
    edges = cut(edges.select("a", "b").distinct())
    both = edges.union(edges.select("b", "a"))
    labels = cut(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("seen"))
        nearest = labels.join(near.withColumnRenamed("a", "node"), "node", "left") \
            .select("node", F.col("label").alias("old"), F.least("label", "seen").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = cut(nearest.join(onward, "label")
                  .select("node", F.least("label", "next").alias("label"),
                          (F.least("label", "next") < F.col("old")).alias("moved")))
        labels = new.select("node", "label")
        if new.where("moved").isEmpty():
            return labels
