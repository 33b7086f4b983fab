"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``, as ``node, root``.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the number of rounds follows the logarithm of a
    chain's length.  Rounds end when no label changes.  Nodes are never null.
    """
    both = stored(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("other"))
                    .select("node", F.least("node", "other").alias("root")), "labels")
    while True:
        near = (both.join(labels.toDF("other", "seen"), "other").groupBy("node").agg(F.min("seen").alias("seen")))
        nearer = labels.join(near, "node").select("node", F.col("root").alias("was"),
                                                  F.least("root", "seen").alias("root"))
        jump = labels.toDF("root", "further")
        moved = stored(nearer.join(jump, "root").select("node", "was", F.least("root", "further").alias("root")), "labels")
        labels = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return labels
