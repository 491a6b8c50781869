"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.session import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node that occurs in ``links`` (a, b).

    Every node takes the smallest label among its neighbours, then its label's own label, until
    nothing changes; labels jump, so long chains need few passes. Each pass is written to the shared
    work folder, so a lost executor repeats one pass at most. A link from a node to itself joins nothing.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))  # reads the links once
    both = write_table(links.where("a != b").select(ways.alias("link")).select("link.*").distinct(), "links")
    labels = write_table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("before")
        )
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("beyond"))
        jumped = lower.join(roots, F.col("next") == F.col("root"), "left")
        new = write_table(jumped.select("node", F.least("next", "beyond").alias("component"), "before"), "components")
        labels = new.select("node", "component")
        if new.where("component != before").isEmpty():
            return labels
