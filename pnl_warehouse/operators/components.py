"""Connected components of a bipartite node-group graph.

Nodes (for example vendors) are linked when they share a group (for example a
product).  Each group first becomes links from its nodes to its smallest one,
so the rounds work on distinct links between nodes, however many groups there
are.  Every node starts labelled with itself; each round it takes the smallest
label among its neighbours', and the label of the node that its own label
names, which shortens long chains by half.  Rounds repeat until no label
changes, so the result is exact whatever the graph's diameter.  The labels are
checkpointed to the shared checkpoint folder every round, so the plan never
grows with the round count and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import shared_root


def connected_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component) for every node of `edges`; component = smallest reachable node."""
    spark = edges.sparkSession
    shared_root(spark)  # makes sure a reliable checkpoint folder is configured
    pairs = edges.select(F.col(node).alias("node"), F.col(group).alias("group")).distinct()
    least = pairs.groupBy("group").agg(F.min("node").alias("least"))
    links = pairs.join(least, "group").select("node", "least").distinct().checkpoint()
    apart = links.where("node <> least")
    both_ways = apart.toDF("node", "other").unionByName(apart.toDF("other", "node"))
    labels = links.select("node").distinct().select("node", F.col("node").alias("component"))
    while True:
        of_other = labels.select(F.col("node").alias("other"), F.col("component").alias("_via"))
        proposed = both_ways.join(of_other, "other").groupBy("node").agg(F.min("_via").alias("_via"))
        of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        smallest = F.least("component", "_via", "_next")  # skips NULLs
        updated = labels.join(proposed, "node", "left").join(of_label, "component", "left").select(
            "node", smallest.alias("component"), (smallest < F.col("component")).alias("_changed")
        )
        # A reliable checkpoint cuts the lineage and survives a lost executor.
        updated = updated.checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count() > 0
        labels = updated.select("node", "component")
        if not changed:
            return labels
