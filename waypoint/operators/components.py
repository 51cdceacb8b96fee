"""Connected components of a bipartite graph, by label propagation on DataFrames.

Nodes on the left (accounts) carry a label, initially their own id. Each
round sends the smallest label of a right node's neighbours back to all of
them, then jumps each label to the label of the node it names, which halves
long chains instead of walking them one hop per round. Labels only decrease
and always name a node of the same component, so at the fixpoint every node
holds the smallest left id of its component. Every step is a join plus a
``min`` aggregation, combined map-side, so a right node shared by very many
accounts is reduced before its shuffle. Each round's labels are checkpointed
to the shared checkpoint folder, which keeps the plan short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(node, via)``; returns ``(node, component)``.

    ``component`` is the smallest ``node`` reachable through any chain of
    shared ``via`` values. Nodes without edges are their own component.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = edges.where(F.col("node").isNotNull() & F.col("via").isNotNull()).distinct().checkpoint()
    labels = nodes.where(F.col("node").isNotNull()).distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        via_min = edges.join(labels, "node").groupBy("via").agg(F.min("label").alias("_via_label"))
        offered = edges.join(via_min, "via").groupBy("node").agg(F.min("_via_label").alias("_offer"))
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        target = stepped.select(F.col("node").alias("_target"), F.col("label").alias("_target_label"))
        jumped = stepped.join(target, stepped.label == target._target, "left").select(
            "node", F.least("label", F.coalesce("_target_label", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
