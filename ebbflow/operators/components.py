"""Connected components of a membership relation (node belongs to group), by label propagation.

Nodes sharing a group are linked; components are the transitive closure.  No
pairs are ever formed: each round takes the smallest label per group and then
per node (both aggregates with map-side partial steps, so a group holding a
third of all nodes is pre-reduced in every task).  Each round also lets every
node take its label's own label (pointer jumping): a label is always a node of
the same component, so this only lowers labels, and a chain of n nodes settles
in about log n rounds instead of n.  Lineage is cut with a reliable checkpoint
in the shared checkpoint folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.session import ensure_checkpoint_dir


def connected_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component) for every node of ``members``; component = smallest node of its component."""
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    m = members.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    every = m.checkpoint()
    # A group of one node links nothing, so most nodes of sparse groups are settled at once.
    linking = every.groupBy(group).agg(F.count(F.lit(1)).alias("_nodes")).where("_nodes > 1").select(group)
    m = every.join(linking, group, "left_semi").checkpoint()
    labels = m.select(node).distinct().withColumn("component", F.col(node)).checkpoint()
    while True:  # labels only ever fall, so this ends
        group_min = m.join(labels, node).groupBy(group).agg(F.min("component").alias("_g"))
        node_min = m.join(group_min, group).groupBy(node).agg(F.min("_g").alias("_n"))
        step = labels.join(node_min, node, "left").select(
            node,
            F.least(F.col("component"), F.coalesce(F.col("_n"), F.col("component"))).alias("component"),
            F.coalesce(F.col("_n") < F.col("component"), F.lit(False)).alias("_moved"),
        )
        step = step.checkpoint()
        # The label's own label; a large component's label is a skewed key here, which
        # adaptive skew-join handling splits.
        of_label = step.select(F.col(node).alias("_l"), F.col("component").alias("_ll"))
        jumped = step.join(of_label, step["component"] == of_label["_l"], "left").select(
            node,
            F.least(F.col("component"), F.coalesce(F.col("_ll"), F.col("component"))).alias("component"),
            (F.col("_moved") | F.coalesce(F.col("_ll") < F.col("component"), F.lit(False))).alias("_moved"),
        )
        jumped = jumped.checkpoint()
        moved = jumped.where(F.col("_moved")).limit(1).count()
        labels = jumped.drop("_moved")
        if moved == 0:
            break
    return every.select(node).distinct().join(labels, node, "left").select(node, F.coalesce("component", node).alias("component"))
