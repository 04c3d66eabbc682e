"""Connected components of nodes linked through shared values.

The graph is bipartite: nodes (e.g. customer ids) and the values that link
them (e.g. an email).  Each round sends every node's label to its values
(minimum per value) and back (minimum per node); every node then also takes
its label's own label, so a long chain needs a logarithmic number of rounds.
Labels settle on the smallest node of each component.  No round ever pairs up
the nodes of a value, so a value shared by a third of all nodes costs a linear
number of rows, and as every join is between two staged tables, adaptive
execution can split that value over several tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from starmart.session import stage


def _linked_labels(links: DataFrame, max_rounds: int | None) -> DataFrame | None:
    """``(_node, _label)`` for the nodes of ``(_node, _via)`` links that share a value with another node."""
    edges = stage(links.where("_node is not null and _via is not null").distinct(), "links")
    shared = stage(edges.groupBy("_via").agg(F.min("_node").alias("_label"), F.max("_node").alias("_last"))
                   .where("_label < _last").drop("_last"), "shared-values")
    if shared.isEmpty():
        return None
    edges = stage(edges.join(shared.select("_via"), "_via"), "shared-links")
    for _ in count() if max_rounds is None else range(max_rounds):
        labels = stage(edges.join(shared, "_via").groupBy("_node").agg(F.min("_label").alias("_label")), "labels")
        jumps = labels.select(F.col("_node").alias("_label"), F.col("_label").alias("_jump"))
        labels = stage(labels.join(jumps, "_label").select("_node", F.col("_jump").alias("_label")), "labels")
        shared = stage(edges.join(labels, "_node").groupBy("_via")
                       .agg(F.min("_label").alias("_label"), F.max("_label").alias("_last")), "shared-values")
        if shared.where("_label < _last").isEmpty():
            return labels
        shared = shared.drop("_last")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str,
                         max_rounds: int | None = None) -> DataFrame:
    """``(node, component)`` for every node: the smallest node of its component.

    ``links`` holds ``(node, via)`` rows, whose nodes must be among ``nodes``;
    nodes sharing a ``via`` value are connected, transitively.  Nodes without
    links are their own component; null nodes are left out.  ``max_rounds`` turns a
    job that takes more rounds into an error.
    """
    labels = _linked_labels(links.select(F.col(node).alias("_node"), F.col(via).alias("_via")), max_rounds)
    distinct = nodes.select(node).where(F.col(node).isNotNull()).distinct()
    if labels is None:
        return distinct.withColumn("component", F.col(node))
    return (distinct.join(labels.withColumnRenamed("_node", node), node, "left")
            .select(node, F.coalesce("_label", node).alias("component")))
