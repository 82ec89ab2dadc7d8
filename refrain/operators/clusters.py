"""Connected components of a key graph, as iterated DataFrame joins.

Every node points at its smallest neighbour, or at itself if none is smaller.
Following the pointers to their roots, in steps that double, shrinks each tree to
one node; the edges between trees form the next, smaller graph.  Each contraction
at least halves the nodes that still have edges, so a chain of any length takes a
number of steps that grows with the logarithm of its length, and there is no limit
on either.  Each step is written as a table in the shared
checkpoint folder, so a lost executor recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.session import stored

def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self loops removed, deduplicated."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _roots(edges: DataFrame) -> DataFrame:
    """``(node, root)``: the end of each node's chain of smallest neighbours."""
    roots = stored(edges.groupBy(F.col("src").alias("node"))
                        .agg(F.min("dst").alias("smallest"))
                        .select("node", F.least("node", "smallest").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root")
                            .select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
    return roots.select("node", "root")


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node on an edge; label is the component's smallest node.

    ``edges`` holds ``src`` and ``dst`` columns; direction does not matter.
    """
    left = stored(undirected(edges))
    labels = None
    while labels is None or not left.isEmpty():
        roots = _roots(left)
        if labels is None:
            labels = roots.withColumnRenamed("root", "label")
        else:
            labels = stored(labels.join(roots.withColumnRenamed("node", "label"), "label", "left")
                                 .select("node", F.coalesce("root", "label").alias("label")))
        left = stored(left.join(roots.select(F.col("node").alias("src"), F.col("root").alias("a")), "src")
                           .join(roots.select(F.col("node").alias("dst"), F.col("root").alias("b")), "dst")
                           .where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label, size)``: component labels with the number of nodes that share them."""
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", "label", "size")
