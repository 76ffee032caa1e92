"""Connected components and cores of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component.

    Every edge is kept once, from its larger end to its smaller one, the parent. Two steps take
    turns: a node with several parents keeps the smallest and hangs the others below it, and
    every node moves up to the smallest parent of its parent, which halves long chains. Edges
    never grow in number, and each step is one join with the smallest parents, checkpointed so
    that the plan never grows. Once neither step moves an edge, every parent is the smallest
    node of its component. Nodes without edges take no part until the end.
    """
    checkpoint_dir(nodes.sparkSession)
    links = edges.select(F.greatest(src, dst).alias("_id"), F.least(src, dst).alias("_parent")).where("_id <> _parent").distinct().checkpoint()
    still, merge = 0, True
    while still < 2:
        smallest = links.groupBy(F.col("_id").alias("_of")).agg(F.min("_parent").alias("_least"))
        if merge:
            other = F.col("_parent") != F.col("_least")
            moved = links.join(smallest, F.col("_id") == F.col("_of")).select(
                F.when(other, F.col("_parent")).otherwise(F.col("_id")).alias("_id"), F.col("_least").alias("_parent"), other.alias("_moved"))
        else:
            moved = links.join(smallest, F.col("_parent") == F.col("_of"), "left").select(
                "_id", F.coalesce("_least", "_parent").alias("_parent"), F.col("_least").isNotNull().alias("_moved"))
        moved = moved.checkpoint()
        still = still + 1 if moved.where("_moved").isEmpty() else 0
        links, merge = moved.select("_id", "_parent"), not merge
    roots = links.groupBy("_id").agg(F.min("_parent").alias("_parent"))
    return nodes.select(node).distinct().join(roots, F.col(node) == F.col("_id"), "left").select(
        node, F.coalesce("_parent", node).alias("component")).checkpoint()


def core_numbers(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """How deep every node sits in the graph: the greatest ``core`` for which it belongs to a part
    where every node has at least so many neighbours. Nodes without neighbours have 0.

    Every node starts from its number of neighbours, and takes the greatest number ``k`` for
    which ``k`` neighbours stand at ``k`` or more, until nothing changes. Neighbours are counted
    by where they stand, so a node with very many of them is never gathered in one place. The
    rounds follow the longest chain of nodes that give way one after the other.
    """
    checkpoint_dir(nodes.sparkSession)
    ends = F.explode(F.array(F.struct(F.col(src).alias("_a"), F.col(dst).alias("_b")),
                             F.struct(F.col(dst).alias("_a"), F.col(src).alias("_b"))))
    links = edges.where(F.col(src) != F.col(dst)).select(ends.alias("_e")).select("_e._a", "_e._b").distinct().checkpoint()
    cores = links.groupBy("_a").agg(F.count(F.lit(1)).alias("_core")).checkpoint()
    deepest_first = Window.partitionBy("_a").orderBy(F.col("_at").desc())
    while True:
        around = links.join(cores.select(F.col("_a").alias("_b"), F.col("_core").alias("_at")), "_b").groupBy("_a", "_at").agg(
            F.count(F.lit(1)).alias("_n"))
        reached = around.select("_a", F.least("_at", F.sum("_n").over(deepest_first)).alias("_k")).groupBy("_a").agg(F.max("_k").alias("_k"))
        moved = cores.join(reached, "_a").select("_a", F.least("_core", "_k").alias("_core"), (F.col("_k") < F.col("_core")).alias("_moved")).checkpoint()
        cores = moved.select("_a", "_core")
        if moved.where("_moved").isEmpty():
            return (nodes.select(node).distinct().join(cores, F.col(node) == F.col("_a"), "left")
                    .select(node, F.coalesce("_core", F.lit(0)).alias("core")))
