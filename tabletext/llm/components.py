"""Connected components of a large graph, as repeated joins and minimums.

Alternates two steps that keep every component connected and never add edges:
each node points its larger neighbours at the smallest node it knows, then its
smaller ones.  Edges shrink to stars around the smallest node of a component in
about log(n) rounds.  Minimums combine before the shuffle, and both sides of every
join by node are read from files, so that Spark can split a node with very many
neighbours over several tasks.  A round takes as many tasks as its edges need, whatever
the session's shuffle partitions: Spark's driver keeps a record of every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root

# Edges that one task takes in a round.
TASK_EDGES = 250_000


def _star(edges: DataFrame, tasks: int) -> DataFrame:
    """Point ``v`` of every edge ``(u, v)`` at the smallest neighbour of ``u``, or ``u`` itself."""
    if tasks == 1:  # all in one place: no shuffle
        return edges.withColumn("m", F.least("u", F.min("v").over(Window.partitionBy("u"))))
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(low.coalesce(tasks).checkpoint(), "u").coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (u, v)``; the component is its smallest node.

    Nodes are integers.  Self-links and repeated or reversed links are fine.
    """
    checkpoint_root(links.sparkSession)

    def oriented(e: DataFrame) -> DataFrame:
        return e.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def settled(e: DataFrame) -> tuple[DataFrame, tuple]:
        e = e.checkpoint()
        mark = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        return e, tuple(mark)

    links = links.checkpoint()
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges, mark = settled(oriented(links))
    while mark[0]:
        tasks = 1 + mark[0] // TASK_EDGES
        both = edges.coalesce(tasks).select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        large = _star(both, tasks).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = oriented(large).coalesce(tasks).checkpoint().coalesce(tasks)
        small = _star(large, tasks).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges, after = settled(oriented(small).coalesce(tasks))
        if after == mark:
            break
        mark = after
    return nodes.join(edges.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
