"""Connected components of an undirected graph, as rounds of joins and aggregations.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is
a few shuffles on node ids, the number of rounds grows with the logarithm of
the component size rather than with its diameter, and the result is the full
closure: the loop ends only when every component has become a star around its
smallest node.

Large-degree nodes are split: the per-node minimum is a partial (map-side)
aggregation, stored before it is joined with the edges.  Both sides of that
join then are plain shuffles, whose skewed partitions adaptive execution
splits.  Joined directly, the aggregate would pin each node's edges to one
task.  Every round's edge set is stored too, so lineage stays short and a
lost executor recomputes one round at most.  The caller's edges are read once.
The joins are merges whatever the size: a broadcast of node labels would pass
through the driver in every round.

The same aggregation tells whether the edges are stars yet.  Once they are, its
minima are the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import stored


def _oriented(edges: DataFrame) -> DataFrame:
    """Undirected edges (a, b) with a <= b, once each.  A loop keeps a node that has no other edge."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Per node: the smallest node ``low`` of its closed neighbourhood, and whether it breaks a star.

    In a star forest no node has two smaller neighbours, or smaller and larger ones.
    """
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    smaller = F.count_if(F.col("near") < F.col("node"))
    larger = F.count_if(F.col("near") > F.col("node"))
    return ends.groupBy("node").agg(F.least("node", F.min("near")).alias("low"),
                                    ((smaller > 1) | ((smaller > 0) & (larger > 0))).alias("unfinished"))


def _large_star(edges: DataFrame, near: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its closed neighbourhood.
    # The output may repeat an edge; the small-star step that follows removes repeats.
    return edges.join(near.select(F.col("node").alias("a"), "low").hint("merge"), "a").select(F.col("low").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node b links itself and its smaller neighbours to the smallest of them.
    low = stored(edges.groupBy("b").agg(F.min("a").alias("low")), "components")
    linked = edges.join(low.hint("merge"), "b").where(F.col("a") != F.col("low")).select("a", F.col("low").alias("b"))
    return _oriented(linked.unionByName(low.select(F.col("b").alias("a"), F.col("low").alias("b"))))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 1000) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` holds one row per undirected edge between two non-null node ids
    of one comparable type.  Returns ``(node, component)`` for every node that
    occurs in ``edges``.  Raises if the closure has not been reached after
    ``max_rounds`` rounds, rather than returning a partial answer.
    """
    current = stored(_oriented(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))), "components")
    for _ in range(max_rounds + 1):
        near = stored(_neighbourhoods(current), "components")
        if near.where("unfinished").isEmpty():
            return near.select("node", F.col("low").alias("component"))
        current = stored(_small_star(_large_star(current, near)), "components")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
