"""Connected components of a graph of any size, by repeated contraction.

In every round each node moves to the neighbour (or itself) that comes first in a random
order, so the graph shrinks by a constant factor whatever its shape; long chains and hubs
need no more than a logarithmic number of rounds. Nodes and edges stay distributed, and
every round is cut off from its lineage by a table in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node of the component. Null ends and loops are ignored,
    and repeated edges count once; without edges the result is empty.
    """
    edges = cut_lineage(edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
                        .select("a", "b").distinct())
    moves = []
    while not edges.isEmpty():
        order = F.xxhash64("a", F.lit(len(moves)))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = F.struct(F.xxhash64("b", F.lit(len(moves))).alias("rank"), F.col("b").alias("node"))
        own = F.struct(order.alias("rank"), F.col("a").alias("node"))
        move = cut_lineage(ends.groupBy("a").agg(F.min(near).alias("near"))
                           .select("a", F.least("near", own)["node"].alias("target")))
        moves.append(move)
        edges = cut_lineage(
            edges.join(move.select("a", F.col("target").alias("ta")), "a")
            .join(move.select(F.col("a").alias("b"), F.col("target").alias("tb")), "b")
            .where("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = moves[0].select(F.col("a").alias("node"), "target")
    for move in moves[1:]:
        further = move.select(F.col("a").alias("target"), F.col("target").alias("further"))
        reached = reached.join(further, "target", "left").select(
            "node", F.coalesce("further", "target").alias("target"))
    reached = cut_lineage(reached)
    smallest = reached.groupBy("target").agg(F.min("node").alias("component"))
    return reached.join(smallest, "target").select("node", "component")
