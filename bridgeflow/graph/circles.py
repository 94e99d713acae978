"""Groups of nodes that can all reach each other along directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.graph.algorithms import cut
from bridgeflow.graph.edges import in_order
from bridgeflow.operators.busy_keys import BusyKeys

EDGES_PER_TASK = 100_000


def without_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges that lie on no circle, as nothing leads to their start or on from their end.

    Ends when a round drops less than a tenth: a long tail is left to the colours.
    """
    left = edges.count()
    while left:
        edges = cut(edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi")
                    .join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi").select("u", "v"))
        before, left = left, edges.count()
        if left > 0.9 * before:
            break
    return edges


def spread_least(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """Carry each node's ``colour`` along the edges ``u, v`` until every node has the least that reaches it."""
    busy = BusyKeys.of(edges.groupBy("u").agg(F.count("*").alias("n")), ["u"], EDGES_PER_TASK)
    edges = cut(busy.spread(edges))
    changed = colours
    while not changed.isEmpty():
        sent = edges.join(busy.copied(changed.select(F.col("node").alias("u"), "colour")), ["u", "_copy"]).groupBy(
            F.col("v").alias("node")).agg(F.min("colour").alias("new"))
        merged = cut(colours.join(sent, "node", "left").select(
            "node", F.least("colour", "new").alias("colour"), F.coalesce(F.col("new") < F.col("colour"), F.lit(False)).alias("better")))
        colours, changed = merged.select("node", "colour"), merged.where("better").select("node", "colour")
    return colours


def strong_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of the directed edges ``src, dst``.

    ``component`` is the smallest node of those that reach ``node`` and are
    reached by it.  Every node takes as its colour the smallest node that reaches
    it.  Going back from a node that kept its own colour, along edges within that
    colour, finds exactly its component.  All colours are followed at once; then
    these nodes are taken out, and the rest starts anew.
    """
    nodes = in_order(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct())
    ids = nodes.withColumnRenamed("id", "u"), nodes.withColumnRenamed("id", "v")
    left = cut(edges.select("src", "dst").distinct().join(ids[0], F.col("src") == F.col("node")).drop("node")
               .join(ids[1], F.col("dst") == F.col("node")).select("u", "v").where("u != v"))
    found = []
    while True:
        left = without_dead_ends(left)
        if left.isEmpty():
            break
        own = left.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        colours = spread_least(left, cut(own.withColumn("colour", F.col("node"))))
        start, end = (colours.withColumnsRenamed({"node": n, "colour": f"{n}_colour"}) for n in "uv")
        within = left.join(start, "u").join(end, "v").where("u_colour = v_colour")
        # backwards, the root's colour reaches its component; others keep a larger mark
        marks = colours.select("node", F.when(F.col("node") == F.col("colour"), F.col("colour")).otherwise(
            F.lit(2**63 - 1)).alias("colour"))
        back = spread_least(cut(within.select(F.col("v").alias("u"), F.col("u").alias("v"))), cut(marks))
        done = cut(back.where(F.col("colour") < 2**63 - 1))
        found.append(done)
        gone = done.select(F.col("node").alias("u")), done.select(F.col("node").alias("v"))
        left = cut(left.join(gone[0], "u", "left_anti").join(gone[1], "v", "left_anti"))
    if not found:
        return nodes.select("node", F.col("node").alias("component"))
    members = found[0]
    for more in found[1:]:
        members = members.unionByName(more)
    members = members.select(F.col("node").alias("id"), "colour")
    names = nodes.select(F.col("id").alias("colour"), F.col("node").alias("component"))
    return nodes.join(members, "id", "left").withColumn("colour", F.coalesce("colour", "id")).join(names, "colour").select(
        "node", "component")
