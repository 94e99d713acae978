"""Circles of addresses that deal mostly among themselves, found by modularity.

Modularity compares the weight inside the clusters with what it would be if the
same addresses dealt with each other at random.  Joining clusters a and b raises
it when 2 W w(a, b) > d(a) d(b), where W is the weight of all pairs, w that
between the two and d the weight at the pair ends of a cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.graph.algorithms import connected_components, cut
from bridgeflow.graph.edges import both_directions


def modularity_clusters(und: DataFrame, start: DataFrame) -> DataFrame:
    """Clusters of a graph (``a``, ``b``, weight ``w``) that no further join would improve.

    ``start`` gives a first division (``node``, ``label``), whose labels are split
    where their nodes are not connected.  Linked clusters then join as long as
    that raises the modularity.  Both steps never lower it, and every cluster
    stays connected.  Output: node, cluster (its smallest node), size, inside and
    outside (weight of the pairs within it, and with one end in it).
    """
    und = cut(und)
    ends = start.select("node", "label")
    same = und.join(ends.toDF("a", "_la"), "a").join(ends.toDF("b", "_lb"), "b").where("_la = _lb").select("a", "b")
    member = cut(connected_components(same, ends.select(F.col("node").alias("address"))).toDF("node", "cluster"))
    total = und.agg(F.sum("w")).first()[0]
    if total is None:
        return member.select("node", "cluster", *(F.lit(0).cast("long").alias(c) for c in ("size", "inside", "outside")))

    links = cut(_between_clusters(und, member.toDF("old", "cluster")))
    turn, joined = 0, []
    while True:
        chosen = cut(_best_partners(links, float(total)))
        if chosen.isEmpty():
            break
        joins = cut(_joins(chosen, float(total), turn))
        turn += 1
        if joins.isEmpty():
            continue
        joined.append(joins)
        links = cut(_between_clusters(links, joins))
    if joined:  # a cluster joins another only once, so all turns together rename each at most once
        member = cut(_renamed(member, "cluster", _final_names(reduce(DataFrame.unionByName, joined))))

    names = member.groupBy("cluster").agg(F.min("node").alias("name"), F.count("*").alias("size"))
    weights = both_directions(links, "w").groupBy(F.col("u").alias("cluster")).agg(
        F.sum(F.when(F.col("u") == F.col("v"), F.col("w"))).alias("_twice"), F.sum(F.when(F.col("u") != F.col("v"), F.col("w"))).alias("_out"))
    about = names.join(weights, "cluster").select(
        "cluster", "name", "size", F.coalesce(F.col("_twice") / 2, F.lit(0)).cast("long").alias("inside"),
        F.coalesce("_out", F.lit(0)).alias("outside"))
    return member.join(about, "cluster").select("node", F.col("name").alias("cluster"), "size", "inside", "outside")


def _final_names(names: DataFrame) -> DataFrame:
    """Follow renames (old, cluster) to their end, twice as far in every round."""
    moved = True
    while moved:
        further = names.select(F.col("old").alias("cluster"), F.col("cluster").alias("_next"))
        names = cut(names.join(further, "cluster", "left").select(
            "old", F.coalesce("_next", "cluster").alias("cluster"), F.col("_next").isNotNull().alias("_moved")))
        moved = not names.where("_moved").isEmpty()
        names = names.drop("_moved")
    return names


def _renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace values of a column that ``names`` (old, cluster) renames."""
    new = names.select(F.col("old").alias(column), F.col("cluster").alias("_new"))
    return rows.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")


def _between_clusters(links: DataFrame, names: DataFrame) -> DataFrame:
    """Weights between renamed ends, those inside a cluster included (a = b)."""
    moved = _renamed(_renamed(links, "a", names), "b", names)
    return moved.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("w").alias("w"))


def _best_partners(links: DataFrame, total: float) -> DataFrame:
    """For each cluster the one that it gains most by joining, if any: u, v, w and the weights du and dv of both."""
    ends = both_directions(links, "w").groupBy(F.col("u").alias("node")).agg(F.sum("w").cast("double").alias("d"))
    pairs = links.where("a != b").join(ends.toDF("a", "da"), "a").join(ends.toDF("b", "db"), "b").withColumn(
        "gain", 2 * total * F.col("w") - F.col("da") * F.col("db")).where("gain > 0")
    sides = pairs.select("w", "gain", F.col("a").alias("u"), F.col("b").alias("v"), F.col("da").alias("du"), F.col("db").alias("dv")) \
        .unionByName(pairs.select("w", "gain", F.col("b").alias("u"), F.col("a").alias("v"), F.col("db").alias("du"), F.col("da").alias("dv")))
    best = sides.groupBy("u").agg(F.max(F.struct("gain", "v", "w", "du", "dv")).alias("best"))
    return best.select("u", "best.*")


def _joins(chosen: DataFrame, total: float, turn: int) -> DataFrame:
    """Which clusters (``old``) join which (``cluster``) in this turn.

    A drawn half of the clusters may move, to partners of the other half.  A
    cluster gains from joining a host as long as the weight there is below its
    ``room``.  When several ask one host, those with more room go first, and each
    must gain with all before it inside; the one with the largest gain always may.
    """
    def moves(cluster: str):
        return F.pmod(F.xxhash64(cluster, F.lit(turn)), F.lit(2)) == 0

    asking = chosen.where(moves("u") & ~moves("v")).withColumn("room", 2 * total * F.col("w") / F.col("du")).withColumn(
        "step", F.floor(8 * F.log2("room")))
    # sums for steps of room keep the windows small, whatever the number of askers
    steps = asking.groupBy("v", "step").agg(F.sum("du").alias("ahead"), F.max(F.struct("gain", "u")).alias("first"))
    by_room = Window.partitionBy("v").orderBy(F.desc("step"))
    steps = steps.select("v", "step", F.sum("ahead").over(by_room).alias("ahead"),
                         F.max("first").over(Window.partitionBy("v"))["u"].alias("first"))
    still_gains = F.col("dv") + F.col("ahead") - F.col("du") < F.col("room")
    return asking.join(steps, ["v", "step"]).where(still_gains | (F.col("first") == F.col("u"))).select(
        F.col("u").alias("old"), F.col("v").alias("cluster"))
