"""Graph algorithms as iterated DataFrame plans.

Each round is one Spark job built from joins and aggregations; no graph is
ever gathered on the driver or in one task.  Nodes may be of any type; numbers
(``edges.with_ids``) take far less room in the shuffles than addresses.  Lineage is cut every round with
a table written to the checkpoint folder, so a lost executor costs at most
one round.  Only scalars come back to the driver
(a stop test per round).

Skew: a hub address (one router sends a tenth of all transfers) has a huge
neighbour list.  Aggregations over its edges combine map-side; joins keyed
on it have a one-row side per key (its rank, label or flag), which adaptive
execution splits when a partition is skewed.  Triangle listing orients
edges from lower to higher (degree, id), so a hub's out-list stays short.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.graph.edges import both_directions, degree_table
from bridgeflow.session import stored, work_dir
from bridgeflow.sources.files import read_or_none


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the checkpoint folder and drop its lineage and shuffle files."""
    return stored(df.sparkSession, df, "step")


ROWS_PER_PINNED_PARTITION = 1_000_000


def _pinned(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a reused table by ``key`` and keep it in executor memory/disk.

    The input is a stored table, so a lost cached block is rebuilt from its
    files, not from the whole lineage.  Joins on ``key``
    against it then shuffle only the other side.  The partition count follows
    the table's size (about a million rows each), not a fixed setting.
    """
    rows = df.count()
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_PINNED_PARTITION))
    pinned = df.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned


# PageRank --------------------------------------------------------------------

def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "n",
             rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    new(v) = (1-d)/N + d * (sum_{u->v} rank(u) * w(u,v) / out_w(u) + D/N),
    with D the total rank of nodes without out-edges.  Output (node, rank).

    Each round is one job: contributions are summed per target (combined
    map-side) and joined to the node table; the per-round constant (teleport
    plus dangling share) is a scalar read from the previous round's stored
    ranks.  Lineage is cut every round.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("_out"))
    e = _pinned(cut(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("_out")).alias("p"))), "u")
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("u").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    nodes = _pinned(cut(nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))), "node")
    n_nodes = nodes.count()
    if n_nodes == 0:
        e.unpersist()
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = cut(nodes.select("node", "has_out", F.lit(1.0 / n_nodes).alias("rank")))
    for _ in range(rounds):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        base = (1.0 - damping) / n_nodes + damping * dangling / n_nodes
        contrib = (e.join(ranks.select(F.col("node").alias("u"), "rank"), "u")
                   .groupBy(F.col("v").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        ranks = cut(nodes.join(contrib, "node", "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")))
    e.unpersist()
    nodes.unpersist()
    return ranks.select("node", "rank")


# Connected components ----------------------------------------------------------



def connected_components(und: DataFrame, extra_nodes: DataFrame | None = None, state_dir: str | None = None) -> DataFrame:
    """Weakly connected components; each node labelled by the smallest node id.

    ``und`` holds (a, b) edges; ``extra_nodes`` (column ``address``) adds
    isolated nodes.  Min-label propagation with pointer jumping: each round a
    node takes the least label among itself and its neighbours, then the
    label of that label.  Every round is written to ``state_dir``; a restarted
    job resumes from the last round stored there.  Output (node, component).
    """
    spark = und.sparkSession
    if state_dir is None:
        state_dir = work_dir(spark, "components")
    edges = read_or_none(spark, f"{state_dir}/edges")
    if edges is None:
        both_directions(und).write.mode("overwrite").parquet(f"{state_dir}/edges")
        edges = spark.read.parquet(f"{state_dir}/edges")
    edges = _pinned(edges, "u")
    # the latest round stored completely (an interrupted write leaves no readable table)
    rnd = -1
    while read_or_none(spark, f"{state_dir}/round={rnd + 1}") is not None:
        rnd += 1
    if rnd >= 0:
        stored = spark.read.parquet(f"{state_dir}/round={rnd}")
        done = rnd > 0 and stored.where(F.col("changed")).limit(1).count() == 0
        labels = stored.select("node", "label")
    else:
        rnd, done = 0, False
        nodes = edges.select(F.col("u").alias("node"))
        if extra_nodes is not None:
            nodes = nodes.union(extra_nodes.select(F.col("address").alias("node")))
        nodes.distinct().select("node", F.col("node").alias("label")).write.mode("overwrite").parquet(
            f"{state_dir}/round=0")
        labels = spark.read.parquet(f"{state_dir}/round=0")
    while not done:
        nbr = (edges.join(labels.select(F.col("node").alias("u"), F.col("label").alias("_l")), "u")
               .groupBy(F.col("v").alias("node")).agg(F.min("_l").alias("_nl")))
        step = labels.join(nbr, "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label"), F.col("label").alias("_old"))
        hop = step.select(F.col("node").alias("_n2"), F.col("label").alias("_l2"))
        jumped = step.join(hop, step["label"] == hop["_n2"], "left").select(
            "node", F.least("label", F.coalesce("_l2", "label")).alias("label"), "_old").select(
            "node", "label", (F.col("label") != F.col("_old")).alias("changed"))
        rnd += 1
        jumped.write.mode("overwrite").parquet(f"{state_dir}/round={rnd}")
        new = spark.read.parquet(f"{state_dir}/round={rnd}")
        done = new.where(F.col("changed")).limit(1).count() == 0
        labels = new.select("node", "label")
    edges.unpersist()
    return labels.select("node", F.col("label").alias("component"))


# Triangles ---------------------------------------------------------------------

def triangles(und: DataFrame) -> DataFrame:
    """Triangles per node and local clustering coefficient of a simple graph.

    Edges are oriented from lower to higher (degree, id); each node keeps the
    list of its higher neighbours, whose length is at most about sqrt(2E)
    whatever the hub.  Every oriented edge u->v lists the common higher
    neighbours of u and v; each triangle is found exactly once and credited
    to its three corners.  Output (node, degree, triangles, clustering).
    """
    deg = degree_table(und).select(F.col("address").alias("node"), "degree")
    d_a = deg.select(F.col("node").alias("a"), F.col("degree").alias("_da"))
    d_b = deg.select(F.col("node").alias("b"), F.col("degree").alias("_db"))
    e = und.select("a", "b").join(d_a, "a").join(d_b, "b")
    a_first = (F.col("_da") < F.col("_db")) | ((F.col("_da") == F.col("_db")) & (F.col("a") < F.col("b")))
    oriented = e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    oriented = cut(oriented)
    higher = oriented.groupBy("u").agg(F.collect_set("v").alias("_hi"))
    hu = higher.select(F.col("u"), F.col("_hi").alias("_hu"))
    hv = higher.select(F.col("u").alias("v"), F.col("_hi").alias("_hv"))
    tri = (oriented.join(hu, "u").join(hv, "v")
           .select("u", "v", F.explode(F.array_intersect("_hu", "_hv")).alias("w")))
    corners = tri.select(F.explode(F.array("u", "v", "w")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    out = deg.join(counts, "node", "left").select(
        "node", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
    k = F.col("degree")
    return out.select("*", F.when(k >= 2, 2.0 * F.col("triangles") / (k * (k - 1))).alias("clustering"))


# Reachability and paths --------------------------------------------------------

def hops_from(edges: DataFrame, seeds: DataFrame, max_hops: int = 3, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest directed edges from any seed (column ``node``), up to ``max_hops``."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct()
    visited = cut(seeds.select("node").distinct().select("node", F.lit(0).alias("hops")))
    frontier = visited
    for h in range(1, max_hops + 1):
        nxt = (e.join(frontier.select(F.col("node").alias("u")), "u").select(F.col("v").alias("node")).distinct()
               .join(visited, "node", "left_anti"))
        nxt = cut(nxt.select("node", F.lit(h).alias("hops")))
        if nxt.limit(1).count() == 0:
            break
        visited = cut(visited.unionByName(nxt))
        frontier = nxt
    return visited


def cheapest_paths(edges: DataFrame, seeds: DataFrame, cost: str = "cost", src: str = "src", dst: str = "dst") -> DataFrame:
    """Least total cost (non-negative costs) from the seeds, fewest hops among ties.

    Bellman-Ford relaxation on (cost, hops) until no node improves.  Output (node, cost, hops).
    """
    e = cut(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(cost).cast("double").alias("c")))
    best = cut(seeds.select("node").distinct().select("node", F.lit(0.0).alias("cost"), F.lit(0).alias("hops")))
    while True:
        cand = (e.join(best.select(F.col("node").alias("u"), F.col("cost").alias("_bc"), F.col("hops").alias("_bh")),
                       "u")
                .select(F.col("v").alias("node"), (F.col("_bc") + F.col("c")).alias("cost"),
                        (F.col("_bh") + 1).alias("hops")))
        merged = best.unionByName(cand).groupBy("node").agg(F.min(F.struct("cost", "hops")).alias("_b"))
        new = cut(merged.select("node", F.col("_b.cost").alias("cost"), F.col("_b.hops").cast("int").alias("hops")))
        improved = (new.join(best.select("node", F.col("cost").alias("_oc"), F.col("hops").alias("_oh")), "node", "left")
                    .where(F.col("_oc").isNull() | (F.col("cost") < F.col("_oc"))
                           | ((F.col("cost") == F.col("_oc")) & (F.col("hops") < F.col("_oh"))))
                    .limit(1).count())
        best = new
        if improved == 0:
            return best


# Communities -------------------------------------------------------------------

def label_propagation(und: DataFrame, rounds: int = 10) -> DataFrame:
    """Synchronous weighted label propagation, repeatable.

    Start: every node labelled by itself.  Each round every node takes the
    label with the largest total edge weight among its neighbours' labels,
    ties to the smallest label.  Two aggregations per round (weight of each
    label, then the best label), both combined map-side, so a hub with many
    neighbours is never gathered in one place.  Output (node, label).
    """
    e = _pinned(cut(both_directions(und, "w")), "u")
    labels = cut(e.select(F.col("u").alias("node")).distinct().select("node", F.col("node").alias("label")))
    for _ in range(rounds):
        votes = (e.join(labels.select(F.col("node").alias("u"), F.col("label").alias("_l")), "u")
                 .groupBy(F.col("v").alias("node"), F.col("_l")).agg(F.sum("w").alias("_w")))
        best = votes.groupBy("node").agg(F.min(F.struct((-F.col("_w")).alias("_less"), "_l")).alias("_best"))
        labels = cut(best.select("node", F.col("_best._l").alias("label")))
    e.unpersist()
    return labels


# k-core ------------------------------------------------------------------------

def k_core(und: DataFrame, k: int = 3) -> DataFrame:
    """Nodes of the k-core (each with >= k neighbours inside it) and their core degree."""
    e = cut(und.select("a", "b"))
    while True:
        deg = degree_table(e)
        weak = deg.where(F.col("degree") < k).select(F.col("address").alias("_x"))
        if weak.limit(1).count() == 0:
            return deg.select(F.col("address").alias("node"), F.col("degree").alias("core_degree"))
        weak_b = weak.select(F.col("_x").alias("_y"))
        e = cut(e.join(weak, F.col("a") == F.col("_x"), "left_anti")
                 .join(weak_b, F.col("b") == F.col("_y"), "left_anti"))
