"""Where the money of one address goes: traced forward in time, and in the long run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import utc_instant
from bridgeflow.graph.algorithms import cut
from bridgeflow.graph.edges import in_order, named, numbered
from bridgeflow.operators.busy_keys import BusyKeys

EDGES_PER_TASK = 100_000


def earliest_arrivals(transfers: DataFrame, seed: DataFrame, since) -> DataFrame:
    """Every address that funds of the seed can have reached, and by which transfer first.

    ``transfers``: ``src, dst, at, tx_hash, log_index``; ``seed``: one ``node``.
    A transfer carries funds if its sender was reached before it; those of the
    seed do from ``since`` on.  Addresses that were reached for the first time,
    or earlier than known so far, pass the funds on, until nothing improves.
    An arrival found once stays possible when its sender turns out to have been
    reached earlier, so each round only looks at senders that changed.

    Columns ``node, reached_at, from_node, tx_hash, log_index, hops``; of equally
    early transfers the one with the smallest key counts.
    """
    # rounds move numbers only: those of transfers are in the order that decides between them
    sent = in_order(transfers.where(F.col("src") != F.col("dst")).select(
        F.struct("at", "tx_hash", "log_index", "src", "dst").alias("node"))).select("node.*", F.col("id").alias("transfer"))
    names = in_order(sent.select(F.col("src").alias("node")).union(sent.select("dst")).union(seed.select("node")).distinct())
    start = cut(numbered(seed.select("node"), names, "node").select(
        "node", utc_instant(since).alias("reached_at"), F.lit(True).alias("is_seed")))
    moves = cut(numbered(sent.select("src", "dst", "at", "transfer"), names, "src", "dst"))
    busy = BusyKeys.of(moves.groupBy("src").agg(F.count("*").alias("n")), ["src"], EDGES_PER_TASK)
    moves = cut(busy.spread(moves.join(start.select(F.col("node").alias("dst")), "dst", "left_anti")))  # never back
    first = "struct<at:timestamp,transfer:long,from_node:long>"
    reached = cut(start.select("node", F.lit(None).cast(first).alias("first")))
    changed = start
    while not changed.isEmpty():
        senders = busy.copied(changed.withColumnRenamed("node", "src"))
        in_time = (F.col("at") > F.col("reached_at")) | (F.col("is_seed") & (F.col("at") == F.col("reached_at")))
        found = moves.join(senders, ["src", "_copy"]).where(in_time).groupBy(F.col("dst").alias("node")).agg(
            F.min(F.struct("at", "transfer", F.col("src").alias("from_node"))).alias("new"))
        merged = cut(reached.join(found, "node", "full").select(
            "node", F.least("first", "new").alias("first"),
            (F.col("new").isNotNull() & (F.col("first").isNull() | (F.col("new") < F.col("first")))).alias("better"),
            F.coalesce(F.col("new.at") < F.col("first.at"), F.lit(True)).alias("earlier")))
        reached = merged.select("node", "first")
        changed = merged.where("better and earlier").select(
            "node", F.col("first.at").alias("reached_at"), F.lit(False).alias("is_seed"))
    tree = with_hops(reached.select("node", F.col("first.at").alias("reached_at"), "first.from_node", "first.transfer"))
    found = named(tree.join(sent.select("transfer", "tx_hash", "log_index"), "transfer", "left"), names, "node", "from_node")
    return found.select("node", F.coalesce("reached_at", utc_instant(since)).alias("reached_at"), "from_node", "tx_hash",
                        "log_index", "hops")


def with_hops(tree: DataFrame) -> DataFrame:
    """Add ``hops``, the distance of each ``node`` to the one without ``from_node``.

    Every round doubles how far up each node has looked.
    """
    climbing = cut(tree.select("node", F.col("from_node").alias("above"),
                               F.col("from_node").isNotNull().cast("int").alias("hops")))
    while not climbing.where("above is not null").isEmpty():
        busy = BusyKeys.of(climbing.where("above is not null").groupBy("above").agg(F.count("*").alias("n")), ["above"],
                           EDGES_PER_TASK)
        further = climbing.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("hops").alias("more"))
        going = busy.join(climbing.where("above is not null"), further)
        climbing = cut(going.select("node", F.col("next").alias("above"), (F.col("hops") + F.col("more")).alias("hops"))
                       .unionByName(climbing.where("above is null")))
    return tree.join(climbing.select("node", "hops"), "node")


def personal_pagerank(edges: DataFrame, seed: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """Where funds that start at the seed are in the long run: ``node, rank``, summing to 1.

    ``edges``: ``src, dst, weight``; ``seed``: one ``node``.  Each address passes
    on ``damping`` of what it gets, split by weight; the rest, and what has nowhere
    to go, starts again at the seed.

    Funds not yet passed on are the residual.  Each round passes on the larger
    residuals only.  What remains could at most grow by 1 / (1 - damping), which
    bounds the summed absolute error of all ranks; rounds end below ``error``.
    """
    weights = edges.groupBy("src").agg(F.sum("weight").alias("total"), F.count("*").alias("n"))
    busy = BusyKeys.of(weights, ["src"], EDGES_PER_TASK)
    shares = cut(busy.spread(busy.join(edges, weights.drop("n")).select(
        "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share"))))
    state = cut(seed.select("node", F.lit(0.0).alias("settled"), F.lit(1.0).alias("residual")))
    while True:
        held = state.agg(F.sum("settled").alias("settled"), F.sum("residual").alias("residual"),
                         F.count_if(F.col("residual") > 0).alias("n")).first()
        total = (held.settled or 0.0) + (held.residual or 0.0)
        if not held.n:
            break
        allowed = error * (1 - damping) / 2 * total  # ranks are divided by their sum, which may double the error
        if held.residual <= allowed:
            break
        passing = F.col("residual") >= allowed / (2 * held.n)
        passed = busy.copied(state.where(passing).select(F.col("node").alias("src"), "residual"))
        arrived = shares.join(passed, ["src", "_copy"]).groupBy(F.col("dst").alias("node")).agg(
            F.lit(0.0).alias("settled"), F.sum(F.col("share") * F.col("residual")).alias("residual"))
        kept = state.select("node", (F.col("settled") + F.when(passing, F.col("residual")).otherwise(0.0)).alias("settled"),
                            F.when(passing, 0.0).otherwise(F.col("residual")).alias("residual"))
        state = cut(kept.unionByName(arrived).groupBy("node").agg(
            F.sum("settled").alias("settled"), F.sum("residual").alias("residual")))
    return state.select("node", ((F.col("settled") + F.col("residual")) / F.lit(total)).alias("rank"))
