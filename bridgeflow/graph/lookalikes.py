"""Groups of senders that act as one, such as wallet farms.

A sender's behaviour is the set of its actions: route, token, size and time of
a transfer, each taken coarsely.  Senders with nearly the same set are found by
MinHash, and a link counts only if chance does not explain it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import MICROS_PER_HOUR
from bridgeflow.graph.algorithms import connected_components, cut
from bridgeflow.operators.busy_keys import BusyKeys

ROUTE = ["source_chain_id", "destination_chain_id", "symbol"]
#: Bands of two hashes: senders that share half of all their actions meet in one with 97 %, at two thirds with 99.9 %.
BANDS = 12


def sender_groups(valid: DataFrame, similarity: float = 0.5, least_actions: int = 3, chance: float = 0.001,
                  hours: int = 6) -> DataFrame:
    """Senders whose actions are mostly the same, with their group (its smallest sender).

    Two senders are linked if they share at least ``similarity`` of the actions
    of both, and if fewer than ``chance`` pairs in the whole table would share as
    rare actions by accident.  That is judged from how common the route and
    token, the size and the time of each shared action are.  Senders with fewer
    than ``least_actions`` different actions are left out: one or two equal
    transfers are no pattern.

    Output: sender, group, group_size, actions, and for its closest match in the
    group ``similarity`` and ``surprise`` (negative logarithm of the chance).
    """
    moves = valid.select(
        F.col("sender_key").alias("sender"), *ROUTE, F.floor(10 * F.log10("amount")).alias("size"),
        F.floor(F.unix_micros("block_time") / F.lit(hours * MICROS_PER_HOUR)).alias("time"))
    action = F.xxhash64(*ROUTE, "size", "time").alias("action")
    actions = moves.select("sender", *ROUTE, "size", "time", action).distinct()
    hashes = [F.min(F.xxhash64("action", F.lit(i))).alias(f"h{i}") for i in range(2 * BANDS)]
    senders = cut(actions.groupBy("sender").agg(F.count("*").alias("actions"), *hashes).where(F.col("actions") >= least_actions))
    judged = senders.count()

    # everyone in a band is compared with its first and last sender, never with all the others
    bands = senders.select("sender", F.explode(F.array(*(
        F.xxhash64(F.lit(i), f"h{2 * i}", f"h{2 * i + 1}") for i in range(BANDS)))).alias("band"))
    ends = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("sender").alias("first"), F.max("sender").alias("last")).where("n > 1")
    met = BusyKeys.of(ends.select("band", "n"), ["band"]).join(bands, ends.drop("n"))
    pairs = met.select("sender", F.explode(F.array("first", "last")).alias("other")).where("sender != other").distinct()

    sizes = senders.select("sender", "actions")
    shared = pairs.join(actions, "sender").join(actions.select(F.col("sender").alias("other"), "action"), ["other", "action"])
    total = moves.count()
    likely = F.lit(1.0)
    for trait in (ROUTE, ["size"], ["time"]):
        name = f"_{trait[0]}"
        shared = shared.join(moves.groupBy(*trait).agg((F.count("*") / total).alias(name)), trait)
        likely = likely * F.col(name)
    shared = shared.join(sizes.toDF("other", "of_other"), "other")
    surprise = -F.log(F.least(F.lit(1.0), likely * F.col("of_other")))
    links = shared.groupBy("sender", "other").agg(
        F.count("*").alias("both"), F.first("of_other").alias("of_other"), F.sum(surprise).alias("surprise")).join(sizes, "sender")
    alike = F.col("both") / (F.col("actions") + F.col("of_other") - F.col("both"))
    needed = math.log(max(judged, 1) ** 2 / 2 / chance)
    links = cut(links.withColumn("similarity", alike).where((F.col("similarity") >= similarity) & (F.col("surprise") >= needed)))

    groups = connected_components(links.select(F.least("sender", "other").alias("a"), F.greatest("sender", "other").alias("b")).distinct())
    closest = links.select(F.explode(F.array("sender", "other")).alias("sender"), "similarity", "surprise").groupBy("sender").agg(
        F.max(F.struct("similarity", "surprise")).alias("match"))
    groups = cut(groups.toDF("sender", "group"))
    return groups.join(groups.groupBy("group").agg(F.count("*").alias("group_size")), "group").join(sizes, "sender").join(
        closest, "sender").select("sender", "group", "group_size", "actions", "match.similarity", "match.surprise")
