"""The tree of all beginnings that conversations share.

A node stands for one beginning: the same turns in the same order.  Equal
conversations are grouped first, into one sequence with a weight and the list of
the conversations that end there.  Sequences that others continue are set aside
by an anti join; what is left are the leaves.  Every sequence then adds its
weight to each of its beginnings.  Sequences never meet in pairs, so the work
grows with the number of turns, however many conversations start alike.

A beginning is named by its length and two 64-bit hashes, each the exclusive or
of one hash for each turn and place.  Hence long conversations are split by place,
and their parts are worked on apart.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.llm.common import stored
from bridgeflow.operators.busy_keys import BusyKeys

#: Turns of one conversation, and conversations with one end, that are handled together.
PART = 10_000
NODE = ["depth", "x", "y"]
EMPTY_LIST = hashlib.sha256(b"").hexdigest()


def with_running(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add running ``totals`` over each conversation, in parts of column ``part``."""
    key = ["conv_id", "part"]
    within = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    after = {"x": F.bit_xor, "y": F.bit_xor}  # how the parts add up, if not as a sum
    sums = rows.groupBy(*key).agg(*(total.alias(name) for name, total in totals.items()))
    earlier = sums.select(*key, *(after.get(name, F.sum)(name).over(before).alias(f"earlier_{name}") for name in totals),
                          F.count("*").over(before).alias("parts")).where("parts > 0").drop("parts")
    joined = rows.select("*", *(total.over(within).alias(f"own_{name}") for name, total in totals.items())).join(
        earlier, key, "left")

    def both(name: str) -> Column:
        own, rest = F.col(f"own_{name}"), F.coalesce(f"earlier_{name}", F.lit(0))
        return own.bitwiseXOR(rest) if name in after else own + rest

    return joined.select(*(c for c in rows.columns if c not in totals), *(both(name).alias(name) for name in totals))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns of each conversation, counted from 1.

    Turns come in the order of ``turn``, null first; turns of one number in the
    order of role and text.  A null role or text is an empty one.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                 *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    parted = turns.withColumn("part", F.coalesce(F.expr(f"turn div {PART}"), F.lit(-2**62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return with_running(parted, order, {"position": F.count("*")}).select("conv_id", "position", "role", "text")


def end_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end in each node.

    Ids are joined in ranges of ``PART``; one task then reads the texts of a node
    in order and keeps only the state of the hash.
    """
    texts = ends.groupBy(*NODE, F.expr(f"floor(conv_id / {PART}D)").alias("range")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    def read(batches):
        node = state = None
        for batch in batches:
            done = []
            for *name, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if name == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield digests(done)
        if node:
            yield digests([(*node, state.hexdigest())])

    def digests(rows):
        return pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), r)) for r in rows], pa.schema(
            [*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())]))

    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(
        read, "depth long, x long, y long, ends_sha256 string")


def with_parent(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the smallest conversation that passes the node before."""
    up = {"depth": "up_depth", "x": "up_x", "y": "up_y"}
    parents = nodes.where("n_children > 0").select(
        *NODE, F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n")).withColumnsRenamed(up)
    busy = BusyKeys.of(parents, list(up.values()))
    return busy.join(nodes.withColumn("up_depth", F.col("depth") - 1), parents.drop("n"), "left")


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations ``conv_id, turn, role, text``.

    ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that the
    subtree holds once instead of once for each conversation) and ``ends_sha256``.
    The root has depth 0.  ``conv_ids`` may name more conversations, without
    turns; these end at the root.  Repeated turns count as often as they come,
    and other columns are ignored.  Without any conversation there is no node.
    """
    spark = conversations.sparkSession
    turns = numbered_turns(conversations.where("conv_id is not null"))
    names = {c: F.xxhash64(F.lit(c), "position", "role", "text") for c in ("x", "y")}
    steps = stored(spark, turns.select(
        "conv_id", F.col("position").alias("depth"), F.expr(f"position div {PART}").alias("part"),
        *(h.alias(c) for c, h in names.items()), F.char_length("text").cast("long").alias("chars")), "turns")
    paths = with_running(steps.withColumns({"up_x": F.col("x"), "up_y": F.col("y"), "upto": F.col("chars")}), [F.col("depth")],
                         {"x": F.bit_xor("x"), "y": F.bit_xor("y"), "upto": F.sum("chars")})
    paths = stored(spark, paths.withColumns({"up_x": F.col("up_x").bitwiseXOR(F.col("x")), "up_y": F.col("up_y").bitwiseXOR(F.col("y"))}),
                   "beginnings")

    # equal conversations are one sequence, which its smallest id stands for
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE, "upto"), "depth").alias("end")).select("conv_id", "end.*")
    if conv_ids is not None:
        ends = conv_ids.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left")
        ends = ends.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in (*NODE, "upto")))
    ends = stored(spark, ends, "ends")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                        F.first("upto").alias("total"))
    # a long sequence gets one row for each part of its turns
    parts = sequences.select("conv_id", F.col("depth").alias("length"), "weight", "total",
                             F.explode(F.expr(f"sequence(0, depth div {PART})")).alias("part"))
    root = sequences.select("conv_id", F.lit(0).cast("long").alias("part"), *(
        F.lit(0).cast("long").alias(c) for c in (*NODE, "up_x", "up_y", "chars", "upto")))
    own = stored(spark, paths.unionByName(root).join(parts, ["conv_id", "part"]), "sequences")

    continued = own.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Each node belongs to the smallest conversation that passes it.  That one also
    # owns all its later nodes, so what a sequence owns starts at one depth.
    owners = own.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars")).groupBy("conv_id").agg(
        F.min("depth").alias("first_own"), F.sum("chars").alias("own_chars"))
    facts = parts.join(owners, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", "part", "first_own", "own_chars", "leaf")

    rest = F.col("total") - F.col("upto") + F.col("chars")  # characters from this node on
    once = F.when(F.col("depth") <= F.col("first_own"), F.col("own_chars")).when(F.col("first_own").isNotNull(), rest)
    owns_next = (F.col("first_own") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    nodes = stored(spark, own.join(facts, ["conv_id", "part"]).groupBy(*NODE).agg(
        F.first("up_x").alias("up_x"), F.first("up_y").alias("up_y"),
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.count_if(F.coalesce(owns_next, F.lit(False))).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * rest - F.coalesce(once, F.lit(0))).alias("saved_tokens")), "nodes")
    return with_parent(nodes).join(end_lists(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_LIST)).alias("ends_sha256"))
