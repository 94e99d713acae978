"""Edge tables of the address graph built from valid transfers.

Addresses compare trimmed and lower-cased (``sender_key`` is already so).
Self-transfers and repeats add no edge to the simple graphs; the weighted
forms keep the number of transfers behind each edge.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.text import norm_key
from bridgeflow.session import stored
from bridgeflow.sources.files import read_or_none


def _pairs(valid: DataFrame) -> DataFrame:
    return (valid.where(F.col("recipient").isNotNull())
            .select(F.col("sender_key").alias("src"), norm_key("recipient").alias("dst")))


def directed_edges(valid: DataFrame) -> DataFrame:
    """(src, dst, n): sender -> recipient with n transfers, self-transfers dropped."""
    return (_pairs(valid).where(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def undirected_edges(valid: DataFrame) -> DataFrame:
    """(a, b, w) with a < b: each unordered pair once, w = transfers either way."""
    p = _pairs(valid).where(F.col("src") != F.col("dst"))
    return p.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count(F.lit(1)).alias("w"))


def both_directions(und: DataFrame, weight: str | None = None) -> DataFrame:
    """(u, v[, w]) listing each undirected edge in both directions."""
    extra = [F.col(weight).alias("w")] if weight else []
    return (und.select(F.col("a").alias("u"), F.col("b").alias("v"), *extra)
            .unionByName(und.select(F.col("b").alias("u"), F.col("a").alias("v"), *extra)))


def self_only_addresses(valid: DataFrame) -> DataFrame:
    """Addresses appearing in self-transfers (sender = recipient)."""
    return _pairs(valid).where(F.col("src") == F.col("dst")).select(F.col("src").alias("address")).distinct()


def degree_table(und: DataFrame) -> DataFrame:
    """(address, degree) for every address with at least one neighbour."""
    return both_directions(und).groupBy(F.col("u").alias("address")).agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(und: DataFrame) -> DataFrame:
    """(degree, nodes): how many addresses have each degree."""
    return degree_table(und).groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


def in_order(nodes: DataFrame) -> DataFrame:
    """Add ``id``, which counts the rows by ``node`` from 0: cheaper to compare and move than text."""
    spark = nodes.sparkSession
    placed = stored(spark, nodes.repartitionByRange("node").sortWithinPartitions("node").select(
        "*", F.monotonically_increasing_id().alias("_at")), "nodes")
    # the upper bits of _at number the partitions, the lower ones the rows in each
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND(2**33 - 1)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    firsts = zip((r[0] for r in sizes), accumulate((r[1] for r in sizes), initial=0))
    starts = F.broadcast(spark.createDataFrame(list(firsts), "_part long, _first long"))
    return placed.join(starts, part == F.col("_part")).select(*nodes.columns, (F.col("_first") + row).alias("id"))


def numbered(rows: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """Put the ids of ``names`` (from ``in_order``) in the place of the nodes in some columns."""
    for column in columns:
        ids = names.select(F.col("node").alias(column), F.col("id").alias("_id"))
        rows = rows.join(ids, column).drop(column).withColumnRenamed("_id", column)
    return rows


def named(rows: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """The reverse of ``numbered``; missing ids stay missing."""
    for column in columns:
        nodes = names.select(F.col("id").alias(column), F.col("node").alias("_node"))
        rows = rows.join(nodes, column, "left").drop(column).withColumnRenamed("_node", column)
    return rows


def with_ids(edges: DataFrame, src: str, dst: str, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Edges between ids instead of nodes, both stored, and the names of the ids (``node, id``).

    Ids are in the order of the nodes, so the smallest node also has the smallest
    id.  ``others`` (``node``) get one too, whether or not they have edges.
    """
    spark = edges.sparkSession
    edges = stored(spark, edges, "edges")
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(dst))
    names = in_order((nodes if others is None else nodes.union(others.select("node"))).distinct())
    return stored(spark, numbered(edges, names, src, dst), "edges"), names


def stored_pairs(valid: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Pairs of addresses (``a <= b``, self-transfers included) between ids, and the names of the ids.

    Both are kept below ``state_dir``, so that a resumed run finds the same ids.
    """
    spark = valid.sparkSession
    pairs, names = read_or_none(spark, f"{state_dir}/pairs"), read_or_none(spark, f"{state_dir}/names")
    if pairs is None or names is None:
        p = _pairs(valid)
        found = stored(spark, p.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
        in_order(found.select(F.col("a").alias("node")).union(found.select("b")).distinct()).write.mode("overwrite").parquet(
            f"{state_dir}/names")
        names = spark.read.parquet(f"{state_dir}/names")
        numbered(found, names, "a", "b").write.mode("overwrite").parquet(f"{state_dir}/pairs")
        pairs = spark.read.parquet(f"{state_dir}/pairs")
    return pairs, names
