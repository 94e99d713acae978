"""Fixed-length sequences being filled with pieces, described by runs.

Pieces of one length are interchangeable, so a packing can be worked out on
the number of pieces of each length, which is as small for 100 TB as for 1 MB.
Its outcome says where the n-th piece of each length goes.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CapacityTree:
    """Segment tree over free capacities: which of them do open sequences have?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, free: int, present: bool) -> None:
        node = free + self.leaves
        self.any[node] = present
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def smallest_from(self, least: int) -> int | None:
        """The smallest present capacity that is at least ``least``."""
        node = least + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: its parent has nothing larger
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


class Sequences:
    """Open sequences as runs that share a free capacity, and what was put where."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free capacity: (first sequence, how many)
        self.tree = CapacityTree(capacity)
        self.placed: dict[int, int] = defaultdict(int)  # pieces of each length placed so far
        self.rows: list[tuple[int, int, int, int, int, int]] = []

    def open(self, how_many: int) -> int:
        self.count += how_many
        return self.count - how_many

    def add_run(self, free: int, first: int, how_many: int) -> None:
        if free and how_many:
            self.runs[free].append((first, how_many))
            self.tree.set(free, True)

    def put(self, length: int, first: int, how_many: int, each: int, offset: int) -> None:
        """Place ``how_many * each`` pieces: ``each`` in a row from ``offset`` on in every sequence."""
        self.rows.append((length, self.placed[length], how_many * each, each, first, offset))
        self.placed[length] += how_many * each

    def best_fit(self, length: int, pieces: int) -> None:
        """Put each piece where the least room is left, opening sequences as needed."""
        while pieces:
            free = self.tree.smallest_from(length)
            if free is None:
                free, how_many = self.capacity, -(-pieces // (self.capacity // length))
                first = self.open(how_many)
            else:
                first, how_many = self.runs[free].pop()
                self.tree.set(free, bool(self.runs[free]))
            each = min(free // length, pieces)
            full = min(how_many, pieces // each)
            self.put(length, first, full, each, self.capacity - free)
            self.add_run(free - each * length, first, full)
            self.add_run(free, first + full, how_many - full)
            pieces -= full * each


PLACES = "length int, first_rank long, pieces long, each long, first_sequence long, first_offset long"


def place_pieces(pieces: DataFrame, sequences: Sequences, bucket_rows: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by their number within their length.

    Numbers come from hash buckets of about ``bucket_rows`` pieces, each
    numbered by itself after the pieces of earlier buckets, so that no length,
    however common, is sorted in one task.
    """
    buckets = sum(sequences.placed.values()) // bucket_rows + 1
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = bucketed.withColumn("own", own).join(starts, ["length", "bucket"]).withColumn(
        "rank", F.col("earlier") + F.col("own") - 1)
    # a few rows for each of at most ``capacity`` lengths
    places = F.broadcast(pieces.sparkSession.createDataFrame(sequences.rows, PLACES))
    n = F.col("rank") - F.col("first_rank")
    return ranked.join(places, "length").where((n >= 0) & (n < F.col("pieces"))).withColumns({
        "sequence_id": F.col("first_sequence") + F.floor(n / F.col("each")),
        "offset": F.col("first_offset") + n % F.col("each") * F.col("length"),
    }).select(*pieces.columns, "sequence_id", "offset")


def length_counts(pieces: DataFrame) -> dict[int, int]:
    """Pieces of each length: at most as many rows as a sequence has tokens."""
    return {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
