"""Joins in which one key may hold a large part of all rows.

A join sends all rows of a key to one task.  Where a key has very many rows on
one side and a single one on the other, the single row can be copied and the
many spread over its copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY = "_copy"


@dataclass
class BusyKeys:
    """Keys with many rows, and over how many tasks each of them is spread."""

    key: list[str]
    table: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, key: list[str], share: int = 2000) -> "BusyKeys":
        """Find them in ``counts``, which has the number of rows ``n`` of each key.

        A task gets about ``share`` rows of a busy key.  Only the 10,000 busiest
        keys are spread: any other has less than a 10,000th of all rows.
        """
        busy = counts.where(F.col("n") > share).orderBy(F.desc("n"), *key).limit(10_000).select(
            *key, F.ceil(F.col("n") / share).cast("long").alias("_copies"))
        return cls(key, F.broadcast(counts.sparkSession.createDataFrame(busy.collect(), busy.schema)))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Give each row a number within the copies of its key."""
        number = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_copies", F.lit(1)))
        return rows.join(self.table, self.key, "left").withColumn(COPY, number).drop("_copies")

    def copied(self, keyed: DataFrame) -> DataFrame:
        """Repeat the one row of each busy key for all of its copies."""
        last = F.coalesce("_copies", F.lit(1)) - 1
        return keyed.join(self.table, self.key, "left").withColumn(
            COPY, F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_copies")

    def join(self, rows: DataFrame, keyed: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the one row that their key has in ``keyed``."""
        return self.spread(rows).join(self.copied(keyed), [*self.key, COPY], how).drop(COPY)
