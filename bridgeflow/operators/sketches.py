"""Heavy hitters in one pass with bounded memory (mergeable Misra-Gries summaries).

Each task summarises its rows with at most k counters: batch counts are
added, and whenever more than k counters exist the (k+1)-th largest value is
subtracted from all and non-positive counters are dropped.  The total
subtracted in a task is at most n_task / (k + 1).  Summaries are merged by a
Spark aggregation (sum per item); adding the summed decrements D back gives
an estimate that never understates an item's count and overstates it by at
most D <= N / (k + 1).  With k + 1 >= 2 / phi that error is at most
phi * N / 2, so reporting items whose estimate is >= phi * N returns every
item with count >= phi * N and none with count < phi * N / 2.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, cnt long, kind string"


def _summarize(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        decrement = 0
        total = 0
        for pdf in batches:
            values = pdf[column].dropna()
            total += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters - cut
                counters = counters[counters > 0]
                decrement += cut
        out = pd.DataFrame({"item": counters.index.astype(str), "cnt": counters.values.astype("int64"),
                            "kind": "item"})
        extra = pd.DataFrame({"item": [None, None], "cnt": [decrement, total], "kind": ["decrement", "total"]})
        yield pd.concat([out, extra], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.005) -> DataFrame:
    """Items whose count is at least phi of all rows, with an over-estimate of the count.

    Output (item, est_count).  Memory per task is O(1 / phi) counters.
    """
    k = max(1, math.ceil(2.0 / phi) - 1)
    summaries = df.select(column).mapInPandas(_summarize(column, k), _SUMMARY_SCHEMA)
    summaries = summaries.checkpoint(eager=True)
    decrements = summaries.where(F.col("kind") == "decrement").agg(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
    total = summaries.where(F.col("kind") == "total").agg(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
    items = summaries.where(F.col("kind") == "item").groupBy("item").agg(F.sum("cnt").alias("_mg"))
    est = items.select("item", (F.col("_mg") + decrements).cast("long").alias("est_count"))
    return est.where(F.col("est_count") >= F.lit(phi) * total).select("item", "est_count")
