"""Daily summaries of senders and transfer sizes, and the figures of any period from them.

Each UTC day and source chain has a count, a sketch of its senders and a sketch
of its transfer values.  Sketches of several days merge, so a period of any
length is answered from a few small rows, without reading transfers.

The summaries follow the stored transfers of the route page: each remembers the
files it was made from, and an update makes anew those whose files changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.timeparts import date_lit, to_date
from bridgeflow.plans.versions import VersionedStore

SUMMARIES = T.StructType([
    T.StructField("source_chain_id", T.LongType()), T.StructField("transfers", T.LongType()),
    T.StructField("senders", T.BinaryType()), T.StructField("sizes", T.BinaryType()), T.StructField("made_from", T.StringType()),
    T.StructField("day", T.DateType())])

#: 2^14 sampled senders: distinct counts are off by 0.8 % in the standard case.
SENDER_SKETCH = 14
#: Ranks of transfer values are off by about 0.4 % at most.
SIZE_SKETCH = 800


def audience_store(spark: SparkSession, path: str) -> VersionedStore:
    return VersionedStore(spark, path, {"summaries": SUMMARIES})


def update_summaries(transfers: VersionedStore, store: VersionedStore) -> set[dt.date]:
    """Summarise the days whose stored transfers changed since the last update; return these days."""
    present = {day: " ".join(sorted(folders)) for (table, day), folders in transfers.files()[1].items() if table == "transfers"}
    known = {r.day: r.made_from for r in store.read("summaries").select("day", "made_from").distinct().collect()}
    days = {day for day in present.keys() | known.keys() if present.get(day) != known.get(day)}
    if days:
        files = store.spark.createDataFrame(
            [(day, present[day]) for day in sorted(days & present.keys())], "day date, made_from string")
        summaries = transfers.read("transfers", days).groupBy("day", "source_chain_id").agg(
            F.count("*").alias("transfers"), F.theta_sketch_agg("sender_key", SENDER_SKETCH).alias("senders"),
            F.kll_sketch_agg_double("usd_value", SIZE_SKETCH).alias("sizes"))
        store.commit({"summaries": (days, summaries.join(F.broadcast(files), "day"))})  # a row for each day
    return days


def audience_report(store: VersionedStore, start="2025-06-01", end="2025-07-01", earlier_start="2025-05-01",
                    earlier_end="2025-06-01") -> DataFrame:
    """Transfers, senders, returning senders and typical sizes per source chain on the days of [start, end).

    Returning senders also sent from that chain on the days of the earlier
    period.  The row without a chain covers all chains together.
    """
    def within(first, last):
        return (F.col("day") >= date_lit(first)) & (F.col("day") < date_lit(last))

    periods = [(to_date(start), to_date(end)), (to_date(earlier_start), to_date(earlier_end))]
    days = {day for _, day in store.files()[1] if any(first <= day < last for first, last in periods)}
    now, earlier = within(start, end), within(earlier_start, earlier_end)
    merged = [
        F.coalesce(F.sum(F.when(now, F.col("transfers"))), F.lit(0)).alias("transfers"),
        F.theta_union_agg(F.when(now, F.col("senders")), SENDER_SKETCH).alias("senders"),
        F.theta_union_agg(F.when(earlier, F.col("senders")), SENDER_SKETCH).alias("earlier"),
        F.kll_merge_agg_double(F.when(now, F.col("sizes")), SIZE_SKETCH).alias("sizes")]
    summaries = store.read("summaries", days)
    chains = summaries.groupBy("source_chain_id").agg(*merged).where("transfers > 0")
    together = summaries.agg(*merged).withColumn("source_chain_id", F.lit(None).cast("long"))

    def size_at(share: float):
        valued = F.kll_sketch_get_n_double("sizes") > 0
        return F.when(valued, F.kll_sketch_get_quantile_double("sizes", F.lit(share)))

    return chains.unionByName(together).select(
        "source_chain_id", "transfers", F.theta_sketch_estimate("senders").alias("senders"),
        F.theta_sketch_estimate(F.theta_intersection("senders", "earlier")).alias("returning"),
        size_at(0.5).alias("p50_usd"), size_at(0.95).alias("p95_usd"))
