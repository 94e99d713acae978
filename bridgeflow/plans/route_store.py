"""Prepared tables behind the dashboard's route page, and the page itself.

Valued transfers and contract calls are stored by UTC day.  An update looks at
the transfers and messages that new deliveries mention, works out their present
state from all deliveries, adds it, and rewrites the days on which they were.  A
price that came late or was corrected also rewrites the days that it values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.timeparts import in_time_range, to_utc_datetime, utc_day
from bridgeflow.graph.algorithms import cut
from bridgeflow.operators import curated, messages, pricing
from bridgeflow.operators.curated import TRANSFER_KEY
from bridgeflow.operators.dimensions import checked_broadcast
from bridgeflow.plans.versions import VersionedStore, by_day
from bridgeflow.sources.files import table_path
from bridgeflow.tables import TransferData

TRANSFERS = T.StructType([
    *(f for f in curated.STORED_SCHEMA.fields if f.name != "block_day"), T.StructField("price_usd", T.DoubleType()),
    T.StructField("usd_value", T.DoubleType()), T.StructField("day", T.DateType())])
CALLS = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("source_chain_id", T.LongType()),
    T.StructField("destination_chain_id", T.LongType()), T.StructField("called_at", T.TimestampType()),
    T.StructField("executed_at", T.TimestampType()), T.StructField("delay_seconds", T.LongType()), T.StructField("day", T.DateType())])
PRICES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("observed_at", T.TimestampType()),
    T.StructField("price_usd", T.DoubleType()), T.StructField("day", T.DateType())])
#: Numbers of keys that every task may be given: 16 MB.
MOST_NUMBERS = 2_000_000
#: Files of the raw feeds that were read, filed under the day of their last change.
INPUTS = T.StructType([T.StructField("file", T.StringType()), T.StructField("day", T.DateType())])


def route_store(spark: SparkSession, path: str) -> VersionedStore:
    return VersionedStore(spark, path, {"transfers": TRANSFERS, "calls": CALLS, "prices": PRICES, "inputs": INPUTS})


def days_of(*tables: DataFrame) -> set:
    """The distinct days of all tables: as many rows as the data has days."""
    return {r.day for r in reduce(DataFrame.unionByName, (t.select("day") for t in tables)).distinct().collect()}


def revalued_days(old: DataFrame, new: DataFrame) -> tuple[set, DataFrame]:
    """Days whose prices differ between two price tables, and the days on which transfers take other prices.

    A changed price counts until the next one that did not change.  The second
    result has ``day`` and ``until``; no ``until`` means all later days.
    """
    key = ["symbol", "observed_at", "day"]
    both = old.withColumnRenamed("price_usd", "old").join(new.withColumnRenamed("price_usd", "new"), key, "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    by_day = cut(both.groupBy("symbol", "day").agg(
        F.max(F.when(~same, F.col("observed_at"))).alias("changed"), F.max(F.when(same, F.col("observed_at"))).alias("kept")))
    later = Window.partitionBy("symbol").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    until = F.when(F.col("kept") > F.col("changed"), F.col("day")).otherwise(
        F.min(F.when(F.col("kept").isNotNull(), F.col("day"))).over(later))
    spans = by_day.withColumn("until", until).where("changed is not null").select("day", "until").distinct()
    return days_of(by_day.where("changed is not null")), spans


def number_of(*key: str) -> Column:
    """A number for each key, much shorter than the key itself; null if a part of it is.

    Keys that share a number are brought up to date together, so this changes no result.
    """
    return F.when(reduce(and_, (F.col(c).isNotNull() for c in key)), F.xxhash64(*key)).alias("number")


def touched(rows: DataFrame, numbers: DataFrame, key: list[str], how: str = "left_semi") -> DataFrame:
    """The rows whose key is (or with ``left_anti`` is not) among the numbers, with their ``number``."""
    return rows.withColumn("number", number_of(*key)).join(checked_broadcast(numbers, MOST_NUMBERS), "number", how)


def current_transfers(deliveries: DataFrame, numbers: DataFrame) -> DataFrame:
    """The latest delivery of every transfer among the numbers.

    Grouped by number first: where the lookup had to shuffle the deliveries, they stay where they are.
    """
    return curated.latest_per_key(touched(deliveries, numbers, TRANSFER_KEY), ["number", *TRANSFER_KEY], "ingested_at")


def replaced(stored: DataFrame, numbers: DataFrame, key: list[str]) -> DataFrame:
    """``number, day`` of the stored rows that new deliveries mention."""
    return cut(stored.select(number_of(*key), "day").join(checked_broadcast(numbers, MOST_NUMBERS), "number", "left_semi"))


def update(data: TransferData, store: VersionedStore, new_transfers: DataFrame, new_events: DataFrame,
           inputs: DataFrame | None = None) -> int:
    """Bring the store up to date with new deliveries, which ``data`` holds along with all earlier ones.

    Days that lose rows or take other prices are written anew; on other days the
    new rows are added.  Returns the version written.  One update may run at a time.
    """
    keys = cut(new_transfers.select(number_of(*TRANSFER_KEY)).distinct())
    fresh = curated.valid_transfers(curated.resolve_transfers(
        current_transfers(data.raw_transfers, keys), data.aliases, data.tokens)).withColumnRenamed("block_day", "day")
    prices = data.clean_prices.select("symbol", "observed_at", "price_usd", utc_day("observed_at").alias("day"))
    price_days, spans = revalued_days(store.read("prices"), prices)

    stored = store.read("transfers")
    revalued = days_of(stored.select("day").distinct().join(
        F.broadcast(spans.withColumnRenamed("day", "start")),  # a row for each token and day at most
        (F.col("day") >= F.col("start")) & (F.col("until").isNull() | (F.col("day") <= F.col("until"))), "left_semi"))
    old = replaced(stored, keys, TRANSFER_KEY)
    days = days_of(old) | revalued
    gone = old.select("number").distinct()
    to_value = touched(store.read("transfers", revalued), gone, TRANSFER_KEY, "left_anti").drop("number", "price_usd", "usd_value")
    valued = pricing.value_transfers(to_value.unionByName(fresh), data.clean_prices, pricing.day_part_seconds(data.raw_transfers),
                                     keep_times_together=True)
    kept = touched(store.read("transfers", days - revalued), gone, TRANSFER_KEY, "left_anti")
    transfers = valued.select(*TRANSFERS.fieldNames()).unionByName(by_day(kept.select(*TRANSFERS.fieldNames())))

    ids = cut(new_events.select(number_of("message_id")).distinct())
    new_calls = messages.first_execution(messages.kept_events(touched(data.raw_events, ids, ["message_id"]), data.aliases)).withColumn(
        "day", utc_day("called_at")).select(*CALLS.fieldNames())
    old_calls = replaced(store.read("calls"), ids, ["message_id"])
    call_days = days_of(old_calls)
    calls = touched(store.read("calls", call_days), old_calls.select("number").distinct(), ["message_id"], "left_anti").drop(
        "number").unionByName(new_calls)

    changes = {"transfers": (days, transfers), "calls": (call_days, calls),
               "prices": (price_days, prices.where(F.col("day").isin(price_days)) if price_days else prices.limit(0))}
    if inputs is not None:
        changes["inputs"] = (set(), inputs)
    return store.commit(changes, arranged=("transfers",))


def update_from_files(data: TransferData, store: VersionedStore) -> int:
    """Bring the store up to date with every file of the raw feeds that it has not read, whatever the age of its rows."""
    paths = [table_path(data.data_dir, name) for name in ("token_transfers", "message_events")]
    files = data.spark.read.format("binaryFile").load(paths).select(
        F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime")).alias("file"), utc_day("modificationTime").alias("day"),
        F.substring_index("path", "/", -1).alias("name"))
    unread = cut(files.join(store.read("inputs").select("file"), "file", "left_anti"))
    if unread.isEmpty():
        return store.files()[0]
    names = checked_broadcast(unread.select("name"))  # file names as Spark writes them are unique

    def new_rows(feed: DataFrame) -> DataFrame:
        return feed.select("*", F.col("_metadata.file_name").alias("name")).join(names, "name", "left_semi").drop("name")

    return update(data, store, new_rows(data.raw_transfers), new_rows(data.raw_events), unread.select("file", "day"))


def route_report(store: VersionedStore, start="2025-06-01", end="2025-07-01") -> DataFrame:
    """Transfers and calls per route in [start, end), from the stored tables alone."""
    first, last = to_utc_datetime(start).date(), to_utc_datetime(end).date()
    route = ["source_chain_id", "destination_chain_id"]

    def period(table: str, time: str) -> DataFrame:
        days = {day for name, day in store.files()[1] if name == table and first <= day <= last}
        return store.read(table, days).where(in_time_range(start, end, time, "day"))

    moved = period("transfers", "block_time").groupBy(*route).agg(
        F.count("*").alias("transfers"), F.count_if(F.col("status") == "executed").alias("executed"),
        F.sum("usd_value").alias("usd_volume"), F.count_distinct("sender_key").alias("senders"))
    called = period("calls", "called_at").groupBy(*route).agg(
        F.count("*").alias("calls"), F.count("executed_at").alias("delivered"),
        F.percentile(F.col("delay_seconds").cast("double"), F.lit(0.5)).alias("p50_delay_seconds"))
    # stacked rather than joined, as calls may have null chains
    figures = ["transfers", "executed", "usd_volume", "senders", "calls", "delivered"]
    return moved.unionByName(called, allowMissingColumns=True).groupBy(*route).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures), F.max("p50_delay_seconds").alias("p50_delay_seconds"))


def _stored_route_report_sql() -> str:
    from bridgeflow.operators.curated import CURATED_CTE
    from bridgeflow.operators.pricing import VALUED_CTE
    calls = messages.MESSAGE_FIRST_EXECUTION_SQL.strip().rstrip(";")
    return "WITH " + CURATED_CTE + "," + VALUED_CTE + f""",
calls AS ({calls}),
moved AS (
  SELECT source_chain_id, destination_chain_id, count(*) AS transfers, count(*) FILTER (WHERE status = 'executed') AS executed,
         coalesce(sum(usd_value), 0) AS usd_volume, count(DISTINCT sender_key) AS senders
  FROM valued WHERE block_time >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND block_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY 1, 2),
called AS (
  SELECT source_chain_id, destination_chain_id, count(*) AS calls, count(executed_at) AS delivered,
         quantile_cont(CAST(delay_seconds AS DOUBLE), 0.5) AS p50_delay_seconds
  FROM calls WHERE called_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND called_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT coalesce(m.source_chain_id, c.source_chain_id) AS source_chain_id,
       coalesce(m.destination_chain_id, c.destination_chain_id) AS destination_chain_id,
       coalesce(transfers, 0) AS transfers, coalesce(executed, 0) AS executed, coalesce(usd_volume, 0) AS usd_volume,
       coalesce(senders, 0) AS senders, coalesce(calls, 0) AS calls, coalesce(delivered, 0) AS delivered, p50_delay_seconds
FROM moved m FULL JOIN called c ON m.source_chain_id IS NOT DISTINCT FROM c.source_chain_id
 AND m.destination_chain_id IS NOT DISTINCT FROM c.destination_chain_id
"""


STORED_ROUTE_REPORT_SQL = _stored_route_report_sql()
