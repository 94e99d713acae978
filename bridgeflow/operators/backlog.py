"""Calls that wait for delivery to each chain, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_SECOND, to_utc_datetime
from bridgeflow.graph.algorithms import cut
from bridgeflow.operators.messages import FIRST_EXECUTION_CTE

FIGURES = ["called", "delivered", "given_up", "waiting"]


def message_backlog(calls: DataFrame, start="2025-01-01", end="2025-07-01", limit_seconds: int = 24 * 3600) -> DataFrame:
    """One row per hour of [start, end) and destination chain; hours without any call are zero.

    ``calls`` are messages with their first execution within ``limit_seconds``;
    one without is given up after that time.  A call counts in each hour from
    its start to its end, so it gives as many rows as it waits hours, and these
    are added up before anything is shuffled.
    """
    first, last = (int(to_utc_datetime(t).timestamp()) // 3600 for t in (start, end))
    called, over = F.unix_micros("called_at"), F.coalesce(
        F.unix_micros("executed_at"), F.unix_micros("called_at") + limit_seconds * MICROS_PER_SECOND)

    def hour(micros):
        return F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("long")

    hours = calls.select(
        "destination_chain_id", called.alias("called"), F.col("executed_at").isNotNull().alias("delivered"),
        hour(called).alias("from"), hour(over).alias("to")).withColumn("hour", F.explode(F.sequence("from", "to")))
    waits, ends = F.col("hour") < F.col("to"), F.col("hour") == F.col("to")
    busy = cut(hours.groupBy("destination_chain_id", "hour").agg(
        F.count_if(F.col("hour") == F.col("from")).alias("called"), F.count_if(ends & F.col("delivered")).alias("delivered"),
        F.count_if(ends & ~F.col("delivered")).alias("given_up"), F.count_if(waits).alias("waiting"),
        F.min(F.when(waits, F.col("called"))).alias("oldest")))
    idle = busy.select("destination_chain_id").distinct().withColumn("hours", F.lit(last - first)).where("hours > 0").select(
        "destination_chain_id", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(first - 1) + F.col("hours"))).alias("hour"))
    in_range = busy.where((F.col("hour") >= first) & (F.col("hour") < last))
    # stacked rather than joined, as the destination may be null
    rows = in_range.unionByName(idle, allowMissingColumns=True).groupBy("hour", "destination_chain_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES), F.min("oldest").alias("oldest"))
    age = F.floor(((F.col("hour") + 1) * MICROS_PER_HOUR - F.col("oldest")) / F.lit(MICROS_PER_SECOND)).cast("long")
    return rows.select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), "destination_chain_id", *FIGURES,
                       age.alias("oldest_seconds"))


MESSAGE_BACKLOG_SQL = "WITH " + FIRST_EXECUTION_CTE + """,
waits AS (
  SELECT destination_chain_id, called_at, executed_at, coalesce(executed_at, called_at + INTERVAL 24 HOUR) AS over_at
  FROM first_exec),
cells AS (
  SELECT hour, hour + INTERVAL 1 HOUR AS next_hour, destination_chain_id
  FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-06-30 23:00:00+00',
                                      INTERVAL 1 HOUR)) AS hour),
       (SELECT DISTINCT destination_chain_id FROM waits))
SELECT hour, c.destination_chain_id,
       count(*) FILTER (WHERE called_at >= hour AND called_at < next_hour) AS called,
       count(*) FILTER (WHERE executed_at >= hour AND executed_at < next_hour) AS delivered,
       count(*) FILTER (WHERE executed_at IS NULL AND over_at >= hour AND over_at < next_hour) AS given_up,
       count(*) FILTER (WHERE called_at < next_hour AND over_at >= next_hour) AS waiting,
       datesub('second', min(called_at) FILTER (WHERE called_at < next_hour AND over_at >= next_hour), next_hour) AS oldest_seconds
FROM cells c LEFT JOIN waits w ON w.destination_chain_id IS NOT DISTINCT FROM c.destination_chain_id
 AND called_at < next_hour AND over_at >= hour
GROUP BY hour, next_hour, c.destination_chain_id
"""
