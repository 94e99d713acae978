"""How long the delivery of a contract call will take, told at the moment of the call.

Each day's estimates come from the deliveries that were loaded before that day
began.  What is stored of them is a count for each delay in whole seconds, so its
size depends on the time limit and the number of days, not on the number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import MICROS_PER_SECOND, utc_day, utc_instant
from bridgeflow.operators.dimensions import checked_broadcast
from bridgeflow.operators.messages import FIRST_EXECUTION_CTE


def delay_changes(events: DataFrame, limit_seconds: int = 24 * 3600) -> DataFrame:
    """``day, delay, n``: how many more deliveries of that delay are known on a day than on the day before.

    An event is known from the day after it was loaded.  A late event can change
    the delay of a call; the old delay is then taken back on the day it is known.
    """
    facts = events.where(F.col("event_kind").isin("called", "executed")).groupBy("message_id").agg(F.collect_set(F.struct(
        F.date_add(utc_day("ingested_at"), 1).alias("day"), (F.col("event_kind") == "called").alias("is_call"),
        F.unix_micros("event_time").alias("time"))).alias("facts"))
    days = F.array_sort(F.array_distinct(F.transform("facts", lambda f: f["day"])))

    def earliest(fits):
        return F.array_min(F.transform(F.filter("facts", lambda f: (f["day"] <= F.col("day")) & fits(f)), lambda f: f["time"]))

    known = facts.withColumn("days", days).select("facts", "days", F.posexplode("days").alias("at", "day")).withColumn(
        "called", earliest(lambda f: f["is_call"])).withColumn("executed", earliest(
            lambda f: ~f["is_call"] & (f["time"] > F.col("called"))
            & (f["time"] <= F.col("called") + limit_seconds * MICROS_PER_SECOND))).where("executed IS NOT NULL")
    return known.select(
        F.expr(f"(executed - called) div {MICROS_PER_SECOND}").alias("delay"),
        F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(
            F.get("days", F.col("at") + 1).alias("day"), F.lit(-1).alias("n")))).alias("change")).where(
        "change.day IS NOT NULL").groupBy("change.day", "delay").agg(F.sum("change.n").alias("n")).where("n != 0")


def daily_estimates(changes: DataFrame, last_day) -> DataFrame:
    """``day, quantiles``: the delays that a half and nine tenths of all known deliveries do not exceed."""
    by_day, last = Window.partitionBy("delay").orderBy("day"), F.lit(last_day).cast("date")
    return changes.where(F.col("day") <= last).select(
        "delay", "day", F.sum("n").over(by_day).alias("n"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until")).where("n > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "delay", "n").groupBy("day").agg(
        F.percentile("delay", [0.5, 0.9], F.col("n")).alias("quantiles"))


def delivery_time_estimates(calls: DataFrame, events: DataFrame, start="2025-02-01", limit_seconds: int = 24 * 3600) -> DataFrame:
    """A typical and a cautious delivery time for each call from ``start`` on, delivered or not.

    ``calls`` are messages with their first execution, ``events`` the raw events.
    Both estimates are null while no delivery is known.  Delays differ little
    between routes, so all routes share their estimates.
    """
    asked = calls.where(F.col("called_at") >= utc_instant(start)).select(
        "message_id", "called_at", "delay_seconds", utc_day("called_at").alias("day"))
    last_day = asked.agg(F.max("day")).first()[0]
    daily = daily_estimates(delay_changes(events, limit_seconds), last_day)
    return asked.join(checked_broadcast(daily), "day", "left").select(
        "message_id", "called_at", "delay_seconds", F.get("quantiles", F.lit(0)).alias("eta_p50_seconds"),
        F.get("quantiles", F.lit(1)).alias("eta_p90_seconds"))


def estimate_quality(estimates: DataFrame) -> DataFrame:
    """One row: delivered calls with an estimate, the shares that kept to each, and the mean error of the typical one."""
    delay = F.col("delay_seconds")
    return estimates.where(delay.isNotNull() & F.col("eta_p50_seconds").isNotNull()).agg(
        F.count("*").alias("delivered"), F.avg((delay <= F.col("eta_p50_seconds")).cast("double")).alias("within_p50"),
        F.avg((delay <= F.col("eta_p90_seconds")).cast("double")).alias("within_p90"),
        F.avg(F.abs(delay - F.col("eta_p50_seconds"))).alias("mean_error_seconds"))


ESTIMATES_CTE = "WITH " + FIRST_EXECUTION_CTE + """,
asked AS (
  SELECT message_id, called_at, delay_seconds,
         timezone('UTC', date_trunc('day', timezone('UTC', called_at))) AS midnight
  FROM first_exec WHERE called_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'),
known_calls AS (
  SELECT midnight, message_id, min(event_time) AS called
  FROM (SELECT DISTINCT midnight FROM asked) JOIN message_events ON ingested_at < midnight
  WHERE event_kind = 'called' GROUP BY midnight, message_id),
known_delays AS (
  SELECT midnight, k.message_id, datesub('second', called, min(event_time)) AS delay
  FROM known_calls k JOIN message_events e ON e.message_id = k.message_id AND ingested_at < midnight
   AND event_kind = 'executed' AND event_time > called AND event_time <= called + INTERVAL 24 HOUR
  GROUP BY midnight, k.message_id, called),
daily AS (
  SELECT midnight, quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.9) AS p90 FROM known_delays GROUP BY midnight),
estimates AS (
  SELECT message_id, called_at, delay_seconds, p50 AS eta_p50_seconds, p90 AS eta_p90_seconds
  FROM asked LEFT JOIN daily USING (midnight))
"""

DELIVERY_TIME_ESTIMATES_SQL = ESTIMATES_CTE + "SELECT * FROM estimates"

DELIVERY_ESTIMATE_QUALITY_SQL = ESTIMATES_CTE + """
SELECT count(*) AS delivered, avg(CAST(delay_seconds <= eta_p50_seconds AS INT)) AS within_p50,
       avg(CAST(delay_seconds <= eta_p90_seconds AS INT)) AS within_p90,
       avg(abs(delay_seconds - eta_p50_seconds)) AS mean_error_seconds
FROM estimates WHERE delay_seconds IS NOT NULL AND eta_p50_seconds IS NOT NULL
"""
