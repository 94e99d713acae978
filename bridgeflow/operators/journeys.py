"""What happens to funds after they arrive on a chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.text import norm_key
from bridgeflow.functions.timeparts import MICROS_PER_SECOND, whole_seconds_between

DAY_SECONDS = 24 * 3600


def next_event(rows: DataFrame, events: DataFrame, by: list[str], time: str, order: list[str], values: list[str],
               limit_seconds: int, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``next``: the first event of the same key after each row, at most ``limit_seconds`` later.

    Both sides have the columns ``by`` and ``time``.  ``next`` is a struct of
    ``time``, ``order`` (which decides between events of one instant) and
    ``values``; null if nothing follows in time.

    Each key is split into buckets of time, so a busy one is worked on by many
    tasks.  A row without a later event in its own bucket takes the first one of
    the next bucket that has any.
    """
    bucket = F.floor(F.unix_micros(time) / F.lit(bucket_seconds * MICROS_PER_SECOND))
    event = F.struct(time, *order, *values)
    both = rows.select(F.struct("*").alias("row"), *by, time, bucket.alias("bucket")).unionByName(
        events.select(*by, time, bucket.alias("bucket"), event.alias("event")), allowMissingColumns=True)
    # backwards in time; rows come before events of their own instant, as these are not later
    backwards: list[Column] = [F.desc(time), F.col("event").isNotNull(), F.desc("event")]
    own = F.last("event", ignorenulls=True).over(
        Window.partitionBy(*by, "bucket").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, 0))
    after = Window.partitionBy(*by).orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    later = both.groupBy(*by, "bucket").agg(F.min("event").alias("first")).select(
        *by, "bucket", F.first("first", ignorenulls=True).over(after).alias("later")).where("later is not null")
    found = both.withColumn("own", own).where("row is not null").join(later, [*by, "bucket"], "left")
    following = F.coalesce("own", "later")
    in_time = F.unix_micros(following[time]) - F.unix_micros(time) <= limit_seconds * MICROS_PER_SECOND
    return found.select("row.*", F.when(in_time, following).alias("next"))


def transit_journeys(valued: DataFrame, limit_seconds: int = 7 * DAY_SECONDS, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Arrivals per source chain, chain of arrival and the chain where the recipient sends funds next.

    Counts executed transfers that have a recipient.  The next one is the
    recipient's first transfer of any token from the chain of arrival within the
    limit; ``next_chain_id`` is null if the funds stay.
    """
    done = valued.where(F.col("status") == "executed")
    arrivals = done.where(F.col("recipient").isNotNull()).select(
        norm_key("recipient").alias("address"), F.col("destination_chain_id").alias("chain_id"), "block_time",
        "source_chain_id", "usd_value")
    departures = done.select(F.col("sender_key").alias("address"), F.col("source_chain_id").alias("chain_id"), "block_time",
                             "tx_hash", "log_index", "destination_chain_id")
    moved = next_event(arrivals, departures, ["address", "chain_id"], "block_time", ["tx_hash", "log_index"],
                       ["destination_chain_id"], limit_seconds, bucket_seconds)
    # whole seconds within the limit: a percentile keeps one entry for each at most
    stay = whole_seconds_between("block_time", F.col("next.block_time")).cast("double")
    return moved.groupBy("source_chain_id", F.col("chain_id").alias("via_chain_id"),
                         F.col("next.destination_chain_id").alias("next_chain_id")).agg(
        F.count("*").alias("arrivals"), F.coalesce(F.sum("usd_value"), F.lit(0.0)).alias("usd_volume"),
        F.percentile(stay, F.lit(0.5)).alias("p50_stay_seconds"))


def _transit_journeys_sql() -> str:
    from bridgeflow.operators.curated import CURATED_CTE
    from bridgeflow.operators.pricing import VALUED_CTE
    return "WITH " + CURATED_CTE + "," + VALUED_CTE + """,
done AS (SELECT * FROM valued WHERE status = 'executed'),
arrivals AS (
  SELECT source_chain_id, destination_chain_id, block_time, usd_value, lower(trim(recipient)) AS address
  FROM done WHERE recipient IS NOT NULL),
departures AS (
  SELECT sender_key, source_chain_id AS chain_id, block_time AS left_at,
         arg_min(destination_chain_id, (tx_hash, log_index)) AS next_chain_id
  FROM done GROUP BY ALL),
moved AS (
  SELECT a.*, CASE WHEN d.left_at <= a.block_time + INTERVAL 7 DAYS THEN d.next_chain_id END AS next_chain_id,
         CASE WHEN d.left_at <= a.block_time + INTERVAL 7 DAYS THEN datesub('second', a.block_time, d.left_at) END AS stay
  FROM arrivals a ASOF LEFT JOIN departures d
    ON a.address = d.sender_key AND a.destination_chain_id = d.chain_id AND a.block_time < d.left_at)
SELECT source_chain_id, destination_chain_id AS via_chain_id, next_chain_id, count(*) AS arrivals,
       coalesce(sum(usd_value), 0) AS usd_volume, quantile_cont(CAST(stay AS DOUBLE), 0.5) AS p50_stay_seconds
FROM moved GROUP BY 1, 2, 3
"""


TRANSIT_JOURNEYS_SQL = _transit_journeys_sql()
