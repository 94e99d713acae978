"""How far a day's figures still move after they are first shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.timeparts import MICROS_PER_DAY
from bridgeflow.operators import curated, pricing


def figure_revisions(raw: DataFrame, aliases: DataFrame, tokens: DataFrame, prices: DataFrame,
                     price_bucket_seconds: int = pricing.DEFAULT_BUCKET_SECONDS, days: int = 14) -> DataFrame:
    """Transfers and volume of each day as known at midnight 1 to ``days`` days later.

    A delivery holds from the time it was loaded until the next one of the same
    transfer replaces it.  It therefore counts at a known run of midnights, and
    one pass over all deliveries gives the figures of all of them.
    """
    ordered = Window.partitionBy(*curated.TRANSFER_KEY).orderBy("ingested_at")
    deliveries = raw.withColumn("replaced_at", F.lead("ingested_at").over(ordered))  # copies hold for no time at all
    valid = curated.resolve_transfers(deliveries, aliases, tokens).where("reason is null").select(
        "block_day", "block_time", "symbol", "amount", F.col("status_norm").alias("status"), "ingested_at", "replaced_at")
    valued = pricing.value_transfers(valid, prices, price_bucket_seconds)

    def midnights(time: str):
        """Midnights from the start of the block day up to ``time``."""
        return F.floor(F.unix_micros(time) / F.lit(MICROS_PER_DAY)).cast("int") - F.unix_date("block_day")

    # known at a midnight after it was loaded, up to the last one that is not after its replacement
    first = F.greatest(midnights("ingested_at") + 1, F.lit(1))
    last = F.when(F.col("replaced_at").isNull(), F.lit(days)).otherwise(F.least(midnights("replaced_at"), F.lit(days)))
    shown = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    final = F.when(F.col("replaced_at").isNull(), F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    figures = valued.select("block_day", "status", "usd_value", F.explode(F.concat(final, shown)).alias("days_after")).groupBy(
        "block_day", "days_after").agg(
        F.count("*").alias("transfers"), F.count_if(F.col("status") == "executed").alias("executed"),
        F.coalesce(F.sum("usd_value"), F.lit(0.0)).alias("usd_volume"))
    # at most one entry for each midnight; 0 stands for the figures known now
    by_day = figures.groupBy("block_day").agg(F.map_from_entries(F.collect_list(F.struct(
        "days_after", F.struct("transfers", "executed", "usd_volume")))).alias("known"))
    rows = by_day.where(F.map_contains_key("known", F.lit(0))).select(
        "block_day", "known", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_after"))
    then, now = F.try_element_at("known", F.col("days_after")), F.try_element_at("known", F.lit(0))
    volume = F.coalesce(then["usd_volume"], F.lit(0.0))
    return rows.select(
        "block_day", "days_after", F.coalesce(then["transfers"], F.lit(0)).alias("transfers"),
        F.coalesce(then["executed"], F.lit(0)).alias("executed"), volume.alias("usd_volume"),
        F.when(now["usd_volume"] != 0, volume / now["usd_volume"]).alias("volume_share"))


FIGURE_REVISIONS_SQL = """
WITH aliases AS (
  SELECT alias, min(chain_id) AS chain_id FROM (
    SELECT chain_id, lower(trim(unnest(list_prepend(chain_name, coalesce(aliases, []))))) AS alias FROM chains)
  WHERE alias IS NOT NULL GROUP BY alias),
""" + pricing.CLEAN_PRICES_CTE + """,
distinct_rows AS (
  SELECT DISTINCT ON (tx_hash, log_index, ingested_at) tx_hash, log_index, ingested_at, block_time, status, amount_raw,
         s.chain_id IS NOT NULL AND d.chain_id IS NOT NULL AND t.symbol IS NOT NULL AND amount_raw > 0 AS valid,
         t.symbol, CAST(amount_raw AS DOUBLE) / power(10.0, decimals) AS amount,
         CAST(timezone('UTC', block_time) AS DATE) AS block_day
  FROM token_transfers f LEFT JOIN aliases s ON s.alias = lower(trim(source_chain))
  LEFT JOIN aliases d ON d.alias = lower(trim(destination_chain)) LEFT JOIN tokens t ON t.denom = f.denom),
valued AS (
  SELECT r.*, amount * price_usd AS usd_value FROM distinct_rows r
  ASOF LEFT JOIN prices p ON r.symbol = p.symbol AND r.block_time >= p.observed_at),
last_days AS (
  SELECT block_day, coalesce(sum(usd_value), 0) AS final FROM (
    SELECT * FROM valued QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY ingested_at DESC) = 1)
  WHERE valid GROUP BY block_day),
cells AS (SELECT block_day, final, CAST(k AS INT) AS days_after, timezone('UTC', CAST(block_day + CAST(k AS INT) AS TIMESTAMP)) AS seen_at
          FROM last_days, range(1, 15) AS r(k)),
seen AS (
  SELECT c.block_day, c.days_after, v.* EXCLUDE (block_day), v.block_day AS of_day
  FROM cells c JOIN valued v ON v.ingested_at < c.seen_at
   AND NOT EXISTS (SELECT 1 FROM valued n WHERE n.tx_hash = v.tx_hash AND n.log_index = v.log_index
                   AND n.ingested_at > v.ingested_at AND n.ingested_at < c.seen_at)
  WHERE v.block_day = c.block_day AND v.valid)
SELECT c.block_day, c.days_after, count(s.tx_hash) AS transfers, count(*) FILTER (WHERE lower(trim(s.status)) = 'executed') AS executed,
       coalesce(sum(s.usd_value), 0) AS usd_volume,
       CASE WHEN any_value(final) <> 0 THEN coalesce(sum(s.usd_value), 0) / any_value(final) END AS volume_share
FROM cells c LEFT JOIN seen s ON s.block_day = c.block_day AND s.days_after = c.days_after GROUP BY 1, 2
"""
